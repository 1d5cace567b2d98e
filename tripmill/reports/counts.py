"""Trip counts by period, service, vendor and zone."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import midnight_literal, month_start, in_time_range
from tripmill.operators.combine import labelled_union
from tripmill.periods import Day, Month
from tripmill.schema import DROPOFF, PICKUP, SERVICES


class Period(NamedTuple):
    """A named reporting period from midnight on ``start`` (inclusive) to midnight on ``end`` (exclusive)."""

    name: str
    start: Day | None
    end: Day | None


def trip_count(trips: DataFrame) -> DataFrame:
    """Return the trip count as a single row. On an unfiltered Parquet table this reads no columns."""
    return trips.agg(F.count("*").alias("trip_count"))


def short_trip_count(
    trips: DataFrame, start: Day, end: Day, max_miles: float
) -> DataFrame:
    """Count trips picked up in the period with a distance of at most ``max_miles``."""
    return trip_count(
        trips.filter(
            in_time_range(PICKUP, start, end) & (F.col("trip_distance") <= max_miles)
        )
    )


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Count the trips whose fare is exactly zero."""
    # Parquet distinguishes -0.0 from 0.0, so a pushed-down equality would skip row groups with only -0.0.
    return trip_count(trips.filter(F.col("fare_amount").between(-0.0, 0.0)))


def annual_trip_count(
    trips_by_service: Mapping[str, DataFrame], year: int
) -> DataFrame:
    """Count each service's pickups in a calendar year. A service with no pickups gets a count of 0."""
    in_year = in_time_range(PICKUP, Month(year, 1).start, Month(year, 12).end)
    counts = {
        service: trip_count(trips.filter(in_year))
        for service, trips in trips_by_service.items()
    }
    return labelled_union("service", counts)


def count_by_periods(all_trips: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count each service's pickups per period in one scan. Periods may overlap.

    Trips are pre-aggregated by day, so the cost per trip doesn't grow with the number of periods. A period
    with a ``None`` bound matches no trips.
    """
    if not periods:
        raise ValueError("at least one period is needed")
    in_any_period = reduce(
        operator.or_,
        (in_time_range(PICKUP, period.start, period.end) for period in periods),
    )
    daily_counts = (
        all_trips.filter(in_any_period)
        .groupBy(F.to_date(PICKUP).alias("day"))
        .agg(*_service_count_aggregates())
    )

    def summarize_period(period: Period) -> Column:
        in_period = in_time_range("day", period.start, period.end)
        return F.struct(
            F.lit(period.name).alias("period_name"),
            midnight_literal(period.start).alias("start_time"),
            midnight_literal(period.end).alias("end_time"),
            *[
                F.zeroifnull(F.sum(F.when(in_period, F.col(name)))).alias(name)
                for name in daily_counts.columns[1:]
            ],
        )

    return daily_counts.agg(
        F.array(*map(summarize_period, periods)).alias("periods")
    ).select(F.inline("periods"))


def vendor_monthly_share(trips: DataFrame) -> DataFrame:
    """Return each vendor's monthly drop-off count, share of the monthly total and month-over-month growth."""
    monthly_counts = (
        trips.filter(all_not_null(DROPOFF))
        .groupBy(month_start(DROPOFF).alias("dropoff_month"), "vendorid")
        .agg(F.count("*").alias("trip_count"))
    )
    vendor_window = Window.partitionBy("vendorid").orderBy("dropoff_month")
    is_consecutive_month = F.lag("dropoff_month").over(vendor_window) == F.add_months(
        "dropoff_month", -1
    )
    return monthly_counts.select(
        "*",
        (
            F.col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("dropoff_month"))
        ).alias("trip_share"),
        F.when(is_consecutive_month, F.lag("trip_count").over(vendor_window))
        .otherwise(0)
        .alias("previous_count"),
    ).withColumn(
        "growth",
        F.try_divide(F.col("trip_count") - F.col("previous_count"), "previous_count"),
    )


def service_zone_comparison(all_trips: DataFrame) -> DataFrame:
    """Compare yellow and green pickup counts by year and zone, including zones with only one service."""
    return (
        all_trips.filter(all_not_null(PICKUP, "pulocationid"))
        .groupBy(F.year(PICKUP).cast("bigint").alias("pickup_year"), "pulocationid")
        .agg(*_service_count_aggregates())
        .withColumn(
            "green_share",
            F.col("green_count") / (F.col("yellow_count") + F.col("green_count")),
        )
    )


def _service_count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("service") == service.name).alias(f"{service.name}_count")
        for service in SERVICES
    ]
