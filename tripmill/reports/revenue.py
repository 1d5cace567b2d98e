"""Revenue reports by zone, borough, day and payment type.

Trips are pre-aggregated by zone id before joining the lookup. The join sees one row per zone or route, so
busy zones do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, all_not_null, nan_as_null
from tripmill.functions.money import to_cents, is_positive, to_amount
from tripmill.functions.times import date_literal, month_start, between_dates
from tripmill.operators.combine import union_all
from tripmill.operators.zones import join_zones
from tripmill.periods import Day, as_date
from tripmill.schema import CARD_PAYMENT, CASH_PAYMENT, PICKUP, ROUTE, SERVICES
from tripmill.sources.literals import create_literal_df


def aggregate_partial_revenue(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return ``trip_count`` and ``revenue_cents`` per key as partial totals that can be re-aggregated."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        F.sum(to_cents("total_amount")).alias("revenue_cents"),
    )


def revenue_by(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return ``trip_count`` and ``revenue`` per key. Revenue is null where no trip has an amount."""
    return (
        aggregate_partial_revenue(trips, *keys)
        .withColumn("revenue", to_amount("revenue_cents"))
        .drop("revenue_cents")
    )


def revenue_by_zone_name(
    zone_totals: DataFrame, zones: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum ``aggregate_partial_revenue`` output into ``trip_count`` and ``revenue`` per pick-up zone id and name."""
    return (
        join_zones(zone_totals, zones, "pulocationid", zone_name="zone_name")
        .groupBy(*keys, "pulocationid", "zone_name")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            to_amount(F.sum("revenue_cents")).alias("revenue"),
        )
    )


def zone_revenue(trips: DataFrame, zones: DataFrame, day: Day) -> DataFrame:
    """Return revenue per pick-up zone for the given day, sorted descending with nulls first."""
    zone_totals = aggregate_partial_revenue(
        trips.filter(between_dates(PICKUP, day, day)), "pulocationid"
    )
    return (
        revenue_by_zone_name(zone_totals, zones)
        .drop("trip_count")
        .orderBy(F.desc_nulls_first("revenue"), "pulocationid", "zone_name")
    )


def monthly_zone_revenue(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts, fares, tips, revenue and mean passengers per service, month and pick-up zone."""
    amount_cols = {
        "fares": "fare_amount",
        "tips": "tip_amount",
        "revenue": "total_amount",
    }
    totals = (
        all_trips.filter(all_not_null(PICKUP))
        .groupBy("service", month_start(PICKUP).alias("pickup_month"), "pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            *[
                F.sum(to_cents(source)).alias(name)
                for name, source in amount_cols.items()
            ],
            F.sum(F.col("passenger_count").cast("double")).alias("passengers"),
            F.count("passenger_count").alias("counted_trips"),
        )
    )
    return (
        join_zones(totals, zones, "pulocationid", zone_name="zone_name")
        .groupBy("service", "pickup_month", "pulocationid", "zone_name")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *[to_amount(F.sum(name)).alias(name) for name in amount_cols],
            F.try_divide(F.sum("passengers"), F.sum("counted_trips")).alias(
                "mean_passengers"
            ),
        )
    )


def borough_flow_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts and revenue by borough pair, origin and overall; ``grain`` is the aggregation level."""
    flows = join_zones(
        aggregate_partial_revenue(trips, *ROUTE),
        zones,
        "pulocationid",
        pickup_borough="borough",
    )
    flows = join_zones(flows, zones, "dolocationid", dropoff_borough="borough")
    # A rollup of empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = create_literal_df(trips.sparkSession, [(0,)], "trip_count bigint")
    grain = F.when(F.grouping("pickup_borough") == 1, "all").when(
        F.grouping("dropoff_borough") == 1, "origin"
    )
    return (
        union_all([flows, placeholder])
        .rollup("pickup_borough", "dropoff_borough")
        .agg(
            grain.otherwise("pair").alias("grain"),
            F.sum("trip_count").alias("trip_count"),
            to_amount(F.sum("revenue_cents")).alias("revenue"),
        )
        .select("grain", "pickup_borough", "dropoff_borough", "trip_count", "revenue")
        .filter((F.col("trip_count") > 0) | (F.col("grain") == "all"))
    )


def payment_mix_monthly(all_trips: DataFrame) -> DataFrame:
    """Count card, cash and other trips per service and month, with the tip-to-fare ratio of card trips."""
    is_card = F.col("payment_type") == CARD_PAYMENT
    is_cash = F.col("payment_type") == CASH_PAYMENT
    is_tip_eligible = (
        is_card & is_positive("fare_amount") & (nan_as_null("tip_amount") >= 0)
    )
    tips, fares = (
        F.sum(F.when(is_tip_eligible, to_cents(name)))
        for name in ("tip_amount", "fare_amount")
    )
    return (
        all_trips.filter(all_not_null(PICKUP))
        .groupBy("service", month_start(PICKUP).alias("pickup_month"))
        .agg(
            F.count_if(is_card).alias("card_trips"),
            F.count_if(is_cash).alias("cash_trips"),
            (F.count("*") - F.count_if(is_card) - F.count_if(is_cash)).alias(
                "other_trips"
            ),
            (tips / fares).alias("card_tip_rate"),
        )
    )


def daily_trend(
    all_trips: DataFrame, first_day: Day, last_day: Day, window_days: int = 7
) -> DataFrame:
    """Return trip counts and revenue per service for every day in an inclusive date range.

    Includes a moving average of the trip count and a running total of revenue.
    """
    day_count = (as_date(last_day) - as_date(first_day)).days + 1
    calendar = all_trips.sparkSession.range(day_count, numPartitions=1).select(
        F.explode(F.lit([service.name for service in SERVICES])).alias("service"),
        F.date_add(date_literal(first_day), F.col("id").cast("int")).alias(
            "pickup_date"
        ),
    )
    daily = aggregate_partial_revenue(
        all_trips.filter(between_dates(PICKUP, first_day, last_day)),
        "service",
        F.to_date(PICKUP).alias("pickup_date"),
    )
    service_window = Window.partitionBy("service").orderBy("pickup_date")
    return (
        calendar.join(daily, ["service", "pickup_date"], "left")
        .fillna(0, ["trip_count", "revenue_cents"])
        .select(
            "service",
            "pickup_date",
            "trip_count",
            to_amount("revenue_cents").alias("revenue"),
            F.avg("trip_count")
            .over(service_window.rowsBetween(1 - window_days, 0))
            .alias("week_mean"),
            to_amount(F.sum(F.round("revenue_cents")).over(service_window)).alias(
                "revenue_to_date"
            ),
        )
    )
