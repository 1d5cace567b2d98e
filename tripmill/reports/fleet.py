"""Fleet demand, utilization and idle time by zone and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import HOUR, SECOND, elapsed
from tripmill.operators.asof import with_next_event
from tripmill.operators.ordered import (
    top_n_per_group,
    running_sum,
    with_running_aggregates,
)
from tripmill.operators.records import to_trip_records
from tripmill.schema import DROPOFF, IMPLAUSIBLE_MILES, PICKUP


def _has_positive_duration() -> Column:
    """True for trips that end after they start."""
    return F.col(DROPOFF) > F.col(PICKUP)


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into two events (``is_departure``, ``time``, ``locationid``) in a single scan."""
    is_departure = F.col("is_departure")
    return trips.withColumn("is_departure", F.explode(F.lit([True, False]))).select(
        is_departure,
        F.when(is_departure, F.col(PICKUP)).otherwise(F.col(DROPOFF)).alias("time"),
        F.when(is_departure, F.col("pulocationid"))
        .otherwise(F.col("dolocationid"))
        .alias("locationid"),
    )


def _event_count_aggregates() -> list[Column]:
    is_departure = F.col("is_departure")
    return [
        F.count_if(is_departure).alias("departures"),
        F.count_if(~is_departure).alias("arrivals"),
    ]


def hour_of_week_demand(trips: DataFrame) -> DataFrame:
    """Return pick-up counts and mean speed per zone, weekday (Monday is 1) and hour.

    Speed is computed only from trips with a positive duration and a plausible distance.
    """
    miles = F.col("trip_distance")
    is_plausible = _has_positive_duration() & (miles > 0) & (miles < IMPLAUSIBLE_MILES)
    speed = F.sum(F.when(is_plausible, miles)) / F.sum(
        F.when(is_plausible, elapsed(PICKUP, DROPOFF, HOUR))
    )
    return (
        trips.filter(all_not_null(PICKUP, "pulocationid"))
        .groupBy(
            "pulocationid",
            (F.weekday(PICKUP) + 1).cast("bigint").alias("pickup_weekday"),
            F.hour(PICKUP).cast("bigint").alias("pickup_hour"),
        )
        .agg(F.count("*").alias("trip_count"), speed.alias("speed_mph"))
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per zone and hour, with a running total that resets at midnight."""
    hourly = (
        _explode_trip_events(trips)
        .filter(all_not_null("time", "locationid"))
        .groupBy(
            "locationid", F.to_date("time").alias("day"), F.hour("time").alias("hour")
        )
        .agg(*_event_count_aggregates())
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )
    return hourly.select(
        "locationid",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour")).alias(
            "hour_start"
        ),
        "departures",
        "arrivals",
        "net_flow",
        F.sum("net_flow")
        .over(Window.partitionBy("locationid", "day").orderBy("hour"))
        .alias("day_balance"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips, measured at pick-ups, and when it was first reached.

    Concurrency is the running sum of departures minus arrivals across all days, so it includes trips that
    began on earlier days.
    """
    event_counts = (
        _explode_trip_events(trips.filter(_has_positive_duration()))
        .groupBy("time")
        .agg(*_event_count_aggregates())
    )
    concurrency = with_running_aggregates(
        event_counts,
        [],
        ["time"],
        peak_trips=running_sum(F.col("departures") - F.col("arrivals")),
    )
    at_pickups = concurrency.filter(F.col("departures") > 0).select(
        F.to_date("time").alias("pickup_date"),
        "peak_trips",
        F.col("time").alias("peak_time"),
    )
    return top_n_per_group(
        at_pickups, ["pickup_date"], [F.desc("peak_trips"), "peak_time"], 1
    ).drop("place")


def wait_to_next_pickup(trips: DataFrame) -> DataFrame:
    """Match each drop-off to the same vendor's next pick-up in that zone and compute the wait in seconds."""
    valid_trips = to_trip_records(trips).filter(
        all_not_null("vendorid") & _has_positive_duration()
    )

    def select_events(zone_col: str, time_col: str) -> DataFrame:
        with_zone = valid_trips.filter(all_not_null(zone_col))
        return with_zone.select(
            "row_id",
            "vendorid",
            F.col(zone_col).alias("zone"),
            F.col(time_col).alias("time"),
        )

    matched = with_next_event(
        select_events("dolocationid", DROPOFF),
        select_events("pulocationid", PICKUP),
        ["vendorid", "zone"],
        "time",
        "row_id",
    )
    return matched.select(
        "row_id",
        F.col("next_event.row_id").alias("next_row_id"),
        elapsed("time", F.col("next_event.time"), SECOND).alias("wait_seconds"),
    )
