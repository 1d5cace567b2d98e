"""Volumes, travel times and ride-sharing potential of routes. A route is an ordered pair of zones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, integer_divide
from tripmill.functions.times import MICROSECOND, SECOND, elapsed, to_micros, time_slot
from tripmill.operators.quantiles import interpolated_quantiles
from tripmill.schema import DROPOFF, PICKUP, ROUTE, TRIP_KEY

# Time bucket width as a multiple of the pooling window. Wide buckets limit replication near their boundaries.
_WINDOWS_PER_BUCKET = 48


def route_counts(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per route, excluding trips with a null pick-up or drop-off zone."""
    return (
        trips.filter(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trip_count"))
    )


def heavy_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a non-null route.

    The counts are exact. Route cardinality is low enough for partial aggregation in each task, and unlike
    frequent-item sketches, the partial counts are merged in parallel.
    """
    counts = route_counts(trips)
    total = counts.agg(F.sum("trip_count")).scalar()
    return counts.filter(F.col("trip_count") / total >= min_share)


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile of positive trip durations per route, in seconds."""
    durations = trips.filter(
        all_not_null(*ROUTE) & (F.col(DROPOFF) > F.col(PICKUP))
    ).select(*ROUTE, elapsed(PICKUP, DROPOFF, SECOND).alias("seconds"))
    quantiles = interpolated_quantiles(
        durations, ROUTE, "seconds", median_seconds=0.5, p90_seconds=0.9
    )
    return quantiles.withColumnRenamed("group_size", "trip_count")


def poolable_trips(trips: DataFrame, pooling_window: timedelta) -> DataFrame:
    """Count distinct trips, poolable trips and poolable pairs per route.

    Two trips are poolable if they depart within ``pooling_window`` of each other on the same route.

    Pairs are never materialized. Departures are counted per timestamp, and differences of running totals give
    the number of neighbours. Each route is partitioned into time buckets that are processed independently;
    departures within ``pooling_window`` of a bucket boundary are replicated to the adjacent bucket.
    """
    window_micros = to_micros(pooling_window)
    bucket_micros = max(window_micros, 1) * _WINDOWS_PER_BUCKET

    def get_bucket(offset: int) -> Column:
        return integer_divide(F.col("instant") + offset, bucket_micros)

    def count_departures_through(offset: int) -> Column:
        window_spec = Window.partitionBy(*ROUTE, "stretch").orderBy("instant")
        return F.zeroifnull(
            F.sum("departures").over(
                window_spec.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    buckets = F.explode(
        F.sequence(get_bucket(-window_micros), get_bucket(window_micros))
    )
    departure_counts = (
        trips.filter(all_not_null(PICKUP, *ROUTE))
        .select(*TRIP_KEY)
        .distinct()
        .select(*ROUTE, time_slot(PICKUP, MICROSECOND).alias("instant"))
        .withColumn("stretch", buckets)
        .groupBy(*ROUTE, "stretch", "instant")
        .agg(F.count("*").alias("departures"))
    )
    return (
        departure_counts.withColumn(
            "partners",
            count_departures_through(window_micros)
            - count_departures_through(-window_micros - 1)
            - 1,
        )
        .filter(F.col("stretch") == get_bucket(0))
        .groupBy(*ROUTE)
        .agg(
            F.sum("departures").alias("trip_count"),
            F.sum(
                F.when(F.col("partners") > 0, F.col("departures")).otherwise(0)
            ).alias("poolable_count"),
            integer_divide(F.sum(F.col("departures") * F.col("partners")), 2).alias(
                "pair_count"
            ),
        )
    )
