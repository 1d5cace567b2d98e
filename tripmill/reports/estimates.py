"""Approximate metrics based on bounded-size sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, nan_as_null, replace_nan_with_null
from tripmill.functions.times import month_start
from tripmill.operators.combine import labelled_union
from tripmill.operators.sampling import stratified_sample
from tripmill.schema import PICKUP, ROUTE

# 2**15 HyperLogLog registers: at most 32 KiB per sketch, for a standard error of about 0.6%.
SKETCH_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct routes in each pickup month."""
    return (
        trips.filter(all_not_null(PICKUP, *ROUTE))
        .groupBy(month_start(PICKUP).alias("pickup_month"))
        .agg(F.hll_sketch_agg(F.xxhash64(*ROUTE), SKETCH_BITS).alias("route_sketch"))
    )


def distinct_route_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per month and per year using only the monthly sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("route_sketch")).alias(
        "route_estimate"
    )
    estimates_by_grain = {
        grain: sketches.groupBy(
            F.trunc("pickup_month", grain).alias("period_start")
        ).agg(estimate)
        for grain in ("month", "year")
    }
    return labelled_union("grain", estimates_by_grain)


def fare_quantiles(all_trips: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate fare percentiles by service and month, one row per percentile. Each estimate is an observed fare."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        all_trips.filter(all_not_null(PICKUP, nan_as_null("fare_amount")))
        .groupBy("service", month_start(PICKUP).alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.percentile_approx("fare_amount", fractions, QUANTILE_ACCURACY).alias(
                "fare_estimate"
            ),
        )
        .withColumn("percent_level", F.lit(list(percentiles)).cast("array<bigint>"))
    )
    exploded_quantiles = monthly_quantiles.select(
        "service",
        "pickup_month",
        "trip_count",
        F.inline(F.arrays_zip("percent_level", "fare_estimate")),
    )
    return exploded_quantiles.select(
        "service", "pickup_month", "percent_level", "trip_count", "fare_estimate"
    )


def sample_by_pickup_zone(
    trips: DataFrame, sampling_interval: int, seed: int
) -> DataFrame:
    """Return a reproducible stratified sample covering every pickup zone, with weights that sum to the trip count."""
    return replace_nan_with_null(
        stratified_sample(trips, ["pulocationid"], "row_id", sampling_interval, seed)
    )
