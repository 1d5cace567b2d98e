"""Anomaly scoring for trips.

Each feature of a trip is compared with a peer group: distance with trips on the same route, duration with
trips of similar distance at that hour, and so on. The baselines are medians and interquartile ranges, which
are robust to outliers, and are computed from histograms of bounded size.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, log_scale
from tripmill.learning.features import distance_band, is_weekend, trip_minutes
from tripmill.schema import CHARGE_COLUMNS, PICKUP, ROUTE
from tripmill.scratch import materialize


class AnomalyFeature(NamedTuple):
    """The columns that define a feature's peer groups, and the lower bound on a group's spread."""

    peers: tuple[str, ...]
    min_spread: float


ANOMALY_FEATURES = {
    "distance": AnomalyFeature(ROUTE, 0.1),
    "duration": AnomalyFeature(("distance_band", "hour", "weekend"), 0.2),
    "fare": AnomalyFeature(("distance_band", "ratecodeid", "year"), 0.15),
    "tip": AnomalyFeature(("distance_band", "payment_type"), 0.5),
    "total": AnomalyFeature(("vendorid",), 0.5),
}

# Peer groups smaller than this fall back to the global baseline.
MIN_PEERS = 10

# Trips scoring at or above this are flagged as anomalies.
ANOMALY_THRESHOLD = 6.0

_BINS_PER_UNIT = 50

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _extract_features(trips: DataFrame) -> DataFrame:
    """Return each trip's log-scaled value and peer group key for every feature."""
    feature_cols = {
        "distance": F.col("trip_distance"),
        "duration": trip_minutes(),
        "fare": F.col("fare_amount"),
        "tip": F.col("tip_amount"),
        "total": F.col("total_amount")
        - reduce(operator.add, map(F.zeroifnull, CHARGE_COLUMNS)),
    }
    grouping_cols = {
        "distance_band": distance_band(4),
        "hour": F.hour(PICKUP),
        "weekend": is_weekend().cast("int"),
        "year": F.year(PICKUP),
    }
    # Use a sentinel because xxhash64 skips nulls, so (null, x) and (x, null) would collide.
    peer_group_keys = [
        F.xxhash64(
            *[F.coalesce(peer_col, F.lit(-1_000)) for peer_col in feature.peers]
        ).alias(f"{name}_peers")
        for name, feature in ANOMALY_FEATURES.items()
    ]
    log_values = [log_scale(name).alias(name) for name in ANOMALY_FEATURES]
    return trips.withColumns(feature_cols | grouping_cols).select(
        "row_id", *log_values, *peer_group_keys
    )


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute ``centre`` and ``spread`` per ``aspect`` and ``peer_group``; a null group holds the global baseline."""
    stack_args = ", ".join(
        f"'{name}', {name}_peers, bigint(rint({name} * {_BINS_PER_UNIT}))"
        for name in ANOMALY_FEATURES
    )
    histograms = (
        _extract_features(trips)
        .selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, peer_group, bin)"
        )
        .filter(all_not_null("bin"))
        .groupBy("aspect", "peer_group", "bin")
        .count()
    )
    quartiles = F.percentile(
        F.col("bin") / _BINS_PER_UNIT, [0.25, 0.5, 0.75], F.col("count")
    )
    return (
        histograms.groupingSets(
            [["aspect", "peer_group"], ["aspect"]], "aspect", "peer_group"
        )
        .agg(
            F.sum("count").alias("peers"),
            quartiles[1].alias("centre"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        )
        .filter(F.col("peer_group").isNull() | (F.col("peers") >= MIN_PEERS))
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` with each feature's deviation from its baseline, as a robust z-score.

    ``anomaly_score`` is the Euclidean norm of the deviations and ``main_aspect`` is the feature with the largest
    absolute deviation. A missing feature has a null deviation and does not contribute to the score.
    """
    baselines = materialize(baselines)
    global_baselines = {
        row.aspect: row
        for row in baselines.filter(F.col("peer_group").isNull()).take(
            len(ANOMALY_FEATURES)
        )
    }
    features_df = _extract_features(trips)
    deviations = {}
    for name, feature in ANOMALY_FEATURES.items():
        feature_baselines = baselines.filter(F.col("aspect") == name).select(
            "peer_group", "centre", "spread"
        )
        features_df = features_df.join(
            feature_baselines.toDF(f"{name}_peers", f"{name}_centre", f"{name}_spread"),
            f"{name}_peers",
            "left",
        )
        centre, spread = (
            F.coalesce(
                f"{name}_{stat}", F.lit(getattr(global_baselines.get(name), stat, None))
            )
            for stat in ("centre", "spread")
        )
        deviations[f"{name}_deviation"] = (F.col(name) - centre) / F.greatest(
            spread, F.lit(feature.min_spread)
        )

    abs_deviations = F.col("sizes")
    sum_of_squares = F.aggregate(
        abs_deviations, F.lit(0.0), lambda acc, x: acc + F.coalesce(x * x, F.lit(0.0))
    )
    max_index = (
        F.array_position(abs_deviations, F.array_max(abs_deviations)).cast("int") - 1
    )
    return (
        features_df.withColumns(deviations)
        .withColumn("sizes", F.array(*map(F.abs, deviations)))
        .withColumns(
            {
                "anomaly_score": F.sqrt(sum_of_squares),
                "main_aspect": F.get(F.lit(list(ANOMALY_FEATURES)), max_index),
            }
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
        .select("row_id", "anomaly_score", "is_anomaly", "main_aspect", *deviations)
    )
