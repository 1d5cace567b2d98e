"""Clustering of zones by their hourly pick-up distribution."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.schema import PICKUP
from tripmill.scratch import materialize

_MAX_INIT_ATTEMPTS = 20

logger = logging.getLogger(__name__)


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the trip count and ``profile`` (24 hourly shares) of each zone with at least ``min_trips`` pick-ups."""
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    zone_counts = (
        trips.filter(all_not_null(PICKUP, "pulocationid"))
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("trip_count"), counts_by_hour.alias("by_hour"))
    )
    hourly_shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col("trip_count"),
    )
    return zone_counts.filter(F.col("trip_count") >= min_trips).select(
        "pulocationid", "trip_count", hourly_shares.alias("profile")
    )


def cluster_zone_profiles(
    trips: DataFrame,
    clusters: int,
    min_trips: int,
    seed: int = 0,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Cluster zones by hourly profile, running k-means until the assignments stop changing.

    A cluster's id is its smallest zone id, and ``centre_distance`` is the Euclidean distance from a zone's profile
    to its centroid. If there are at most ``clusters`` distinct profiles, each forms its own cluster. Logs a
    warning if k-means has not converged after ``max_iterations``.
    """
    profiles = materialize(build_hourly_profiles(trips, min_trips))
    if profiles.select("profile").distinct().count() <= clusters:
        assignments = profiles.withColumns(
            {"cluster": F.col("profile"), "centre_distance": F.lit(0.0)}
        )
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        model = _fit_k_means(features_df, clusters, seed, max_iterations)
        centroid = F.array(*[F.lit(centre) for centre in model.clusterCenters()])[
            F.col("cluster")
        ]
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        assignments = model.transform(features_df).withColumn(
            "centre_distance", distance
        )
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "pulocationid", "trip_count", "cluster_id", "centre_distance"
    )


def _fit_k_means(
    features_df: DataFrame, clusters: int, seed: int, max_iterations: int
) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        k_means = KMeans(
            k=clusters,
            seed=seed + attempt,
            tol=1e-12,
            maxIter=max_iterations,
            predictionCol="cluster",
        )
        model = k_means.fit(features_df)
        if model.summary.numIter >= max_iterations:
            logger.warning(
                "k-means had not settled after %d iterations", max_iterations
            )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found no {clusters} non-empty clusters in {_MAX_INIT_ATTEMPTS} starts"
    )
