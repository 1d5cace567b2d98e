"""All-pairs shortest paths in a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``weight`` from each ``source`` to every other reachable ``target``.

    ``edges`` must have one row per (``source``, ``target``) pair, a positive ``weight`` and no self-loops. Ties go
    to the path with the fewest ``legs``. The maximum path length doubles on each pass: a shortest path with more
    than n legs starts with a shortest path of exactly n legs, so only those need extending.
    """
    paths = materialize(
        edges.select(
            "source", "target", "weight", F.lit(1).cast("bigint").alias("legs")
        )
    )
    max_legs = 1
    while not (frontier := paths.filter(F.col("legs") == max_legs)).isEmpty():
        paths = materialize(
            _keep_shortest_per_pair(paths.unionByName(_extend_paths(frontier, paths)))
        )
        max_legs *= 2
    return paths


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each prefix with every suffix that starts at its target, dropping paths that end at their source."""
    # The join has a high fan-out, so repartition across all cores even if the input is small.
    num_partitions = prefixes.sparkSession.sparkContext.defaultParallelism
    return (
        prefixes.toDF("source", "via", "head_weight", "head_legs")
        .repartition(num_partitions, "source")
        .join(suffixes.withColumnRenamed("source", "via"), "via")
        .filter("source != target")
        .selectExpr(
            "source",
            "target",
            "head_weight + weight AS weight",
            "head_legs + legs AS legs",
        )
    )


def _keep_shortest_per_pair(paths: DataFrame) -> DataFrame:
    # The numeric min uses a hash aggregate, leaving few rows for the struct min, which needs a sort aggregate.
    return (
        paths.groupBy("source", "target", "legs")
        .agg(F.min("weight").alias("weight"))
        .groupBy("source", "target")
        .agg(F.min(F.struct("weight", "legs")).alias("best"))
        .select("source", "target", "best.*")
    )
