"""Louvain community detection (Blondel et al., 2008) on a weighted graph, with synchronous node updates.

The method optimizes modularity: the fraction of edge weight within communities, minus the fraction expected
if edges were placed at random. The second term prevents the trivial optimum of a single community containing
every node.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.scratch import materialize


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by its smallest node.

    ``edges`` must have ``source``, ``target`` and a positive ``weight``; direction is ignored. A higher
    ``resolution`` gives smaller communities. Iteration stops when the modularity gain falls below ``min_gain``.
    """
    undirected = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    # Add a zero-weight self-loop to every node so that its current community is always a candidate.
    graph = _sum_edge_weights(
        undirected.union(undirected.select("source", "source", F.lit(0)))
    )
    total_weight = graph.agg(F.sum("weight")).first()[0]
    assignments = graph.select(
        F.col("source").alias("node"), F.col("source").alias("community")
    ).distinct()
    while (
        total_weight
        and (mapping := _run_local_moving(graph, total_weight, resolution, min_gain))
        is not None
    ):
        assignments = _relabel(assignments, "community", mapping)
        graph = _sum_edge_weights(
            _relabel(_relabel(graph, "source", mapping), "target", mapping)
        )
    assignments = materialize(assignments)
    labels = assignments.groupBy("community").agg(F.min("node").alias("name"))
    return assignments.join(labels, "community").select(
        "node", F.col("name").alias("community")
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their community IDs."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("community").alias("label")
    )
    return df.join(labels, column).withColumn(column, F.col("label")).drop("label")


def _run_local_moving(
    graph: DataFrame, total_weight: float, resolution: float, min_gain: float
) -> DataFrame | None:
    """Run the local moving phase from singleton communities. Return ``None`` if no pass gains ``min_gain``."""
    degrees = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = materialize(
        degrees.selectExpr("*", "node AS community", "degree AS volume", "1L AS nodes")
    )
    best_assignments, best_modularity = None, None
    while True:
        reassigned = materialize(
            _reassign_nodes(graph, assignments, resolution / total_weight)
        )
        modularity, moved_count = reassigned.agg(
            F.sum("fit_before") / total_weight, F.count_if("has_moved")
        ).first()
        if best_modularity is not None:
            if modularity < best_modularity + min_gain:
                return best_assignments
            best_assignments = assignments
        if not moved_count:
            return best_assignments
        assignments = reassigned.select(assignments.columns)
        best_modularity = modularity


def _reassign_nodes(
    graph: DataFrame, assignments: DataFrame, penalty: float
) -> DataFrame:
    """Assign each node to the neighbouring community with the highest modularity gain.

    ``assignments`` holds each node's ``degree`` and its community's total degree (``volume``) and size (``nodes``).
    ``fit_before`` scores a node's community before the move. Its sum over all nodes, divided by the total
    weight, is the modularity of ``assignments`` up to a constant.
    """
    sources = assignments.toDF("source", "degree", "home", "home_volume", "home_nodes")
    neighbours = assignments.toDF(
        "target", "target_degree", "choice", "volume", "nodes"
    )
    candidates = (
        graph.join(sources, "source")
        .join(neighbours, "target")
        .groupBy("source", "degree", "home", "home_nodes", "choice", "volume", "nodes")
        # Ignore self-loop weight, which is the same whichever community the node joins.
        .agg(F.expr("sum(if(source = target, 0, weight)) AS weight"))
    )
    # Two singletons that choose each other would swap forever, so only the lower-degree one may move.
    would_swap = F.expr(
        "nodes = 1 AND home_nodes = 1 AND (volume, home) < (degree, choice)"
    )
    is_current = F.expr("choice = home")
    gain = F.col("weight") - penalty * F.col("degree") * F.expr(
        "volume - if(choice = home, degree, 0)"
    )
    best_community = F.max_by("choice", F.struct(gain, is_current, "choice"))
    by_community = Window.partitionBy("community")
    return (
        candidates.filter(~would_swap)
        .groupBy(F.col("source").alias("node"), "degree", "home")
        .agg(
            best_community.alias("community"),
            (best_community != F.col("home")).alias("has_moved"),
            F.max(F.when(is_current, gain)).alias("fit_before"),
        )
        .withColumns(
            {
                "volume": F.sum("degree").over(by_community),
                "nodes": F.count("*").over(by_community),
            }
        )
    )
