"""PageRank of a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.combine import join_null_safe
from tripmill.scratch import intermediates, materialize

# Number of iterations run in a single plan before truncating the lineage and checking convergence.
_STEPS_PER_CHECKPOINT = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability under a random walk.

    ``edges`` must have a non-null ``source`` and ``target`` and a positive ``weight``. With probability ``damping``
    the walk follows an edge chosen by weight; otherwise, and at dangling nodes, it teleports to a random node.
    The scores sum to 1, with an L1 error of at most ``tolerance``.

    Uses power iteration, with one join and one aggregation per iteration. Teleports go through a virtual node with
    a null ID, which avoids both all-pairs edges and a sum over the dangling nodes in each iteration.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    with intermediates(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        endpoints = edges.select("source", "weight").union(
            edges.select("target", F.lit(0))
        )
        nodes = checkpoint(
            endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
        )
        node_count = max(nodes.count(), 1)
        transitions = checkpoint(_build_transitions(edges, nodes, node_count, damping))
        scores = nodes.select("source", F.lit(1 / node_count).alias("share"))

        # Every node reaches the virtual node with probability >= 1 - damping, so each iteration reduces the error.
        contraction, error = damping**_STEPS_PER_CHECKPOINT, 2.0
        # Real nodes hold at least damping / (1 + damping) of the mass, and normalizing it to 1 amplifies the error.
        while 2 * error * (1 + damping) / damping > tolerance:
            previous, scores = scores, checkpoint(
                _propagate_scores(scores, transitions)
            )
            error = min(
                error * contraction,
                _l1_distance(previous, scores) * contraction / (1 - contraction),
            )

        real_nodes = scores.filter(F.col("source").isNotNull())
        score = F.col("share") / real_nodes.agg(F.sum("share")).scalar()
        return materialize(
            real_nodes.select(F.col("source").alias("node"), score.alias("score"))
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) along each edge, and to and from the virtual node."""
    probability = damping * F.col("weight") / F.col("outgoing")
    edge_transitions = edges.join(nodes, "source").select(
        "source", "target", probability.alias("chance")
    )
    to_virtual = nodes.select(
        "source", F.lit(None), F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    )
    from_virtual = nodes.select(F.lit(None), "source", F.lit(damping / node_count))
    virtual_self_loop = edges.sparkSession.range(1).select(
        F.lit(None), F.lit(None), F.lit(1 - damping)
    )
    return (
        edge_transitions.union(to_virtual)
        .union(from_virtual)
        .union(virtual_self_loop)
        .hint("rebalance")
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    for _ in range(_STEPS_PER_CHECKPOINT):
        by_target = join_null_safe(scores, transitions, ["source"]).groupBy(
            F.col("target").alias("source")
        )
        scores = by_target.agg(F.sum(F.col("share") * F.col("chance")).alias("share"))
    return scores


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    diff = (
        current.union(previous.select("source", -F.col("share")))
        .groupBy("source")
        .agg(F.sum("share").alias("by"))
    )
    return diff.agg(F.sum(F.abs("by"))).first()[0] or 0.0
