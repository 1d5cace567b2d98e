"""Catchments: the weakly connected components formed by each node's highest-weight outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.ordered import top_n_per_group
from tripmill.scratch import materialize


def find_catchments(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``main_target`` and its catchment's ID (the smallest node) and size.

    ``edges`` must have one row per (``source``, ``target``) pair, a ``weight`` and no self-loops. Ties on
    weight are broken by the smallest target.
    """
    edges = materialize(edges)
    top_edges = top_n_per_group(edges, ["source"], [F.desc("weight"), "target"], 1)
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    links = materialize(
        nodes.join(
            top_edges.selectExpr("source AS node", "target AS main_target"),
            "node",
            "left",
        )
    )
    members = links.join(_find_terminal_cycles(links), "node")
    catchments = members.groupBy("loop").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return members.join(catchments, "loop").drop("loop")


def _find_terminal_cycles(links: DataFrame) -> DataFrame:
    """Label each node with ``loop``, the smallest node in the cycle reached by following its links.

    Each node has one successor and sinks link to themselves, so every catchment has exactly one cycle. Pointer
    jumping doubles the walk length on each pass, so the number of passes is logarithmic in the node count.
    """
    successor = F.coalesce("main_target", "node")
    walks = links.select("node", successor.alias("end"), successor.alias("smallest"))
    min_node = F.least("walk.smallest", "onward.smallest").alias("smallest")
    for _ in range(links.count().bit_length()):
        walks = materialize(
            _self_join_walks(walks).select("walk.node", "onward.end", min_node)
        )
    # Every walk now ends on its cycle, and the walk starting there covers the entire cycle.
    return _self_join_walks(walks).select(
        "walk.node", F.col("onward.smallest").alias("loop")
    )


def _self_join_walks(walks: DataFrame) -> DataFrame:
    return walks.alias("walk").join(
        walks.alias("onward"), F.col("walk.end") == F.col("onward.node")
    )
