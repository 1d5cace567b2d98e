"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import Transform


def find_connected_components(edges: DataFrame, checkpoint: Transform) -> DataFrame:
    """Map each non-root ``doc_id`` to ``root``, the smallest id reachable via ``(doc_id, other_id)`` edges.

    Each iteration attaches every root to its smallest neighbour, flattens the trees by pointer jumping, and drops
    edges within a tree. The number of steps is logarithmic in the path length. The steps are min aggregations
    and joins, so a component is never collected in a single task.
    """
    edges = checkpoint(_canonicalize_edges(edges))
    roots = edges.select("doc_id", F.col("other_id").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy("doc_id").agg(F.min("other_id").alias("root"))
        roots = _compress_paths(checkpoint(roots.union(parents)), checkpoint)
        edges = checkpoint(
            _canonicalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "doc_id", roots), "other_id", roots
                )
            )
        )
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger id to the smaller, and deduplicate them."""
    endpoints = F.greatest("doc_id", "other_id").alias("doc_id"), F.least(
        "doc_id", "other_id"
    ).alias("other_id")
    return (
        edges.filter(F.col("doc_id") != F.col("other_id")).select(*endpoints).distinct()
    )


def _replace_with_roots(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``id_col`` with their roots, if any. ``moved`` flags the updated rows."""
    joined = df.join(
        roots.select(F.col("doc_id").alias(id_col), F.col("root").alias("above")),
        id_col,
        "left",
    )
    return joined.withColumns(
        {id_col: F.coalesce("above", id_col), "moved": F.col("above").isNotNull()}
    ).drop("above")


def _compress_paths(roots: DataFrame, checkpoint: Transform) -> DataFrame:
    while True:
        roots = checkpoint(_replace_with_roots(roots, "root", roots))
        if roots.filter("moved").isEmpty():
            return roots.select("doc_id", "root")
