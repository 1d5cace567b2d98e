"""Link detection within large groups of near-duplicates, using one comparison per row.

The *consensus* of a group is the set of shingles found in a majority of its rows. If rows a and b have i and j of
its c shingles, they share at least i + j - c. The Jaccard threshold test thus splits into one term per row, its
*slack*, and any two rows with non-negative slack are linked. Such rows form a *core* and need no pairwise comparison.

If only connected components are needed, a core can include all rows linked to the *hub*, the row with maximum slack.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.documents import broadcast_if_small
from tripmill.scratch import Transform


def find_cores(
    shingle_sets: DataFrame,
    assignments: DataFrame,
    threshold: Fraction,
    require_clique: bool,
    tile_size: int,
    checkpoint: Transform,
) -> DataFrame:
    """Return ``doc_id``, ``copies`` and ``core`` for the rows of ``shingle_sets`` that belong to a core.

    ``assignments`` maps each ``doc_id`` to its group's ``centre``. Groups of up to ``tile_size`` rows fit in one tile
    and need no core; groups with the same consensus share a core. With ``require_clique``, every pair of rows in a
    core is linked; otherwise the rows are only guaranteed to be connected.
    """
    slack_df = checkpoint(
        _compute_slack(shingle_sets, assignments, threshold, tile_size, checkpoint)
    )
    if require_clique:
        return slack_df.filter(F.col("slack") >= 0).drop("slack")
    hubs = slack_df.groupBy("core").agg(
        F.max_by("doc_id", F.struct("slack", "doc_id")).alias("doc_id")
    )
    pivots = checkpoint(
        shingle_sets.join(broadcast_if_small(checkpoint(hubs)), "doc_id").select(
            "core", F.col("shingles").alias("pivot")
        )
    )
    candidates = shingle_sets.join(
        broadcast_if_small(slack_df.select("doc_id", "core")), "doc_id"
    ).join(broadcast_if_small(pivots), "core")
    is_linked = (
        _overlap_margin(_pivot_overlap(), _size("shingles") + _size("pivot"), threshold)
        >= 0
    )
    return checkpoint(candidates.filter(is_linked).select("doc_id", "copies", "core"))


def build_core_links(cores: DataFrame, checkpoint: Transform) -> DataFrame:
    """Return core rows in the tile output format: the core's smallest id as ``other_id``, and ``n_links`` within it."""
    core_stats = checkpoint(
        cores.groupBy("core").agg(
            F.min("doc_id").alias("other_id"), F.sum("copies").alias("documents")
        )
    )
    n_links = (F.col("documents") - F.col("copies")).alias("n_links")
    return cores.join(core_stats, "core").select("doc_id", "other_id", n_links)


def _compute_slack(
    shingle_sets: DataFrame,
    assignments: DataFrame,
    threshold: Fraction,
    tile_size: int,
    checkpoint: Transform,
) -> DataFrame:
    """Compute ``slack`` for each row of a large group, with the hash of the group's consensus as ``core``."""
    large_groups = (
        assignments.groupBy("centre")
        .agg(F.count("*").alias("voters"))
        .filter(F.col("voters") > tile_size)
    )
    members = shingle_sets.join(
        broadcast_if_small(
            checkpoint(
                assignments.select("doc_id", "centre").join(large_groups, "centre")
            )
        ),
        "doc_id",
    )
    shingle_counts = (
        members.withColumn("shingle", F.explode("shingles"))
        .groupBy("centre", "voters", "shingle")
        .count()
    )
    # A consensus has fewer than twice as many shingles as the average row, regardless of group size.
    majority_shingles = shingle_counts.filter(
        2 * F.col("count") > F.col("voters")
    ).groupBy("centre")
    consensus = majority_shingles.agg(
        F.sort_array(F.collect_list("shingle")).alias("pivot")
    )
    candidates = members.join(
        broadcast_if_small(
            checkpoint(consensus.withColumn("core", F.xxhash64("pivot")))
        ),
        "centre",
    )
    slack = _overlap_margin(
        2 * _pivot_overlap() - _size("pivot"), 2 * _size("shingles"), threshold
    )
    return candidates.select("doc_id", "copies", "core", slack.alias("slack"))


def _overlap_margin(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Return a margin that is non-negative if and only if two sets meet the Jaccard similarity ``threshold``."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        - size_sum * threshold.numerator
    )


def _pivot_overlap() -> Column:
    return _size(F.array_intersect("shingles", "pivot"))


def _size(shingles: Column | str) -> Column:
    return F.size(shingles).cast("bigint")
