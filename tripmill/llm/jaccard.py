"""Exact similarity join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Entry (a, b) of the product is the overlap of two documents. Bounds derived from the set sizes prune the product
without missing any link (a pair that meets the similarity threshold):

1. Documents with identical shingle sets are deduplicated into one row.
2. A row of n shingles needs an overlap of at least ``threshold * n``, so rows with too many exclusive shingles
   are pruned.
3. Prefix filtering: with columns ordered rarest first, two linked rows must share a column that leaves enough
   remaining shingles in both.
4. Rows are partitioned into bounded blocks. Each candidate pair of blocks forms one *tile* of the product.
5. Rows in the *core* of a large near-duplicate cluster are already known to be linked, so they are not compared
   with each other.

Each tile emits a spanning forest and per-row link counts instead of all its pairs. The cost of a core is linear in
its size. Only rows outside it are compared with all their candidates, and that work is spread over many tiles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import integer_divide
from tripmill.llm.arrays import run_start_mask
from tripmill.llm.components import find_connected_components
from tripmill.llm.cores import build_core_links, find_cores
from tripmill.llm.documents import (
    select_texts_with_id,
    broadcast_if_small,
    deduplicate_by_id,
    exclude_documents,
)
from tripmill.llm.shingles import (
    build_shingle_matrix,
    count_exclusive_shingles,
    compute_shingle_digests,
)
from tripmill.llm.workers import python_steps
from tripmill.scratch import Transform, materialize
from tripmill.session import get_shuffle_partitions

# Number of tile columns converted to a dense matrix and multiplied at a time.
_PANEL_COLUMNS = 4096

# Below this block size, the overhead of the extra tiles outweighs the benefit.
_MIN_BLOCK_ROWS = 48

_NO_CORE = 0


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_rows: int = 1024,
    block_entries: int = 500_000,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other documents linked to it directly). Matching is case-insensitive
    for A-Z. A text with fewer than ``shingle_words`` words is a single shingle; a text that is null or has no words
    is never linked. The threshold is inclusive. Rows are deduplicated by id, rows with a null id are skipped, and
    other columns are ignored. Empty input gives an empty result.

    ``block_rows`` and ``block_entries`` limit block size, and therefore task memory, without affecting the result.
    Disabling ``count_links`` omits ``n_links`` and finds the same components faster in large, loose clusters.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must lie above 0 and at most at 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_texts_with_id(deduplicate_by_id(docs))
    with python_steps(docs.sparkSession) as step:
        digests = step(compute_shingle_digests(texts, shingle_words))
        distinct_sets = step(
            digests.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        candidates = broadcast_if_small(
            step(_prune_candidates(texts, distinct_sets, shingle_words, ratio))
        )
        matrix = step(
            build_shingle_matrix(texts.join(candidates, "doc_id"), shingle_words)
        )
        prefixes = step(_build_prefix_index(matrix, ratio, step))
        groups = step(_group_candidates(prefixes, step))
        cores = find_cores(
            matrix, groups, ratio, count_links, min(block_rows, _MIN_BLOCK_ROWS), step
        )
        block_pairs = step(
            _find_block_pairs(
                prefixes,
                step(_assign_blocks(groups, cores, block_rows, block_entries, step)),
                step,
            )
        )
        links = step(
            _multiply_tiles(
                matrix.join(broadcast_if_small(block_pairs), "doc_id"), ratio
            ).union(build_core_links(cores, step))
        )

        link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        components = distinct_sets.join(
            find_connected_components(links, step), "doc_id", "left"
        ).join(link_counts, "doc_id", "left")
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        components = components.select(
            "digest",
            F.coalesce("root", "doc_id").alias("component_id"),
            n_links.alias("n_links"),
        )
        result = digests.join(
            step(components.filter(F.col("n_links") > 0)), "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, the one with the smallest id. Rows with a null id are kept."""
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, shingle_words, threshold, count_links=False)
    return exclude_documents(
        docs, components.filter(F.col("component_id") != F.col("doc_id"))
    )


def _prune_candidates(
    texts: DataFrame, distinct_sets: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Return the distinct shingle sets that may share enough shingles to reach the threshold.

    Exclusive shingles are counted on a sample of the columns, at twice the fraction a row may have exclusive. This
    prunes rows that consist mostly of exclusive shingles; all others proceed to the exact product.
    """
    n_entries = (
        distinct_sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    exclusive_counts = count_exclusive_shingles(
        texts, shingle_words, min(2 * float(1 - ratio), 1.0), n_entries
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_private", F.lit(0))
    is_candidate = (
        max_overlap * ratio.denominator >= F.col("n_shingles") * ratio.numerator
    )
    return (
        distinct_sets.join(exclusive_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "copies")
    )


def _build_prefix_index(
    matrix: DataFrame, ratio: Fraction, step: Transform
) -> DataFrame:
    """Return the entries that can be a linked pair's rarest shared shingle, with their ``largest_partner`` size bound."""
    size = F.size("shingles").cast("bigint").alias("size")
    entries = matrix.select("doc_id", size, "shingles").select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = step(entries.groupBy("shingle").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    ranked = entries.join(frequencies, "shingle").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    max_overlap = F.col("rest").cast("bigint")
    max_size_sum = integer_divide(
        max_overlap * (ratio.numerator + ratio.denominator), ratio.numerator
    )
    return ranked.filter(
        max_overlap * ratio.denominator >= F.col("size") * ratio.numerator
    ).select(
        "doc_id",
        "shingle",
        "size",
        (max_size_sum - F.col("size")).alias("largest_partner"),
    )


def _group_candidates(prefixes: DataFrame, step: Transform) -> DataFrame:
    """Return ``size`` and ``centre`` for each row that shares a prefix shingle with another row.

    ``centre`` is the group key: the smallest id among the row and those it shares a prefix shingle with.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("rows")
    )
    shared_prefixes = prefixes.join(
        step(shingle_stats.filter(F.col("rows") > 1)), "shingle"
    )
    return shared_prefixes.groupBy("doc_id", "size").agg(
        F.min("centre").alias("centre")
    )


def _assign_blocks(
    groups: DataFrame,
    cores: DataFrame,
    block_rows: int,
    block_entries: int,
    step: Transform,
) -> DataFrame:
    """Assign each candidate row its ``core`` and a ``block``. A block never crosses a core boundary.

    Large groups are split into enough blocks to give every task some tiles. Beyond that, blocks are as large as
    memory allows, because a row is replicated once for every block it is paired with.
    """
    core = F.coalesce("core", F.lit(_NO_CORE)).alias("core")
    with_cores = groups.join(cores, "doc_id", "left").select(
        "doc_id", "size", "centre", core
    )
    splits_for_parallelism = F.least(
        F.count("*") / _MIN_BLOCK_ROWS,
        F.lit(3 * get_shuffle_partitions(groups.sparkSession) ** 0.5),
    )
    n_splits = F.ceil(
        F.greatest(
            F.count("*") / block_rows,
            F.sum("size") / block_entries,
            splits_for_parallelism,
        )
    )
    with_splits = with_cores.join(
        step(with_cores.groupBy("centre", "core").agg(n_splits.alias("parts"))),
        ["centre", "core"],
    )
    block = F.xxhash64("centre", "core", F.pmod(F.xxhash64("doc_id"), "parts"))
    return with_splits.select("doc_id", "core", block.alias("block"))


def _find_block_pairs(
    prefixes: DataFrame, blocks: DataFrame, step: Transform
) -> DataFrame:
    """Pair each row's ``block`` with every ``other_block``, possibly the same one, that may contain a new match.

    Entries are joined at core level first, so a row's own core is filtered out before the join fans out to blocks.
    """
    entries = step(prefixes.join(broadcast_if_small(blocks), "doc_id"))
    by_block = entries.groupBy(
        "shingle",
        F.col("core").alias("other_core"),
        F.col("block").alias("other_block"),
    )
    block_bounds = step(
        by_block.agg(
            F.min("size").alias("smallest"),
            F.max("largest_partner").alias("largest_wanted"),
        )
    )
    needs_comparison = (F.col("core") == _NO_CORE) | (
        F.col("core") != F.col("other_core")
    )
    probes = entries.join(
        step(block_bounds.select("shingle", "other_core").distinct()), "shingle"
    ).filter(needs_comparison)
    size_filter = (F.col("smallest") <= F.col("largest_partner")) & (
        F.col("size") <= F.col("largest_wanted")
    )
    candidate_pairs = probes.join(block_bounds, ["shingle", "other_core"]).filter(
        size_filter
    )
    return candidate_pairs.select("doc_id", "block", "other_block").distinct()


def _multiply_tiles(routed: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each linked row's smallest reachable id and link count within each tile."""
    tile_keys = {
        "low_block": F.least("block", "other_block"),
        "high_block": F.greatest("block", "other_block"),
    }
    tiles = (
        routed.withColumns(tile_keys)
        .repartition(get_shuffle_partitions(routed.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, ratio),
        "doc_id bigint, other_id bigint, n_links bigint",
    )


def _find_tile_links(tile: pa.Table, ratio: Fraction) -> pa.Table:
    doc_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )

    overlaps = _compute_overlaps(shingles.flatten().to_numpy(), sizes, left, right)
    unions = sizes[left, None] + sizes[right] - overlaps
    is_linked = overlaps * ratio.denominator >= unions * ratio.numerator
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])

    component_ids = doc_ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    n_links = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
    has_links = n_links > 0
    return pa.table(
        {
            "doc_id": doc_ids[has_links],
            "other_id": component_ids[has_links],
            "n_links": n_links[has_links],
        }
    )


def _compute_overlaps(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Multiply the ``left`` and ``right`` rows of a sparse binary matrix, accumulating over column panels.

    Columns with a single entry contribute to no pair and are skipped, so the diagonal is not meaningful.
    """
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for offset in range(0, n_columns, _PANEL_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _PANEL_COLUMNS])
        panel = np.zeros(
            (len(sizes), min(_PANEL_COLUMNS, n_columns - offset)), np.float32
        )
        panel[rows[start:end], columns[start:end] - offset] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps
