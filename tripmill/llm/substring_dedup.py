"""Cross-document substring deduplication using seed-and-extend matching.

In each window of the minimum length, winnowing selects the word n-gram with the smallest hash as the *anchor*.
Identical windows select the same anchor, so no duplicate is missed, although only one position in 13 is an anchor.
An anchor shared by two or more documents is a *seed*. Each occurrence of a seed is extended left and right
against the seed's first occurrence, its *leader*, which keeps the cost linear in the number of duplicates.

Two later documents may still match each other after both diverge from the leader. Windows left unresolved by
extension are therefore grouped by seed and by left and right context, which resolves them exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import Words, run_start_mask
from tripmill.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    select_texts_with_id,
    let,
    deduplicate_by_id,
    sanitized_text,
    join_findings,
    word_count,
    extract_words,
)
from tripmill.llm.spans import (
    covered_length,
    merge_spans,
    spans_or_empty,
    outside_spans,
)
from tripmill.llm.workers import map_texts, python_steps
from tripmill.operators.ordered import top_n_per_group
from tripmill.scratch import Transform, materialize

# The windows that select an anchor start between ``most_left`` and ``least_left`` words before its ``position``.
_ANCHORS_SCHEMA = (
    "doc_id bigint, anchor bigint, position int, least_left int, most_left int"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalization, ignoring the whitespace between them. Duplicates are detected on the
    original input, before any removal, and repeats within one document are kept. ``anchor_words`` (default: half of
    ``min_words``) affects only performance: a smaller value gives fewer anchors but more spurious matches.

    Returns the documents with duplicate words and their trailing whitespace removed from ``text``. Adds
    ``n_words``, ``n_removed`` and ``removed_words`` (the maximal duplicate spans), replacing existing columns with
    those names. Null, empty and short texts and rows with a null id pass through unchanged. Rows are deduplicated
    by id first. Empty input produces empty output.
    """
    anchor_words = (min_words + 1) // 2 if anchor_words is None else anchor_words
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor must have between 1 and min_words words")
    docs = deduplicate_by_id(docs)
    with python_steps(docs.sparkSession) as checkpoint:
        seeds = checkpoint(
            _find_seeds(select_texts_with_id(docs), min_words, anchor_words, checkpoint)
        )
        extended = checkpoint(
            _extend_seeds(seeds, min_words - anchor_words, checkpoint)
        )
        matches = extended.filter(
            F.col("is_later")
            & (F.col("left") + anchor_words + F.col("right") >= min_words)
        )
        duplicate_spans = matches.select(
            "doc_id",
            (F.col("position") - F.col("left")).alias("start"),
            (F.col("position") + anchor_words + F.col("right")).alias("end"),
        ).union(
            _find_remaining_duplicates(extended, min_words, anchor_words, checkpoint)
        )
        removals = materialize(merge_spans(duplicate_spans, "removed_words"))

    spans = F.col("removed_words")
    spaced_words = F.regexp_extract_all(
        sanitized_text(),
        F.lit(f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*"),
        0,
    )
    deduplicated_text = F.array_join(outside_spans(spaced_words, spans), "")
    return join_findings(docs, removals).withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text),
            "removed_words": spans_or_empty(spans),
            "n_words": word_count(sanitized_text()),
            "n_removed": covered_length(spans_or_empty(spans)),
        }
    )


def _winnow(chunk: pa.RecordBatch, min_words: int, anchor_words: int) -> pa.RecordBatch:
    """Select the anchors for a chunk of texts. Ties within a window go to the leftmost n-gram."""
    words = Words.of_texts(chunk["text"])
    positions = np.arange(max(len(words.hashes) - anchor_words + 1, 0))
    hashes = words.rolling.of(positions, anchor_words)
    # Pack the position into the low bits, so the sliding-window minimum also gives the argmin.
    minima = (hashes >> 32 << 32) | positions.view(np.uint64)
    width = 1
    n_ngrams = min_words - anchor_words + 1
    while width < n_ngrams:
        shift = min(width, n_ngrams - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width = width + shift

    rows, starts = words.windows(min_words)
    window_anchors = minima[starts].astype(np.uint32).astype(np.int64)
    is_run_start = run_start_mask(window_anchors)
    rows = rows[is_run_start]
    anchors = window_anchors[is_run_start]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "anchor": hashes[anchors].view(np.int64),
            "position": (anchors - words.offsets[rows]).astype(np.int32),
            "least_left": (anchors - starts[np.roll(is_run_start, -1)]).astype(
                np.int32
            ),
            "most_left": (anchors - starts[is_run_start]).astype(np.int32),
        }
    )


def _find_seeds(
    texts: DataFrame, min_words: int, anchor_words: int, checkpoint: Transform
) -> DataFrame:
    """Find anchors shared by multiple documents, with the words ``before`` and ``after`` each, nearest first.

    This context spans only the windows that selected the anchor. Adjacent anchors cover the text beyond it.
    """
    anchors = checkpoint(
        map_texts(
            texts,
            partial(_winnow, min_words=min_words, anchor_words=anchor_words),
            _ANCHORS_SCHEMA,
        )
    )
    id_ranges = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared = checkpoint(
        id_ranges.filter(F.col("first_doc") < F.col("last_doc")).drop("last_doc")
    )
    is_later = (F.col("doc_id") > F.col("first_doc")).alias("is_later")
    seed = F.struct("anchor", "position", "least_left", "most_left", is_later)
    seeds_by_doc = checkpoint(
        anchors.join(shared, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(seed).alias("seeds"))
    )

    def add_context(seed: Column, words: Column) -> Column:
        before = F.reverse(
            F.slice(words, seed["position"] - seed["most_left"] + 1, seed["most_left"])
        )
        after = F.slice(
            words,
            seed["position"] + anchor_words + 1,
            min_words - anchor_words - seed["least_left"],
        )
        context_cols = F.array_join(before, " ").alias("before"), F.array_join(
            after, " "
        ).alias("after")
        return F.struct(seed.alias("seed"), *context_cols)

    enriched = let(
        extract_words(F.col("text")),
        lambda words: F.transform("seeds", lambda seed: add_context(seed, words)),
    )
    seeds = texts.join(seeds_by_doc, "doc_id").select("doc_id", F.inline(enriched))
    return seeds.select("doc_id", "seed.*", "before", "after")


def _split_context(context: Column) -> Column:
    return F.when(context == "", F.array()).otherwise(F.split(context, " "))


def _common_prefix_length(context: Column, other: Column) -> Column:
    """Return the length, in words, of the longest common prefix of two context strings."""
    words = _split_context(context)
    matches = F.zip_with(words, _split_context(other), lambda x, y: x.eqNullSafe(y))
    return (
        F.when(context == other, F.size(words))
        .otherwise(F.array_position(matches, False) - 1)
        .cast("int")
    )


def _extend_seeds(
    seeds: DataFrame, context_words: int, checkpoint: Transform
) -> DataFrame:
    """Count the words to the ``left`` and ``right`` of each seed that match its leader.

    The context columns are set to null unless one of the seed's windows extends beyond that match.
    """
    leaders = top_n_per_group(
        seeds.filter(~F.col("is_later")), ["anchor"], ["position"], 1
    )
    leaders = checkpoint(
        leaders.selectExpr("anchor", "before AS leader_before", "after AS leader_after")
    )
    extended = seeds.join(leaders, "anchor").withColumns(
        {
            "left": _common_prefix_length(F.col("before"), F.col("leader_before")),
            "right": _common_prefix_length(F.col("after"), F.col("leader_after")),
        }
    )
    is_unresolved = (F.col("left") < F.col("most_left")) | (
        F.col("right") < context_words - F.col("least_left")
    )
    context_cols = {
        name: F.when(is_unresolved, F.col(name)) for name in ("before", "after")
    }
    return extended.withColumns(context_cols).drop("leader_before", "leader_after")


def _find_remaining_duplicates(
    extended: DataFrame, min_words: int, anchor_words: int, checkpoint: Transform
) -> DataFrame:
    """Return the spans of windows that do not match their seed's leader but occur in another earlier document."""
    context_words = min_words - anchor_words

    def hash_unresolved_windows(before: Column, after: Column) -> Column:
        def hash_window(left: Column) -> Column:
            context_hash = F.xxhash64(
                left, F.slice(before, 1, left), F.slice(after, 1, context_words - left)
            )
            return F.struct(
                context_hash.alias("extension"),
                (F.col("position") - left).alias("start"),
            )

        def is_unresolved(left: Column) -> Column:
            return (left > F.col("left")) | (context_words - left > F.col("right"))

        return F.transform(
            F.filter(F.sequence("least_left", "most_left"), is_unresolved), hash_window
        )

    contexts = F.array(F.split("before", " "), F.split("after", " "))
    exploded_windows = F.inline(
        let(contexts, lambda pair: hash_unresolved_windows(pair[0], pair[1]))
    )
    windows = checkpoint(
        extended.filter(F.col("before").isNotNull()).select(
            "doc_id", "anchor", exploded_windows
        )
    )
    id_ranges = windows.groupBy("anchor", "extension").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared = checkpoint(
        id_ranges.filter(F.col("first_doc") < F.col("last_doc")).drop("last_doc")
    )
    duplicates = windows.join(shared, ["anchor", "extension"]).filter(
        F.col("doc_id") > F.col("first_doc")
    )
    return duplicates.select(
        "doc_id", "start", (F.col("start") + min_words).alias("end")
    )
