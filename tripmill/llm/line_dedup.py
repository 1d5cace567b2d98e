"""Line-level deduplication of repeated content across the corpus, such as menus, footers and quoted email."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.documents import (
    select_texts_with_id,
    let,
    deduplicate_by_id,
    sanitized_text,
    join_findings,
)
from tripmill.llm.spans import (
    covered_length,
    merge_spans,
    spans_or_empty,
    outside_spans,
)
from tripmill.scratch import intermediates, materialize

_FINGERPRINT_COLUMNS = ["high_bits", "low_bits"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate window of ``window_lines`` consecutive lines.

    Lines are split on ``\\n`` and trimmed before comparison. Blank lines don't count towards the window size, but
    are removed along with a window that encloses them. The first occurrence by ``doc_id`` and line number is kept,
    so duplicates within a document are removed too. Windows are computed once, on the original text.

    Returns the documents with deduplicated ``text``, plus ``n_lines``, ``n_removed_lines`` and the
    ``removed_lines`` spans, overwriting any columns with those names. Null, empty and short texts and rows with a
    null id pass through unchanged. Rows are deduplicated by id. Empty input returns an empty DataFrame.

    Only fingerprints and positions are compared across documents. Map-side aggregation reduces a frequent window
    to one row per task before the shuffle, and Spark's skew join handling splits its occurrences in the join.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    docs = deduplicate_by_id(docs)
    with intermediates(docs.sparkSession) as checkpoint:
        windows = checkpoint(
            select_texts_with_id(docs).select(
                "doc_id", F.inline(_fingerprint_windows(F.col("text"), window_lines))
            )
        )
        position = F.struct("doc_id", "start")
        window_counts = windows.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min(position).alias("first"), F.count("*").alias("occurrences")
        )
        repeated_fingerprints = checkpoint(
            window_counts.filter(F.col("occurrences") > 1).drop("occurrences")
        )
        duplicate_windows = windows.join(
            repeated_fingerprints, _FINGERPRINT_COLUMNS
        ).filter(position != F.col("first"))
        removal_spans = materialize(merge_spans(duplicate_windows, "removed_lines"))

    spans = F.col("removed_lines")
    lines = F.split(sanitized_text(), "\n")
    return join_findings(docs, removal_spans).withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(
                F.array_join(outside_spans(lines, spans), "\n")
            ),
            "removed_lines": spans_or_empty(spans),
            "n_lines": F.when(sanitized_text() == "", 0)
            .otherwise(F.size(lines))
            .cast("bigint"),
            "n_removed_lines": covered_length(spans_or_empty(spans)),
        }
    )


def _fingerprint_windows(text: Column, window_lines: int) -> Column:
    """Return the span and 128-bit fingerprint of each sliding window of non-blank lines."""
    trimmed_lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    hashed_lines = F.transform(
        trimmed_lines,
        lambda line, index: F.when(
            line != "", F.struct(index.alias("line"), F.xxhash64(line).alias("hash"))
        ),
    )

    def fingerprint_window(window: Column) -> Column:
        return F.struct(
            F.xxhash64(window["hash"]).alias("high_bits"),
            F.xxhash64(F.lit(1), window["hash"]).alias("low_bits"),
            window[0]["line"].alias("start"),
            (window[window_lines - 1]["line"] + 1).alias("end"),
        )

    def build_sliding_windows(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))
        )
        return F.transform(
            start_lines,
            lambda _, index: let(
                F.slice(lines, index + 1, window_lines), fingerprint_window
            ),
        )

    return let(F.array_compact(hashed_lines), build_sliding_windows)
