"""Utilities for merging overlapping line or word spans and removing the elements they cover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.documents import let


def merge_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans into one sorted array per ``doc_id``.

    Each group is a single document, so its row count is bounded by that document's line or word count.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        previous_max_end.isNull() | (F.col("start") > previous_max_end), F.col("start")
    )
    merged_start = F.max("opening").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.select("doc_id", "start", "end", new_span_start.alias("opening"))
        .select("doc_id", merged_start.alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_column)
        )
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty array of spans."""
    return F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>"))


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def outside_spans(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by any span. Spans must be sorted and disjoint."""

    def extract_uncovered(items: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(items))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(items, start + 1, end - start),
            )
        )

    return let(items, extract_uncovered)
