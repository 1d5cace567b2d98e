"""Shared operator helpers: consistent handling of ids, text and words, and joining results back to documents."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripmill.functions.columns import column
from tripmill.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Maximum size, measured as JSON, of a table that is broadcast to avoid shuffling the document text.
BROADCAST_BYTES = 32 * 1024 * 1024


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split ``text`` into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return F.size(extract_words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of literal rows, such as rules, templates or coefficients, using only SQL functions."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(struct)))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most ``BROADCAST_BYTES``; larger ones use a shuffle join.

    No hint is added if broadcast joins are disabled in the session.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose JSON sorts first. All rows with a null id are kept.

    If there are no duplicates, only the ids are shuffled.
    """
    counts = (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id")
        .groupBy("doc_id")
        .count()
    )
    duplicate_ids = counts.filter(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    columns = [column(name) for name in docs.columns]
    first_row = F.min_by(F.struct(*columns), F.to_json(F.struct(*columns))).alias(
        "first"
    )
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .select(columns)
        .union(deduplicated)
    )


def select_texts_with_id(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, the sanitized ``text`` and ``extra_columns`` from rows with a non-null id."""
    with_id = docs.filter(F.col("doc_id").isNotNull())
    return with_id.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join materialized ``findings`` on ``doc_id``, replacing any existing columns with the same names."""
    new_columns = [name for name in findings.columns if name != "doc_id"]
    base = docs.drop(*new_columns)
    return base.join(broadcast_if_small(findings), "doc_id", "left").select(
        *map(column, base.columns), *new_columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``, with their columns unchanged."""
    excluded_ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return docs.join(excluded_ids, "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )
