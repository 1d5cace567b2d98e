"""Read CSV files as raw headers and numbered lines, without parsing fields.

Each input is a plain or compressed file, or a directory of part files that form one file in name order.
Gzip is not splittable, so each gzip file is read by a single task and very large inputs should be split into parts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import base_name, list_data_paths, escape_glob
from tripmill.operators.combine import union_all
from tripmill.operators.ordered import with_global_row_number
from tripmill.scratch import materialize
from tripmill.session import map_in_threads
from tripmill.sources.literals import create_literal_df

_HEADER_SCHEMA = "source_file string, header_line string"


@dataclass(frozen=True)
class CsvText:
    """The unparsed contents of one or more CSV files.

    ``headers`` has ``source_file`` and ``header_line``, one row per file. ``lines`` has ``source_file``,
    ``line_id`` and ``line_text`` for the lines after the header, and may be a streaming DataFrame.
    """

    headers: DataFrame
    lines: DataFrame


def read_csv_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the first non-empty line of each input without decompressing the rest."""
    headers = map_in_threads(
        spark, lambda path: (base_name(path), _read_first_line(spark, path)), paths
    )
    return create_literal_df(spark, headers, _HEADER_SCHEMA)


def _read_first_line(spark: SparkSession, path: str) -> str:
    for part_path in list_data_paths(spark, path):
        if row := _read_non_empty_lines(spark, part_path).first():
            return row.value
    return ""


def _read_non_empty_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(escape_glob(path)).filter(F.col("value") != "")


def read_csv_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the non-empty lines after each input's header, with a zero-based ``line_id``.

    The text is decompressed once and materialized to shared storage, so parsing parallelism is not limited
    by the number of part files and line numbers remain stable if an executor is lost.
    """
    if not paths:
        return create_literal_df(
            spark, [], "source_file string, line_text string, line_id bigint"
        )
    lines_df = union_all(
        _read_non_empty_lines(spark, path).select(
            F.lit(base_name(path)).alias("source_file"),
            F.col("value").alias("line_text"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        for path in paths
    )
    staged_df = materialize(
        lines_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    numbered_df = with_global_row_number(
        staged_df,
        ["file_path", "file_block_start"],
        "line_id",
        ["source_file"],
        start=-1,
    )
    return numbered_df.filter(F.col("line_id") >= 0)


def read_lookup_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read the non-empty data lines of a lookup CSV that has small part files and needs no line numbers.

    This runs one Spark job instead of five. ``line_id`` is null.
    """
    text = F.regexp_replace("value", r"\A\uFEFF", "")
    files_df = spark.read.text(escape_glob(path), wholetext=True)
    lines_df = files_df.select(
        F.posexplode(F.regexp_extract_all(text, F.lit(r"[^\r\n]+"), 0)).alias(
            "place", "line_text"
        )
    )
    lineage_columns = {
        "source_file": F.lit(base_name(path)),
        "line_id": F.lit(None).cast("bigint"),
    }
    is_header = (F.col("place") == 0) & (F.col("line_text") == header)
    return materialize(
        lines_df.filter(~is_header).drop("place").withColumns(lineage_columns)
    )


def split_off_header(lines_df: DataFrame, source_file: str) -> CsvText:
    """Split one file's ``line_id`` and ``line_text`` rows into its header (the first line) and data lines."""
    header_id, header = lines_df.select("line_id", "line_text").orderBy(
        "line_id"
    ).first() or (None, "")
    body_df = lines_df.filter(F.col("line_id") > header_id).withColumn(
        "source_file", F.lit(source_file)
    )
    # Materialize to prevent constant folding of the file name, which would turn a join on it into a nested loop join.
    return CsvText(
        create_literal_df(
            lines_df.sparkSession, [(source_file, header)], _HEADER_SCHEMA
        ),
        materialize(body_df),
    )
