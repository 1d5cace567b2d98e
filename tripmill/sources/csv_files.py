"""Read CSV files into a single typed DataFrame without loading them into a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.csv_columns import (
    accepted_rows,
    parse_headers,
    parse_csv,
    rejected_lines,
)
from tripmill.operators.csv_inference import infer_undeclared_types
from tripmill.schema import require_columns
from tripmill.scratch import materialize
from tripmill.sources.csv_text import CsvText, read_csv_headers, read_csv_lines


class MalformedLineError(ValueError):
    """Raised when a CSV line cannot be parsed into the expected types."""


def read_validated_headers(
    spark: SparkSession, paths: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    """Read the CSV headers at ``paths`` and validate that each contains the required columns."""
    headers_df = read_csv_headers(spark, paths)
    for header in parse_headers(headers_df).collect():
        require_columns(header.source_file, header.names, required_columns)
    return headers_df


def read_csv_text(
    spark: SparkSession, paths: Sequence[str], required_columns: Sequence[str] = ()
) -> CsvText:
    """Read the CSV headers and lines at ``paths``, failing fast if a required column is missing."""
    return CsvText(
        read_validated_headers(spark, paths, required_columns),
        read_csv_lines(spark, paths),
    )


def parse_csv_files(
    spark: SparkSession, paths: Sequence[str], declared_types: Mapping[str, str]
) -> DataFrame:
    """Parse the files at ``paths`` with ``parse_csv``, inferring types for undeclared columns."""
    csv_text = read_csv_text(spark, paths, list(declared_types))
    return parse_csv(
        csv_text, declared_types, infer_undeclared_types(csv_text, declared_types)
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    declared_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, adding ``source_file`` and ``line_id``. Raise ``MalformedLineError`` on any malformed line."""
    parsed_df = materialize(parse_csv_files(spark, paths, declared_types or {}))
    if rejected := rejected_lines(parsed_df).first():
        raise MalformedLineError(
            f"{rejected.source_file}, line {rejected.line_id}: {rejected.reject_reason}"
        )
    return accepted_rows(parsed_df)
