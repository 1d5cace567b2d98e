"""Parse the zone lookup CSV and join the lookup to trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.conversion import text_to_integer
from tripmill.operators.csv_columns import accepted_rows, parse_csv
from tripmill.scratch import materialize
from tripmill.sources.csv_text import CsvText

# Lowercase header names of the lookup file.
ZONE_FILE_COLUMNS = ("locationid", "borough", "zone", "service_zone")


def parse_zones(
    csv_text: CsvText, extra_column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse a lookup file into the zone table, including any columns listed in ``extra_column_types``.

    Malformed lines are dropped, non-integer IDs become null, and duplicate IDs are kept.
    """
    parsed_df = materialize(
        parse_csv(
            csv_text, dict.fromkeys(ZONE_FILE_COLUMNS, "string"), extra_column_types
        )
    )
    return (
        accepted_rows(parsed_df)
        .drop("source_file", "line_id")
        .withColumn("locationid", text_to_integer(F.col("locationid")))
        .withColumnRenamed("zone", "zone_name")
    )


def join_zones(
    df: DataFrame, zones: DataFrame, id_column: str, **column_mapping: str
) -> DataFrame:
    """Inner-join the zone lookup on ``id_column``. Keyword arguments map output column names to zone columns.

    Rows with null or unmatched IDs are dropped, and duplicate IDs in the lookup cause fan-out. Spark broadcasts
    the lookup when it is small enough, which avoids shuffling the trips.
    """
    zone_columns = [
        F.col(source).alias(name) for name, source in column_mapping.items()
    ]
    return df.join(
        zones.select(F.col("locationid").alias(id_column), *zone_columns), id_column
    )


def with_zone_exists_flag(
    df: DataFrame, zones: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the ID exists in the lookup, without dropping or duplicating rows."""
    zone_ids = zones.select(F.col("locationid").alias("_known_id")).distinct()
    joined_df = df.join(zone_ids, F.col(id_column) == F.col("_known_id"), "left")
    return joined_df.withColumn(flag_column, F.col("_known_id").isNotNull()).drop(
        "_known_id"
    )
