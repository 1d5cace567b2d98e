"""Normalize trips from any source to a common schema, so any report or merge can consume any load's output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.schema import require_columns, with_common_names


def with_record_ids(trips: DataFrame, source_file: str = "") -> DataFrame:
    """Add a unique ``row_id`` and a ``source_file`` column to loaded trips, if not already present.

    IDs are ordered by file name, then by ``row_index`` within each file. ``source_file`` supplies the file name for
    a single-file table. Trips are not shuffled: each row index is offset by the total size of the preceding files.
    """
    is_single_file = "source_file" not in trips.columns
    if is_single_file:
        trips = trips.withColumn("source_file", F.lit(source_file))
    if "row_id" in trips.columns:
        return trips
    require_columns("a table without row_id", trips.columns, ["row_index"])
    if is_single_file:
        return trips.withColumn("row_id", F.col("row_index"))
    file_sizes = trips.groupBy("source_file").agg(
        (F.max("row_index") + 1).alias("size")
    )
    file_offset = F.sum("size").over(Window.orderBy("source_file")) - F.col("size")
    offset_entries = file_sizes.select(
        F.struct("source_file", file_offset).alias("entry")
    )
    offsets_by_file = offset_entries.agg(
        F.map_from_entries(F.collect_list("entry"))
    ).scalar()
    return trips.withColumn(
        "row_id", offsets_by_file[F.col("source_file")] + F.col("row_index")
    )


def to_trip_records(trips: DataFrame, source_file: str = "") -> DataFrame:
    """Rename either service's columns to the common names and apply ``with_record_ids``."""
    return with_record_ids(with_common_names(trips), source_file)
