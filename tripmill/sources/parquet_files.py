"""Read Parquet inputs, each a single file or a directory of part files ordered by name."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import base_name, escape_glob
from tripmill.functions.columns import column
from tripmill.operators.combine import union_all
from tripmill.operators.conform import conform_or_fail, pack_unknown_columns
from tripmill.operators.ordered import with_global_row_number
from tripmill.schema import RESERVED_NAMES, Service, require_columns
from tripmill.session import map_in_threads


def scan_deliveries(
    spark: SparkSession, paths: Sequence[str], service: Service
) -> list[DataFrame]:
    """Read the raw inputs into one DataFrame per distinct schema, adding ``source_file`` and ``row_index``.

    Spark cannot read files with conflicting types in a single scan. Source columns whose names collide with
    ``RESERVED_NAMES`` are suffixed with their position.
    """
    dfs_by_schema: dict[str, list[DataFrame]] = defaultdict(list)
    for df in map_in_threads(spark, partial(_scan_delivery, spark, service), paths):
        dfs_by_schema[df.schema.json()].append(df)
    return [
        with_global_row_number(
            union_all(dfs), ["_file_path"], "row_index", ["source_file"]
        )
        for dfs in dfs_by_schema.values()
    ]


def _scan_delivery(spark: SparkSession, service: Service, path: str) -> DataFrame:
    raw_df = spark.read.parquet(escape_glob(path))
    require_columns(base_name(path), raw_df.columns, service.types)
    data_columns = [
        (
            column(name).alias(f"{name}_{position}")
            if name.lower() in RESERVED_NAMES
            else column(name)
        )
        for position, name in enumerate(raw_df.columns, 1)
    ]
    metadata = raw_df.metadataColumn("_metadata")
    lineage_columns = metadata["row_index"].alias("row_index"), metadata[
        "file_path"
    ].alias("_file_path")
    return raw_df.select(
        F.lit(base_name(path)).alias("source_file"), *lineage_columns, *data_columns
    )


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], service: Service
) -> DataFrame:
    """Read one or more inputs, casting known columns to their declared types and packing the rest in ``other_columns``.

    Each row includes ``source_file`` and ``row_index``. A number that does not fit its type fails the job reading it.
    """
    types = service.known_types
    typed_dfs = (
        conform_or_fail(df, types) for df in scan_deliveries(spark, paths, service)
    )
    return union_all(
        pack_unknown_columns(df, ["row_index", *types, "source_file"])
        for df in typed_dfs
    )


def with_row_index(
    df: DataFrame, partition_by: Sequence[str] = (), output_column: str = "row_index"
) -> DataFrame:
    """Add a zero-based row index to a Parquet scan in storage order, without shuffling the rows.

    The scan must return whole files. The index restarts for each partition defined by ``partition_by``.
    """
    indexed_df = df.select(
        F.col("_metadata.row_index").alias(output_column),
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
    )
    return with_global_row_number(
        indexed_df, ["_file_path"], output_column, partition_by
    )
