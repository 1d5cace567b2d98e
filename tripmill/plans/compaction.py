"""Compact the small files that repeated appends leave in a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import integer_divide
from tripmill.functions.money import to_amount
from tripmill.reports.revenue import aggregate_partial_revenue
from tripmill.session import get_shuffle_partitions
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.partitions import partition_values, swap_partitions
from tripmill.sources.parquet_files import with_row_index

DEFAULT_FILE_ROWS = 1_000_000


def file_layout(catalog: Catalog, table: str) -> DataFrame:
    """Return each partition's number of non-empty ``data_files``, ``row_count`` and ``largest_file`` size in rows."""
    partition_columns = catalog.describe(table)["partition_columns"]
    return (
        catalog.read(table)
        .groupBy(*partition_columns, "_metadata.file_path")
        .count()
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("data_files"),
            F.sum("count").alias("row_count"),
            F.max("count").alias("largest_file"),
        )
    )


def control_totals(catalog: Catalog, table: str) -> DataFrame:
    """Return each partition's number of ``data_files``, plus the trip count and revenue a rewrite must preserve."""
    partition_columns = catalog.describe(table)["partition_columns"]
    return (
        aggregate_partial_revenue(
            catalog.read(table), *partition_columns, "_metadata.file_path"
        )
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("data_files"),
            F.sum("trip_count").alias("trip_count"),
            to_amount(F.sum("revenue_cents")).alias("revenue"),
        )
    )


def compact_table(
    catalog: Catalog, table: str, file_rows: int = DEFAULT_FILE_ROWS
) -> None:
    """Rewrite each partition into the fewest files of at most ``file_rows`` rows, unless already compacted.

    Rows are indexed before the shuffle and the index determines their output file, so a large partition is
    rewritten in parallel. The table stays complete and readable throughout.
    """
    (partition_column,) = catalog.describe(table)["partition_columns"]
    uncompacted_df = file_layout(catalog, table).filter(
        (F.col("data_files") > F.ceil(F.col("row_count") / file_rows))
        | (F.col("largest_file") > file_rows)
    )
    partitions = partition_values(uncompacted_df, partition_column)
    if not partitions:
        return
    source_df = catalog.read(table).filter(F.col(partition_column).isin(partitions))
    # Assign each partition's output files to tasks round-robin, starting at an offset hashed from its value.
    num_tasks = get_shuffle_partitions(catalog.spark)
    task_id = F.pmod(
        F.hash(partition_column) + integer_divide("_place", file_rows), F.lit(num_tasks)
    ).cast("int")
    repartitioned_df = with_row_index(
        source_df, [partition_column], "_place"
    ).repartitionById(num_tasks, task_id)
    swap_partitions(
        catalog, table, repartitioned_df.drop("_place"), max_file_rows=file_rows
    )
