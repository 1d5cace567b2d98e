"""Ingest streaming records into tables with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.columns import replace_nan_with_null
from tripmill.operators.csv_columns import accepted_rows, parse_csv, rejected_lines
from tripmill.reports.revenue import revenue_by
from tripmill.schema import Service
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import MONTH_KEY, insert_missing, with_date_keys
from tripmill.sinks.store import get_quarantine_name
from tripmill.sources.csv_text import CsvText
from tripmill.streaming.arrivals import (
    DEFAULT_BATCH_FILES,
    run_available_now,
    read_parquet_stream,
)
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)


def append_trips(
    trips_df: DataFrame, catalog: Catalog, table: str, checkpoint: str
) -> DataStreamWriter:
    """Append all records to a table, replacing NaN with null. Readers see only files from committed batches."""
    catalog.ensure(table, trips_df)
    writer = (
        replace_nan_with_null(trips_df)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    return writer.option("path", catalog.describe(table)["location"])


def ingest_record_files(
    catalog: Catalog,
    input_dir: str,
    table: str,
    checkpoint: str,
    service: Service,
    batch_files: int = DEFAULT_BATCH_FILES,
) -> dict[int, int]:
    """Ingest the record files added to ``input_dir`` since the last run and return the row count per batch.

    Files must match the declared types. Missing ``source_file`` and ``row_id`` values default to the file name and
    row index. For the raw files published by the services, which have schema drift, see ``streaming.published``.
    """
    records_df = read_parquet_stream(
        catalog.spark, input_dir, service.record_schema, batch_files
    )
    fallbacks = {"row_id": "_metadata.row_index", "source_file": "_metadata.file_name"}
    trips_df = records_df.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )
    rows_by_batch = run_available_now(
        append_trips(trips_df, catalog, table, checkpoint)
    )
    catalog.refresh(table)
    return rows_by_batch


def append_csv_lines(
    csv_text: CsvText, service: Service, catalog: Catalog, table: str, checkpoint: str
) -> DataStreamWriter:
    """Parse a stream of CSV lines, writing valid rows to ``table`` and quarantining the rest with a reject reason."""
    parsed_df = parse_csv(csv_text, service.types)
    outputs = {table: accepted_rows, get_quarantine_name(table): rejected_lines}
    for target_table, select_rows in outputs.items():
        catalog.ensure(
            target_table,
            with_batch_id(select_rows(parsed_df)),
            partition_by=[BATCH_ID_COLUMN],
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for target_table, select_rows in outputs.items():
            catalog.overwrite_partitions(
                target_table, with_batch_id(select_rows(batch_df), batch_id)
            )

    return foreach_batch_writer(parsed_df, checkpoint, write_batch)


def csv_outcomes(catalog: Catalog, table: str) -> DataFrame:
    """Summarize ``append_csv_lines`` output per source file: accepted and rejected counts, and accepted revenue."""
    accepted_df = revenue_by(catalog.read(table), "source_file")
    rejected_df = (
        catalog.read(get_quarantine_name(table)).groupBy("source_file").count()
    )
    return accepted_df.join(rejected_df, "source_file", "full").select(
        "source_file",
        F.zeroifnull("trip_count").alias("accepted_rows"),
        F.zeroifnull("count").alias("rejected_lines"),
        "revenue",
    )


def append_distinct_trips(
    trips_df: DataFrame, service: Service, catalog: Catalog, table: str, checkpoint: str
) -> DataStreamWriter:
    """Append trips deduplicated on all trip columns, regardless of how late a duplicate arrives.

    The target table serves as the deduplication state: each batch is compared with existing rows for the same days.
    """
    keys = list(service.types)
    records_df = with_date_keys(
        replace_nan_with_null(trips_df.select(keys)), service.pickup
    )
    catalog.ensure(table, records_df, partition_by=[MONTH_KEY])
    return foreach_batch_writer(
        records_df, checkpoint, lambda df, _: insert_missing(catalog, table, df, keys)
    )
