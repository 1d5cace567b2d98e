"""Backfill a long range of monthly files in batches, so a crash loses at most one batch of progress."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.filesystem import exists, join_path
from tripmill.operators.combine import union_all
from tripmill.operators.conform import OTHER_COLUMNS
from tripmill.periods import Month
from tripmill.reports.revenue import revenue_by
from tripmill.schema import Service, to_ddl_schema
from tripmill.session import map_in_threads
from tripmill.sinks.catalog import Catalog
from tripmill.sources.literals import create_literal_df
from tripmill.sources.parquet_files import read_deliveries

LEDGER_TABLE = "load_ledger"

_LEDGER_SCHEMA = "source_file string, status string"

logger = logging.getLogger(__name__)


class Backfill:
    """Loads monthly Parquet files into one table per service and tracks processed files in a ledger table.

    Each file maps to one table partition and is recorded only after it is written. If a run crashes between the
    two steps, the next run overwrites the partition, so no rows are duplicated or skipped. Files marked ``loaded``
    are never reread; files marked ``missing`` (absent or empty) are loaded once they contain rows. Columns outside
    the service's schema are stored as JSON in ``other_columns``.
    """

    def __init__(
        self, catalog: Catalog, source_folder: str, files_per_step: int = 6
    ) -> None:
        self.catalog = catalog
        self.source_folder = source_folder
        self.files_per_step = files_per_step
        catalog.ensure(
            LEDGER_TABLE, create_literal_df(catalog.spark, [], _LEDGER_SCHEMA)
        )

    @staticmethod
    def table(service: Service) -> str:
        """Return the target table name for a service's trips."""
        return f"{service.name}_trips"

    def run(
        self, services: Sequence[Service], start_month: Month, end_month: Month
    ) -> None:
        """Load the files in an inclusive month range that the ledger has not marked as loaded."""
        for service in services:
            self._ensure_table(service)
            pending_files = list(
                self._pending(
                    self._file_names([service], start_month, end_month)
                ).items()
            )
            for offset in range(0, len(pending_files), self.files_per_step):
                batch = dict(pending_files[offset : offset + self.files_per_step])
                self._write(
                    service,
                    [name for name, status in batch.items() if status == "loaded"],
                )
                self.record(batch)

    def record(self, statuses: Mapping[str, str]) -> None:
        """Append the statuses of processed files to the ledger."""
        entries = create_literal_df(
            self.catalog.spark, list(statuses.items()), _LEDGER_SCHEMA
        )
        self.catalog.append(LEDGER_TABLE, entries.coalesce(1))
        logger.info("Recorded %s", statuses)

    def report(
        self, services: Sequence[Service], start_month: Month, end_month: Month
    ) -> DataFrame:
        """Return the status, stored row count and revenue of each recorded file in a month range."""
        file_names = self._file_names(services, start_month, end_month)
        trips = union_all(
            self.catalog.read(self.table(service)) for service in services
        )
        file_totals = revenue_by(
            trips.filter(F.col("source_file").isin(file_names)), "source_file"
        )
        return (
            self._ledger(file_names)
            .join(file_totals, "source_file", "left")
            .select(
                "source_file",
                "status",
                F.zeroifnull("trip_count").alias("stored_rows"),
                "revenue",
            )
        )

    @staticmethod
    def _file_names(
        services: Sequence[Service], start_month: Month, end_month: Month
    ) -> list[str]:
        return [
            service.file_name(month)
            for service in services
            for month in start_month.through(end_month)
        ]

    def _ledger(self, file_names: list[str]) -> DataFrame:
        status = F.when(F.bool_or(F.col("status") == "loaded"), "loaded").otherwise(
            "missing"
        )
        entries = self.catalog.read(LEDGER_TABLE).filter(
            F.col("source_file").isin(file_names)
        )
        return entries.groupBy("source_file").agg(status.alias("status"))

    def _pending(self, file_names: list[str]) -> dict[str, str]:
        """Return the new status of each file whose ledger entry is absent or stale."""
        ledger_statuses = {
            entry.source_file: entry.status
            for entry in self._ledger(file_names).collect()
        }
        unloaded = [
            name for name in file_names if ledger_statuses.get(name) != "loaded"
        ]
        source_statuses = zip(
            unloaded,
            map_in_threads(self.catalog.spark, self._status_at_source, unloaded),
        )
        return {
            name: status
            for name, status in source_statuses
            if status != ledger_statuses.get(name)
        }

    def _status_at_source(self, file_name: str) -> str:
        spark = self.catalog.spark
        path = join_path(self.source_folder, file_name)
        return (
            "loaded"
            if exists(spark, path) and not spark.read.parquet(path).isEmpty()
            else "missing"
        )

    def _ensure_table(self, service: Service) -> None:
        column_types = {
            "row_index": "bigint",
            **service.known_types,
            OTHER_COLUMNS: "string",
            "source_file": "string",
        }
        empty_df = create_literal_df(
            self.catalog.spark, [], to_ddl_schema(column_types)
        )
        self.catalog.ensure(self.table(service), empty_df, partition_by=["source_file"])

    def _write(self, service: Service, file_names: list[str]) -> None:
        if paths := [join_path(self.source_folder, name) for name in file_names]:
            self.catalog.overwrite_partitions(
                self.table(service), read_deliveries(self.catalog.spark, paths, service)
            )
