"""Land monthly Parquet files in a single partitioned dataset with the declared column types.

Each source file overwrites only its own partition. Files are read separately because of schema drift, and
landed concurrently so that one failing file does not block the others.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.filesystem import (
    base_name,
    list_data_paths,
    exists,
    join_path,
    make_folder,
)
from tripmill.operators.conform import (
    REJECT_REASON_COLUMN,
    columns_to_json,
    split_conforming,
)
from tripmill.periods import Month
from tripmill.schema import (
    YELLOW,
    MissingColumnsError,
    Service,
    to_ddl_schema,
    require_columns,
)
from tripmill.session import map_in_threads
from tripmill.sinks.partitions import partition_folder
from tripmill.sinks.store import get_quarantine_name
from tripmill.sources.literals import create_literal_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingPolicy:
    """Retry and concurrency settings: maximum attempts per file, retry delay and number of parallel files."""

    attempts: int = 3
    pause_seconds: float = 5.0
    parallel_files: int = 4


@dataclass(frozen=True)
class LandingResult:
    """The result of landing one source file. ``status`` is ``landed``, ``missing`` or ``failed``.

    An empty file also counts as missing. A missing file never overwrites previously landed data.
    """

    status: str
    landed_rows: int = 0
    rejected_rows: int = 0
    attempts: int = 0
    error: str | None = None


class IncompleteLandingError(RuntimeError):
    """Raised when the row count read back after landing does not match the expected count."""


def land_months(
    spark: SparkSession,
    source_folder: str,
    destination: str,
    year: int,
    months: Iterable[int],
    service: Service = YELLOW,
    policy: LandingPolicy = LandingPolicy(),
) -> dict[str, LandingResult]:
    """Land the requested months in a dataset partitioned by ``source_month`` and return a result per month."""
    requested_months = [Month(year, month) for month in months]
    paths = {
        str(month): join_path(source_folder, service.file_name(month))
        for month in requested_months
    }
    return _LandingDataset(spark, destination, "source_month", service, policy).land(
        paths
    )


def land_folder(
    spark: SparkSession,
    source_folder: str,
    destination: str,
    service: Service = YELLOW,
    policy: LandingPolicy = LandingPolicy(),
) -> dict[str, LandingResult]:
    """Land a folder's data files in a dataset partitioned by ``source_file`` and return a result per file."""
    paths = {base_name(path): path for path in list_data_paths(spark, source_folder)}
    return _LandingDataset(spark, destination, "source_file", service, policy).land(
        paths
    )


def read_landed(
    spark: SparkSession, destination: str, service: Service = YELLOW
) -> DataFrame:
    """Read a landed dataset with schema merging. Columns absent from a source file are null for its rows.

    If nothing has been landed yet, return an empty DataFrame with the service's standard record schema.
    """
    if not list_data_paths(spark, destination):
        lineage_types = {
            "row_id": "bigint",
            "source_file": "string",
            "source_month": "string",
        }
        return create_literal_df(
            spark, [], to_ddl_schema(lineage_types | service.known_types)
        )
    return spark.read.option("mergeSchema", "true").parquet(destination)


@dataclass(frozen=True)
class _LandingDataset:
    spark: SparkSession
    folder: str
    partition_column: str
    service: Service
    policy: LandingPolicy

    def land(self, paths: Mapping[str, str]) -> dict[str, LandingResult]:
        """Land each path, using its key as the partition value."""
        make_folder(self.spark, self.folder)
        results = map_in_threads(
            self.spark,
            lambda key: self._land_with_retries(key, paths[key]),
            paths,
            self.policy.parallel_files,
        )
        results_by_key = dict(zip(paths, results))
        for key, result in results_by_key.items():
            logger.log(
                logging.INFO if result.status == "landed" else logging.WARNING,
                "%s: %s",
                key,
                result,
            )
        return results_by_key

    def _land_with_retries(self, key: str, path: str) -> LandingResult:
        last_error = None
        for attempt in range(1, self.policy.attempts + 1):
            if last_error:
                logger.warning("Trying %s again after: %s", path, last_error)
                sleep(self.policy.pause_seconds)
            try:
                row_counts = (
                    self._land_once(key, path) if exists(self.spark, path) else (0, 0)
                )
                return LandingResult(
                    "landed" if any(row_counts) else "missing",
                    *row_counts,
                    attempts=attempt,
                )
            except MissingColumnsError as error:
                return LandingResult("failed", attempts=attempt, error=str(error))
            except (Py4JJavaError, PySparkException, IncompleteLandingError) as error:
                last_error = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
        return LandingResult("failed", attempts=self.policy.attempts, error=last_error)

    def _land_once(self, key: str, path: str) -> tuple[int, int]:
        """Write a source file's accepted and rejected rows and return the verified count of each."""
        source_df = self.spark.read.parquet(path)
        if not (source_count := source_df.count()):
            return 0, 0
        require_columns(path, source_df.columns, self.service.types)
        accepted_df, rejected_df = split_conforming(source_df, self.service.known_types)
        rejected_count = rejected_df.count()
        accepted_count = source_count - rejected_count
        # Serialize rejected records as JSON so they share one quarantine schema regardless of source types.
        record_json = columns_to_json(source_df.columns).alias("record")
        quarantine = get_quarantine_name(self.folder.rstrip("/"))
        if rejected_count or exists(self.spark, self._partition(quarantine, key)):
            self._replace_partition(
                quarantine,
                key,
                rejected_df.select(REJECT_REASON_COLUMN, record_json),
                rejected_count,
            )
        self._replace_partition(self.folder, key, accepted_df, accepted_count)
        return accepted_count, rejected_count

    def _partition(self, folder: str, key: str) -> str:
        return join_path(folder, partition_folder(self.partition_column, key))

    def _replace_partition(
        self, folder: str, key: str, df: DataFrame, expected_count: int
    ) -> None:
        partition_path = self._partition(folder, key)
        if not expected_count:
            # A dynamic partition overwrite with an empty DataFrame would leave the old data in place.
            df.limit(0).write.parquet(partition_path, mode="overwrite")
            return
        writer = df.withColumn(self.partition_column, F.lit(key)).write.partitionBy(
            self.partition_column
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, mode="overwrite"
        )
        actual_count = self.spark.read.schema(df.schema).parquet(partition_path).count()
        if actual_count != expected_count:
            raise IncompleteLandingError(
                f"{partition_path} holds {actual_count} rows instead of {expected_count}"
            )
