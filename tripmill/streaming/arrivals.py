"""Read incoming files as a stream and run streaming jobs until all available files are processed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

DEFAULT_BATCH_FILES = 1_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

logger = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_files: int | None = DEFAULT_BATCH_FILES,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, with at most ``batch_files`` files per micro-batch.

    With ``None``, each micro-batch reads all new files, so a directory of parts moved in atomically is not split.
    """
    return _file_reader(spark, batch_files).schema(schema).parquet(input_dir)


def read_file_path_stream(
    spark: SparkSession, input_dir: str, batch_files: int | None = DEFAULT_BATCH_FILES
) -> DataFrame:
    """Like ``read_parquet_stream``, but stream the ``path`` of each non-empty file of any format without reading it."""
    reader = _file_reader(spark, batch_files).format("binaryFile")
    return reader.schema(_FILE_LISTING_SCHEMA).load(input_dir).select("path")


def _file_reader(spark: SparkSession, batch_files: int | None) -> DataStreamReader:
    # By default, Spark ignores files over a week older than the newest one, which could skip backfilled files.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader
        if batch_files is None
        else reader.option("maxFilesPerTrigger", batch_files)
    )


def run_available_now(writer: DataStreamWriter) -> dict[int, int]:
    """Process all available data, then stop. Log and return the input row count of each micro-batch."""
    query = writer.trigger(availableNow=True).start()
    rows_by_batch: dict[int, int] = {}
    try:
        finished = False
        while not finished:
            finished = query.awaitTermination(5)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId not in rows_by_batch:
                    rows_by_batch[progress.batchId] = progress.numInputRows
                    logger.info(
                        "Batch %d read %d rows", progress.batchId, progress.numInputRows
                    )
    finally:
        query.stop()
    return rows_by_batch
