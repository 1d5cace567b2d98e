"""Helpers for processing micro-batches with the batch DataFrame API."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.scratch import passing_results

# Partition column for tables written per micro-batch. A replayed batch overwrites its own partition.
BATCH_ID_COLUMN = "batch_id"


def with_batch_id(df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add a column with the ID of the micro-batch that writes the rows."""
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def foreach_batch_writer(
    stream_df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a stream writer that calls ``write_batch`` with each micro-batch and its ID.

    The batch is cached to avoid recomputation. After a failure, the last batch is replayed with the same ID and
    rows, so ``write_batch`` must be idempotent. Its intermediate results are cleaned up after each batch.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with passing_results(stream_df.sparkSession):
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_cached_batch
    )
