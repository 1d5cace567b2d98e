"""Streaming jobs that read a data directory's green trips table as a file stream.

Each function returns the table it maintains. To resume a job later, pass the same ``catalog`` and ``checkpoint``;
if they are omitted, temporary ones are used.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.filesystem import join_path
from tripmill.functions.times import HOUR
from tripmill.schema import GREEN, Service, with_common_names
from tripmill.scratch import scratch_path
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import MONTH_KEY
from tripmill.streaming.arrivals import run_available_now, read_parquet_stream
from tripmill.streaming.batches import BATCH_ID_COLUMN
from tripmill.streaming.refunds import link_refunds
from tripmill.streaming.spells import maintain_zone_sessions
from tripmill.streaming.totals import maintain_sliding_demand

QUARTER_HOUR = timedelta(minutes=15)


def _stream_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    # A streaming source path must be a directory or a glob. The braces make it a glob, so a single file also works.
    pattern = join_path(data_dir, f"{{{service.name}_trips.parquet}}")
    return with_common_names(read_parquet_stream(spark, pattern, service.record_schema))


def _resolve_catalog_and_checkpoint(
    spark: SparkSession, catalog: Catalog | None, checkpoint: str | None
) -> tuple[Catalog, str]:
    if (catalog is None) != (checkpoint is None):
        raise ValueError(
            "a stream's catalog and checkpoint belong together; give both or neither"
        )
    return catalog or Catalog.temporary(spark), checkpoint or scratch_path(
        spark, "checkpoint"
    )


def stream_sliding_demand(
    spark: SparkSession,
    data_dir: str,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = QUARTER_HOUR,
    catalog: Catalog | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Return green taxi pickup and passenger counts per zone over sliding windows."""
    catalog, checkpoint = _resolve_catalog_and_checkpoint(spark, catalog, checkpoint)
    trips = _stream_trips(spark, data_dir, GREEN)
    run_available_now(
        maintain_sliding_demand(
            trips,
            window_duration,
            slide_duration,
            catalog,
            "sliding_demand",
            checkpoint,
        )
    )
    return catalog.read("sliding_demand").drop(MONTH_KEY)


def stream_zone_busy_spells(
    spark: SparkSession,
    data_dir: str,
    max_gap: timedelta = QUARTER_HOUR,
    catalog: Catalog | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Return each zone's sessions of continuous green taxi demand."""
    catalog, checkpoint = _resolve_catalog_and_checkpoint(spark, catalog, checkpoint)
    run_available_now(
        maintain_zone_sessions(
            _stream_trips(spark, data_dir, GREEN),
            max_gap,
            catalog,
            "busy_spells",
            checkpoint,
        )
    )
    return catalog.read("busy_spells").drop(MONTH_KEY)


def stream_refund_pairs(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Return every charge-refund pair for the same green taxi trip, with its net amount."""
    catalog, checkpoint = _resolve_catalog_and_checkpoint(spark, catalog, checkpoint)
    run_available_now(
        link_refunds(
            _stream_trips(spark, data_dir, GREEN), catalog, "refund_pairs", checkpoint
        )
    )
    return catalog.read("refund_pairs").drop(BATCH_ID_COLUMN)
