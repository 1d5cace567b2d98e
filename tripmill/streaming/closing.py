"""Publish finalized daily trip counts and route late-arriving trips to a separate table."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import DAY, date_literal, interval_literal
from tripmill.operators.combine import union_all
from tripmill.schema import PICKUP
from tripmill.sinks.catalog import Catalog
from tripmill.sources.literals import create_literal_df
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)

_PROGRESS_SCHEMA = "open_from date, open_after date, source_file string"


class _WatermarkProgress(NamedTuple):
    """The watermark (earliest open day) while a source file is being processed and after it is complete."""

    open_from: date = date.min
    open_after: date = date.min
    source_file: str | None = None


@dataclass(frozen=True)
class DayFinalizer:
    """Finalizes a day after a delivery containing a pickup at least ``allowance`` past the end of that day.

    A delivery is all records with the same ``source_file``. Deliveries arrive sequentially in name order. Results are
    independent of batch boundaries: a delivery may span many batches, and a batch may contain many deliveries. A
    delivery is complete, and the days it closes are published, when the next begins or ``finish_delivery`` is called.

    Spark's built-in watermark would silently drop late trips, so the watermark is tracked explicitly. Each batch writes
    its on-time counts and watermark progress to one partition of ``<name>_ledger``. The ``<name>`` view exposes the
    finalized days, and ``<name>_late`` stores the late records.
    """

    catalog: Catalog
    name: str
    allowance: timedelta = DAY

    @property
    def ledger_table(self) -> str:
        """Name of the table that stores each batch's daily on-time trip counts and resulting watermark progress."""
        return f"{self.name}_ledger"

    @property
    def late_table(self) -> str:
        """Name of the table that stores records that arrived after their day was finalized."""
        return f"{self.name}_late"

    def job(self, trips_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Set up the tables and view, and return a writer that populates them from a stream of trips."""
        catalog = self.catalog
        valid_df = trips_df.filter(all_not_null(PICKUP))
        empty_df = create_literal_df(
            catalog.spark,
            [],
            f"pickup_date date, on_time_trips bigint, {_PROGRESS_SCHEMA}",
        )
        catalog.ensure(
            self.ledger_table, with_batch_id(empty_df), partition_by=[BATCH_ID_COLUMN]
        )
        catalog.ensure(
            self.late_table, with_batch_id(valid_df), partition_by=[BATCH_ID_COLUMN]
        )
        ledger_name = catalog.name(self.ledger_table)
        catalog.create_view(
            self.name,
            f"""SELECT pickup_date, sum(on_time_trips) AS on_time_trips FROM {ledger_name}
                WHERE pickup_date < (SELECT max(open_from) FROM {ledger_name}) GROUP BY pickup_date""",
        )
        return foreach_batch_writer(valid_df, checkpoint, self._store)

    def finish_delivery(self) -> None:
        """Publish the days finalized by the latest delivery. Call only once the job has fully read it and is idle."""
        ledger_df = self.catalog.read(self.ledger_table)
        latest_df = (
            ledger_df.filter(all_not_null("open_from"))
            .orderBy(F.desc(BATCH_ID_COLUMN))
            .limit(1)
        )
        self.catalog.append(
            self.ledger_table, latest_df.withColumn("open_from", F.col("open_after"))
        )

    def status(self) -> DataFrame:
        """Return the current on-time and late trip counts per pickup day, and whether it is closed to new deliveries."""
        ledger_df = self.catalog.read(self.ledger_table)
        counts_df = ledger_df.filter(all_not_null("pickup_date"))
        on_time_df = counts_df.groupBy("pickup_date").agg(
            F.sum("on_time_trips").alias("on_time_trips")
        )
        late_df = _count_per_day(self.catalog.read(self.late_table), "late_trips")
        is_closed = F.col("pickup_date") < ledger_df.agg(F.max("open_after")).scalar()
        return (
            on_time_df.join(late_df, "pickup_date", "full")
            .fillna(0)
            .withColumn("is_closed", is_closed)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog, file_states = self.catalog, []
        ledger_df = catalog.read(self.ledger_table).filter(
            (F.col(BATCH_ID_COLUMN) == batch_id - 1) & all_not_null("open_from")
        )
        progress = _WatermarkProgress(
            *max(ledger_df.select(*_WatermarkProgress._fields).collect(), default=())
        )
        watermark_expr = F.greatest(
            F.to_date(F.max(PICKUP) - interval_literal(self.allowance)),
            date_literal(date.min),
        )
        for source_file, watermark in sorted(
            batch_df.groupBy("source_file").agg(watermark_expr).collect()
        ):
            open_from = (
                progress.open_from
                if source_file == progress.source_file
                else progress.open_after
            )
            progress = _WatermarkProgress(
                open_from, max(progress.open_after, watermark), source_file
            )
            file_states.append(progress)

        open_from = F.lit(None).cast("date")
        if file_states:
            map_args = [
                arg
                for state in file_states
                for arg in (state.source_file, state.open_from.isoformat())
            ]
            open_from = F.create_map(*map(F.lit, map_args))[F.col("source_file")].cast(
                "date"
            )
        is_late = F.to_date(PICKUP) < open_from
        catalog.overwrite_partitions(
            self.late_table, with_batch_id(batch_df.filter(is_late), batch_id)
        )
        on_time_df = _count_per_day(batch_df.filter(~is_late), "on_time_trips")
        ledger_df = union_all(
            [
                on_time_df,
                create_literal_df(batch_df.sparkSession, [progress], _PROGRESS_SCHEMA),
            ]
        )
        catalog.overwrite_partitions(
            self.ledger_table, with_batch_id(ledger_df.coalesce(1), batch_id)
        )


def _count_per_day(trips_df: DataFrame, output_column: str) -> DataFrame:
    return trips_df.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count("*").alias(output_column)
    )
