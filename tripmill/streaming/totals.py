"""Incrementally updated totals that account for late-arriving trips.

The state store is not used. Each batch is aggregated independently and logged under its batch ID, so a replayed
batch overwrites its own partial aggregates. Totals are the sum of the logged partial aggregates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import to_micros
from tripmill.reports.revenue import revenue_by_zone_name, aggregate_partial_revenue
from tripmill.schema import PICKUP
from tripmill.scratch import materialize
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import (
    MONTH_KEY,
    rebalance_for_write,
    affected_days_filter,
    upsert_by_key,
    with_date_keys,
)
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)

_DATE_COLUMN = "pickup_date"


def maintain_zone_revenue(
    trips: DataFrame, zones: DataFrame, catalog: Catalog, table: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain a table of trip counts and revenue per pickup date and named zone.

    Partial aggregates are logged in ``<table>_shares``. Each batch reads only the days on which it has trips.
    """
    log_table = f"{table}_shares"
    key_columns = [_DATE_COLUMN, "pulocationid"]
    dated_trips = trips.filter(all_not_null(PICKUP)).select(
        F.to_date(PICKUP).alias(_DATE_COLUMN), "pulocationid", "total_amount"
    )

    def compute_partials(df: DataFrame) -> DataFrame:
        return with_date_keys(aggregate_partial_revenue(df, *key_columns), _DATE_COLUMN)

    def compute_totals(partials: DataFrame) -> DataFrame:
        return with_date_keys(
            revenue_by_zone_name(partials, zones, [_DATE_COLUMN]), _DATE_COLUMN
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.overwrite_partitions(
            log_table,
            with_batch_id(rebalance_for_write(compute_partials(batch)), batch_id),
        )
        totals = materialize(
            compute_totals(
                catalog.read(log_table).filter(
                    affected_days_filter(with_date_keys(batch, _DATE_COLUMN))
                )
            )
        )
        upsert_by_key(catalog, table, totals, key_columns)

    catalog.ensure(
        log_table,
        with_batch_id(compute_partials(dated_trips)),
        partition_by=[MONTH_KEY, BATCH_ID_COLUMN],
    )
    catalog.ensure(
        table, compute_totals(compute_partials(dated_trips)), partition_by=[MONTH_KEY]
    )
    return foreach_batch_writer(dated_trips, checkpoint, process_batch)


def maintain_sliding_demand(
    trips: DataFrame,
    window_duration: timedelta,
    slide_duration: timedelta,
    catalog: Catalog,
    view: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain a view of pickup and passenger counts per zone over sliding windows.

    Windows last ``window_duration`` and start every ``slide_duration``. Each batch writes its partial aggregates to
    ``<view>_shares`` without reading existing data. Passenger counts are summed exactly as decimals, and a total
    that overflows ``bigint`` is null in the view.
    """
    log_table = f"{view}_shares"
    pickups = trips.filter(all_not_null(PICKUP, "pulocationid")).select(
        PICKUP, "pulocationid", "passenger_count"
    )
    window = F.window(
        PICKUP,
        f"{to_micros(window_duration)} microseconds",
        f"{to_micros(slide_duration)} microseconds",
    )
    passengers = F.sum(F.zeroifnull("passenger_count").cast("decimal(28,0)")).alias(
        "passengers"
    )

    def compute_partials(df: DataFrame) -> DataFrame:
        counts = df.groupBy("pulocationid", window).agg(
            F.count("*").alias("trip_count"), passengers
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return with_date_keys(counts.withColumns(bounds).drop("window"), "window_start")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        catalog.overwrite_partitions(
            log_table,
            with_batch_id(rebalance_for_write(compute_partials(batch)), batch_id),
        )

    catalog.ensure(
        log_table,
        with_batch_id(compute_partials(pickups)),
        partition_by=[MONTH_KEY, BATCH_ID_COLUMN],
    )
    catalog.create_view(
        view,
        f"""SELECT pulocationid, window_start, window_end, sum(trip_count) AS trip_count,
                   try_cast(sum(passengers) AS bigint) AS passengers, {MONTH_KEY}
            FROM {catalog.name(log_table)} GROUP BY pulocationid, window_start, window_end, {MONTH_KEY}""",
    )
    return foreach_batch_writer(pickups, checkpoint, process_batch)
