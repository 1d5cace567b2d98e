"""Sessionize pickups into periods of continuous demand per zone.

Spark's session windows would send all of a zone's pickups to one task and, without a watermark, rewrite all
sessions in every batch. Instead, pickups are pre-aggregated in parallel into one interval per zone and time bucket,
intervals are merged within each zone and day, and only sessions near midnight are merged across days.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import (
    DAY,
    interval_literal,
    to_micros,
    micros_between,
    month_key,
    time_slot,
)
from tripmill.schema import PICKUP
from tripmill.scratch import materialize
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import (
    DAY_KEY,
    MONTH_KEY,
    any_of,
    rebalance_for_write,
    day_ranges,
    with_date_keys,
)
from tripmill.sinks.partitions import partition_values
from tripmill.streaming.batches import (
    BATCH_ID_COLUMN,
    foreach_batch_writer,
    with_batch_id,
)

_SESSION_COLUMNS = ["pulocationid", "first_pickup", "last_pickup", "trip_count"]
_LAST_DAY_KEY = "last_day_key"
_LAST_MONTH_KEY = "last_month_key"


def maintain_zone_sessions(
    trips: DataFrame, max_gap: timedelta, catalog: Catalog, view: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain a view of each zone's sessions, in which consecutive pickups are at most ``max_gap`` apart.

    A late-arriving trip may merge two existing sessions. Each batch reads only the sessions on or near the days it
    covers, and logs retracted sessions (``change`` -1) and new sessions (+1) in the append-only ``<view>_changes``.
    """
    log_table = f"{view}_changes"
    columns = ", ".join([*_SESSION_COLUMNS, MONTH_KEY])
    pickups = trips.filter(all_not_null(PICKUP, "pulocationid")).select(
        "pulocationid", PICKUP
    )

    def with_session_date_keys(changes: DataFrame) -> DataFrame:
        end_keys = {
            _LAST_DAY_KEY: F.to_date("last_pickup"),
            _LAST_MONTH_KEY: month_key("last_pickup"),
        }
        return with_date_keys(changes, "first_pickup").withColumns(end_keys)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prior_changes = catalog.read(log_table).filter(
            F.col(BATCH_ID_COLUMN) < batch_id
        )
        existing = materialize(
            _aggregate_net_changes(
                _filter_candidate_sessions(prior_changes, batch, max_gap)
            ).select(_SESSION_COLUMNS)
        )
        merged = _sessionize(
            existing.union(_bucket_into_intervals(batch, max_gap)), max_gap
        )
        changes = _aggregate_net_changes(
            _to_changelog(merged, 1).union(_to_changelog(existing, -1))
        )
        catalog.overwrite_partitions(
            log_table,
            with_batch_id(
                rebalance_for_write(with_session_date_keys(changes)), batch_id
            ),
        )

    schema_template = with_batch_id(
        with_session_date_keys(
            _to_changelog(_bucket_into_intervals(pickups, max_gap), 1)
        )
    )
    catalog.ensure(
        log_table,
        schema_template,
        partition_by=[MONTH_KEY, _LAST_MONTH_KEY, BATCH_ID_COLUMN],
    )
    catalog.create_view(
        view,
        f"SELECT {columns} FROM {catalog.name(log_table)} GROUP BY {columns} HAVING sum(change) > 0",
    )
    return foreach_batch_writer(pickups, checkpoint, process_batch)


def _to_changelog(sessions: DataFrame, change: int) -> DataFrame:
    return sessions.withColumn("change", F.lit(change).cast("bigint"))


def _aggregate_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(_SESSION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _filter_candidate_sessions(
    changelog: DataFrame, pickups: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Filter the changelog to sessions that the pickups could affect, at day granularity."""
    max_gap_days = math.ceil(max_gap / DAY)
    days = partition_values(pickups, F.unix_date(F.to_date(PICKUP)))
    ranges = day_ranges(
        [
            day + offset
            for day in days
            for offset in range(-max_gap_days, max_gap_days + 1)
        ]
    )
    month_filters = [
        (F.col(MONTH_KEY) <= month_key(last))
        & (F.col(_LAST_MONTH_KEY) >= month_key(first))
        for first, last in ranges
    ]
    day_filters = [
        (F.col(DAY_KEY) <= last) & (F.col(_LAST_DAY_KEY) >= first)
        for first, last in ranges
    ]
    return changelog.filter(any_of(month_filters) & any_of(day_filters))


def _bucket_into_intervals(pickups: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate pickups into one interval per zone and time bucket.

    Buckets are ``max_gap`` wide, so all pickups in a bucket belong to the same session.
    """
    intervals = pickups.groupBy(
        "pulocationid", time_slot(PICKUP, max_gap).alias("slot")
    ).agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.count("*").alias("trip_count"),
    )
    return intervals.select(_SESSION_COLUMNS)


def _sessionize(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge intervals into sessions.

    Each interval is first split at day boundaries, with its trip count assigned to the first segment.
    """
    day_start = F.col("day").cast("timestamp_ntz")
    days = F.sequence(
        F.unix_date(F.to_date("first_pickup")), F.unix_date(F.to_date("last_pickup"))
    )
    segments = intervals.withColumn("day", F.explode(days)).withColumn(
        "day", F.date_from_unix_date("day")
    )
    segments = segments.withColumns(
        {
            "first_pickup": F.greatest("first_pickup", day_start),
            "last_pickup": F.least("last_pickup", day_start + interval_literal(DAY)),
            "trip_count": F.when(
                F.col("first_pickup") >= day_start, F.col("trip_count")
            ).otherwise(0),
        }
    )
    daily_sessions = _merge_adjacent_intervals(
        segments, ["pulocationid", "day"], max_gap
    )
    boundary_gap_micros = F.least(
        micros_between(day_start, "first_pickup"),
        to_micros(DAY) - micros_between(day_start, "last_pickup"),
    )
    # Sessions far from both day boundaries each get their own group, so a zone's cross-day group has at most two per day.
    grouped = daily_sessions.withColumn(
        "inner_piece",
        F.when(boundary_gap_micros > to_micros(max_gap), F.col("first_pickup")),
    )
    return _merge_adjacent_intervals(
        grouped, ["pulocationid", "inner_piece"], max_gap
    ).select(_SESSION_COLUMNS)


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: list[str], max_gap: timedelta
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(keys).orderBy("first_pickup")
    previous_max_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_lull",
            micros_between(previous_max_end, "first_pickup") > to_micros(max_gap),
        )
        .withColumn("spell", F.count_if("after_lull").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
    )
