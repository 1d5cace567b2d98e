"""Incrementally merge deliveries into a multi-year trip table.

The merge key is the service's trip key plus the refund flag, compared with null-safe equality. Because the key
includes the pickup time, a delivery is compared only against the days it covers. No records are rejected here:
a value that doesn't fit its declared type due to schema drift is stored as null, and the raw record is saved to
the quarantine table. Columns outside the service's schema are stored as JSON in ``other_columns``.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.combine import join_null_safe
from tripmill.operators.conform import (
    REJECT_REASON_COLUMN,
    columns_to_json,
    conform_to_schema,
    pack_unknown_columns,
    reject_reason,
)
from tripmill.operators.dedupe import keep_last
from tripmill.operators.records import with_record_ids
from tripmill.schema import Service, require_columns
from tripmill.scratch import materialize, passing_results
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import (
    MONTH_KEY,
    rebalance_for_write,
    sort_partitions_by_day,
    insert_missing,
    filter_affected_months,
    affected_days_filter,
    with_date_keys,
)
from tripmill.sinks.partitions import swap_partitions
from tripmill.sinks.store import get_quarantine_name

# Columns that a correction may update.
CORRECTED_AMOUNTS = ("fare_amount", "tip_amount", "total_amount")


def get_trip_key_columns(service: Service) -> list[str]:
    """Return the merge key columns that identify a trip."""
    return [*service.trip_key, "is_refund"]


def _conform_records(trips: DataFrame, service: Service) -> DataFrame:
    """Conform source records to the target table's schema."""
    require_columns("the delivery", trips.columns, service.types)
    types = service.known_types
    records = pack_unknown_columns(
        conform_to_schema(with_record_ids(trips).drop("row_index"), types),
        ["row_id", "source_file", *types],
    )
    is_refund = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    return with_date_keys(records.withColumn("is_refund", is_refund), service.pickup)


def _quarantine_nonconforming_records(
    catalog: Catalog, table: str, trips: DataFrame, service: Service
) -> None:
    """Quarantine source records with a value that type conversion will null out, skipping any already quarantined."""
    reason = reject_reason(trips, service.known_types, strict_times=True).alias(
        REJECT_REASON_COLUMN
    )
    invalid_df = with_record_ids(trips).select(
        "source_file", "row_id", reason, columns_to_json(trips.columns).alias("record")
    )
    invalid_df = invalid_df.filter(F.col(REJECT_REASON_COLUMN).isNotNull())
    quarantine_table = get_quarantine_name(table)
    catalog.ensure(quarantine_table, invalid_df)
    if not invalid_df.isEmpty():
        catalog.append(
            quarantine_table, invalid_df.subtract(catalog.read(quarantine_table))
        )


def _get_latest_records(trips: DataFrame, service: Service) -> DataFrame:
    return keep_last(
        _conform_records(trips, service), get_trip_key_columns(service), "row_id"
    ).drop("copies")


def create_history(
    catalog: Catalog, table: str, trips: DataFrame, service: Service
) -> None:
    """Create the target table for ``merge_new_trips`` from all input records, including duplicates."""
    history_df = _conform_records(trips, service).withColumn(
        "origin", F.lit("existing")
    )
    _quarantine_nonconforming_records(catalog, table, trips, service)
    # The input is already clustered by month, so each task holds few months and no shuffle is needed.
    catalog.replace(table, sort_partitions_by_day(history_df), partition_by=[MONTH_KEY])


def merge_new_trips(
    catalog: Catalog, table: str, delivery: DataFrame, service: Service
) -> None:
    """Insert the first source record for each trip not yet in the table, with ``origin`` set to ``inserted``."""
    candidates = _conform_records(delivery, service).withColumn(
        "origin", F.lit("inserted")
    )
    _quarantine_nonconforming_records(catalog, table, delivery, service)
    insert_missing(catalog, table, candidates, get_trip_key_columns(service), "row_id")


def create_current(
    catalog: Catalog, table: str, trips: DataFrame, service: Service
) -> None:
    """Create the target table for ``upsert_corrections`` from the latest record for each trip."""
    current_df = _get_latest_records(trips, service).withColumn(
        "outcome", F.lit("unchanged")
    )
    _quarantine_nonconforming_records(catalog, table, trips, service)
    catalog.replace(table, rebalance_for_write(current_df), partition_by=[MONTH_KEY])


def upsert_corrections(
    catalog: Catalog, table: str, delivery: DataFrame, service: Service
) -> None:
    """Upsert a delivery: update the amounts of matched trips and insert unmatched trips.

    ``outcome`` records each row's most recent change: ``inserted``, ``updated``, or ``unchanged`` since the
    table was created. The upsert is idempotent, even when rerun after an interruption.

    Changes are detected from keys and amounts only. New trips are appended, and only month partitions with a
    changed amount are rewritten.
    """
    keys = get_trip_key_columns(service)
    source_df = _get_latest_records(delivery, service)
    _quarantine_nonconforming_records(catalog, table, delivery, service)
    with passing_results(catalog.spark):
        target_df = catalog.read(table).filter(
            affected_days_filter(_conform_records(delivery, service))
        )
        joined_df = join_null_safe(
            source_df,
            target_df.select(*keys, F.struct(*CORRECTED_AMOUNTS).alias("old")),
            keys,
            "left",
        )
        has_changed = reduce(
            operator.or_,
            (~F.col(name).eqNullSafe(F.col("old")[name]) for name in CORRECTED_AMOUNTS),
        )
        outcome = F.when(F.col("old").isNull(), "inserted").when(has_changed, "updated")
        changes = materialize(
            joined_df.withColumn("outcome", outcome)
            .filter(outcome.isNotNull())
            .drop("old")
        )

        updates = changes.filter(F.col("outcome") == "updated")
        update_columns = [*CORRECTED_AMOUNTS, "outcome"]
        new_values = updates.select(*keys, F.struct(*update_columns).alias("new"))
        affected_df = join_null_safe(
            filter_affected_months(updates, catalog.read(table)),
            new_values,
            keys,
            "left",
        )
        update_exprs = {
            name: F.when(F.col("new").isNull(), F.col(name)).otherwise(
                F.col("new")[name]
            )
            for name in update_columns
        }
        swap_partitions(
            catalog,
            table,
            rebalance_for_write(affected_df.withColumns(update_exprs).drop("new")),
        )
        catalog.append(
            table, rebalance_for_write(changes.filter(F.col("outcome") == "inserted"))
        )
