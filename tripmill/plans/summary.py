"""Daily summary table of trips and revenue by pickup date and zone, refreshed incrementally on redelivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.quality.deliveries import source_file_filter, select_latest_file_versions
from tripmill.reports.revenue import revenue_by
from tripmill.schema import PICKUP
from tripmill.scratch import materialize
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import (
    MONTH_KEY,
    rebalance_for_write,
    affected_days_filter,
    with_date_keys,
)
from tripmill.sinks.partitions import partition_values, swap_partitions

_DATE_COLUMN = "pickup_date"


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn(_DATE_COLUMN, F.to_date(PICKUP))


def _aggregate_daily_revenue(dated_trips: DataFrame) -> DataFrame:
    return with_date_keys(
        revenue_by(dated_trips, _DATE_COLUMN, "pulocationid"), _DATE_COLUMN
    )


def build_daily_summary(catalog: Catalog, table: str, trips: DataFrame) -> None:
    """Create or replace the summary table. Trips with no pickup time or zone are grouped under null."""
    catalog.replace(
        table,
        rebalance_for_write(_aggregate_daily_revenue(_with_pickup_date(trips))),
        partition_by=[MONTH_KEY],
    )


def refresh_daily_summary(
    catalog: Catalog, table: str, trips: DataFrame, redelivery: DataFrame
) -> None:
    """Incrementally refresh the summary of ``trips``. Redelivered files replace those of the same name.

    Only dates present in the old or new version of a redelivered file are recomputed, using all current
    files. Other dates in the affected month partitions are copied over, and other partitions are untouched.
    """
    superseded_trips = trips.filter(source_file_filter(redelivery))
    affected_pickups = _with_pickup_date(
        superseded_trips.select(PICKUP).union(redelivery.select(PICKUP))
    )
    affected_days = with_date_keys(
        materialize(affected_pickups.select(_DATE_COLUMN).distinct()), _DATE_COLUMN
    )
    affected_months = partition_values(affected_days, MONTH_KEY)
    is_affected = affected_days_filter(affected_days)

    recomputed_rows = _aggregate_daily_revenue(
        _with_pickup_date(
            with_date_keys(
                select_latest_file_versions(trips, redelivery), PICKUP
            ).filter(is_affected)
        )
    )
    unchanged_rows = catalog.read(table).filter(
        F.col(MONTH_KEY).isin(affected_months) & ~is_affected.eqNullSafe(True)
    )
    swap_partitions(
        catalog,
        table,
        rebalance_for_write(unchanged_rows.unionByName(recomputed_rows)),
        replacing=affected_months,
    )
