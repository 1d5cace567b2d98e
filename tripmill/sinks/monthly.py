"""Tables partitioned by pickup month and sorted by day, so that incremental writes scan only the affected dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import month_key
from tripmill.operators.combine import join_null_safe
from tripmill.operators.dedupe import select_new_records
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.partitions import partition_values, swap_partitions

MONTH_KEY = "month_key"

# Spark's Parquet reader can skip row groups on DATE filters but not on TIMESTAMP_NTZ, so the date is stored too.
DAY_KEY = "day_key"


def with_date_keys(df: DataFrame, time_column: str) -> DataFrame:
    """Add the month partition key and the day key, derived from a timestamp or date column."""
    return df.withColumns(
        {DAY_KEY: F.to_date(time_column), MONTH_KEY: month_key(time_column)}
    )


def drop_date_keys(df: DataFrame) -> DataFrame:
    """Drop the columns added by ``with_date_keys``."""
    return df.drop(DAY_KEY, MONTH_KEY)


def sort_partitions_by_day(df: DataFrame) -> DataFrame:
    """Sort within partitions so that each row group covers a narrow date range."""
    return df.sortWithinPartitions(MONTH_KEY, DAY_KEY)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files and split skewed months across tasks, then sort partitions by day."""
    return sort_partitions_by_day(df.hint("rebalance", MONTH_KEY))


def filter_affected_months(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter ``existing_df`` to the months present in ``df``."""
    return existing_df.filter(F.col(MONTH_KEY).isin(partition_values(df, MONTH_KEY)))


def affected_days_filter(df: DataFrame) -> Column:
    """Build a predicate matching the days present in ``df``, including null.

    The predicate enables partition pruning by month and row group skipping by day.
    """
    date_keys = partition_values(df, F.struct(F.unix_date(DAY_KEY), MONTH_KEY))
    days = [day for day, _ in date_keys]
    predicates = [F.col(DAY_KEY).between(start, end) for start, end in day_ranges(days)]
    day_filter = any_of(
        [*predicates, F.col(DAY_KEY).isNull()] if None in days else predicates
    )
    return F.col(MONTH_KEY).isin(sorted({month for _, month in date_keys})) & day_filter


def day_ranges(epoch_days: Sequence[int | None]) -> list[tuple[Column, Column]]:
    """Collapse consecutive days, given as days since the Unix epoch, into inclusive (start, end) date ranges."""
    unique_days = set(epoch_days) - {None}
    starts, ends = (
        sorted(day for day in unique_days if day + offset not in unique_days)
        for offset in (-1, 1)
    )
    return [
        tuple(F.date_from_unix_date(F.lit(day)) for day in bounds)
        for bounds in zip(starts, ends)
    ]


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return any_of(predicates[: len(predicates) // 2]) | any_of(
        predicates[len(predicates) // 2 :]
    )


def insert_missing(
    catalog: Catalog,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> None:
    """Append the first row, by ``order_by``, for each key not yet in the table. ``keys`` must determine the day.

    The operation is idempotent: a rerun, even after an interruption, inserts only the rows still missing.
    """
    existing_df = catalog.read(table).filter(affected_days_filter(df))
    catalog.append(
        table, rebalance_for_write(select_new_records(df, existing_df, keys, order_by))
    )


def upsert_by_key(
    catalog: Catalog, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``df``, replacing existing rows with the same key. ``keys`` must determine the month."""
    unchanged_df = join_null_safe(
        filter_affected_months(df, catalog.read(table)),
        df.select(*keys),
        keys,
        "left_anti",
    )
    swap_partitions(catalog, table, rebalance_for_write(unchanged_df.unionByName(df)))
