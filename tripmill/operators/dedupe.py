"""Deduplication by key, treating null keys as equal.

These functions aggregate instead of ranking over a window, so hot keys are reduced map-side before the shuffle.
The ``order`` column must be unique and non-null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import column
from tripmill.operators.combine import join_null_safe


def keep_first(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, with the key's row count in ``copies``."""
    return _deduplicate_by_key(rows, keys, F.min_by, order, copies=F.count("*"))


def keep_last(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the largest ``order`` for each key, with the key's row count in ``copies``."""
    return _deduplicate_by_key(rows, keys, F.max_by, order, copies=F.count("*"))


def select_new_records(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Return the first row for each key not in ``existing``. ``order`` is optional if all columns are keys."""
    deduplicated = (
        rows.distinct()
        if order is None
        else _deduplicate_by_key(rows, keys, F.min_by, order)
    )
    return join_null_safe(
        deduplicated, existing.select(*keys).distinct(), keys, "left_anti"
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    order: str,
    **aggregates: Column
) -> DataFrame:
    payload = F.struct(*[column(name) for name in rows.columns if name not in keys])
    key_cols = [column(name) for name in keys]
    # Aggregating a struct requires a sort. A leading hash resolves nearly all comparisons on the first sort key.
    return (
        rows.groupBy(F.hash(*key_cols), *key_cols)
        .agg(
            agg_fn(payload, column(order)).alias("_kept"),
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        .select(*key_cols, "_kept.*", *aggregates)
        .select(*map(column, rows.columns), *aggregates)
    )
