"""Exact order statistics per group.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. Here values are counted
first and the counts are accumulated across range partitions, so no task has to hold an entire group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.ordered import group_sum, running_sum, with_running_aggregates

RankFunction = Callable[[Column], Column]


def get_values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, **rank_fns: RankFunction
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the values at the given ranks, ignoring nulls.

    Each keyword argument is a function that maps the group size to a 1-based rank in ascending order.
    """
    counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = with_running_aggregates(
        counts,
        keys,
        [value],
        _last_place=running_sum("_copies"),
        group_size=group_sum("_copies"),
    )
    aggregates = [
        F.min(
            F.when(F.col("_last_place") >= rank_fn(F.col("group_size")), F.col(value))
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return ranked.groupBy(*keys, "group_size").agg(*aggregates)


def nearest_rank_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **levels: float
) -> DataFrame:
    """Compute nearest-rank quantiles per group: the smallest value whose cumulative fraction reaches each level."""

    def make_rank_fn(level: float) -> RankFunction:
        return lambda size: F.ceil(size * level)

    return get_values_at_ranks(
        rows,
        keys,
        value,
        **{name: make_rank_fn(level) for name, level in levels.items()},
    )


def interpolated_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **levels: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, as defined by SQL's ``percentile_cont``."""

    def make_rank_fn(
        level: float, round_fn: Callable[[Column], Column]
    ) -> RankFunction:
        return lambda size: round_fn((size - 1) * level) + 1

    rank_fns, quantiles = {}, []
    for name, level in levels.items():
        lower_col = f"_below_{name}"
        upper_col = f"_above_{name}"
        rank_fns |= {
            lower_col: make_rank_fn(level, F.floor),
            upper_col: make_rank_fn(level, F.ceil),
        }
        offset = (F.col("group_size") - 1) * level
        delta = (offset - F.floor(offset)) * (F.col(upper_col) - F.col(lower_col))
        quantiles.append((F.col(lower_col) + delta).alias(name))
    return get_values_at_ranks(rows, keys, value, **rank_fns).select(
        *keys, "group_size", *quantiles
    )
