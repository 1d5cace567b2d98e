"""Row numbers and running aggregates over groups of any size.

A standard window function processes each group in a single task. Here the rows are first range-partitioned
along the sort order into slices of similar size, so a large group spans many slices. Each slice is aggregated
independently, then merged with the partial aggregates of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, column
from tripmill.operators.combine import join_null_safe
from tripmill.scratch import materialize
from tripmill.session import get_shuffle_partitions

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group up to and including the current one."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def own_rows(self, window: WindowSpec) -> WindowSpec:
        """Return the window frame for aggregating rows within a slice."""
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carried_slices(self, window: WindowSpec) -> WindowSpec:
        """Return the window frame of the slices whose partial aggregates are merged into the local result."""
        return window.rowsBetween(Window.unboundedPreceding, -1)


class _GroupAggregate(RunningAggregate):
    """An aggregate over all rows of a group. The aggregate across all slices replaces each slice's local result."""

    def own_rows(self, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def carried_slices(self, window: WindowSpec) -> WindowSpec:
        return self.own_rows(window)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum."""
    return RunningAggregate(
        column(value),
        F.sum,
        lambda carry, local: F.coalesce(carry + local, carry, local),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum."""
    return RunningAggregate(column(value), F.min, F.least)


def row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a group total, repeated on every row of the group."""
    return _GroupAggregate(column(value), F.sum, F.coalesce)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one aggregate column per keyword argument, partitioned by ``keys`` and ordered by ``order``.

    ``order`` must be unique within each group. Null is treated as a regular key value. If ``keys`` is
    empty, all rows form one group.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    by_slice = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    local_results = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    ).withColumns(
        {
            name: agg.aggregate(agg.value).over(agg.own_rows(by_slice))
            for name, agg in aggregates.items()
        }
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    carryover = F.broadcast(_compute_slice_carryover(sliced, keys, aggregates))
    merged_cols = [
        agg.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return join_null_safe(
        local_results, carryover, [_SLICE_COLUMN, *keys], "left"
    ).select(*df.columns, *merged_cols)


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For groups that span multiple slices, compute the aggregates each slice must merge in from the others."""
    partials = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    by_group = Window.partitionBy(*keys)
    carryover_cols = [
        agg.aggregate(F.col(name))
        .over(agg.carried_slices(by_group.orderBy(_SLICE_COLUMN)))
        .alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return (
        partials.select(
            _SLICE_COLUMN,
            *keys,
            *carryover_cols,
            F.count("*").over(by_group).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )


def with_global_row_number(
    df: DataFrame,
    run_cols: Sequence[str],
    counter_col: str,
    keys: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Convert a counter that is consecutive within each run of rows into a row number across runs.

    A run is a file, a file block or a slice, and must belong to a single group. Runs are ordered by
    ``run_cols``, which are dropped from the result. Only one summary row per run is sorted.
    """
    run_stats = df.groupBy(*keys, *run_cols).agg(
        F.min(counter_col).alias("_first"), F.count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(*run_cols)
    ) - F.col("_rows")
    offsets = materialize(
        run_stats.select(
            *run_cols, (rows_before - F.col("_first") + start).alias("_shift")
        )
    )
    renumbered = df.join(offsets, list(run_cols)).withColumn(
        counter_col, F.col(counter_col) + F.col("_shift")
    )
    return renumbered.drop(*run_cols, "_shift")


def with_sort_position(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order``, shuffling the rows only once."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ordered.withColumns(
        {
            _SLICE_COLUMN: F.spark_partition_id(),
            output_col: F.monotonically_increasing_id(),
        }
    )
    return with_global_row_number(
        materialize(numbered), [_SLICE_COLUMN], output_col, start=1
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit to each group map-side, before the shuffle, if ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``. To number large groups in full, use ``with_running_aggregates``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )
