"""Test generic operators against brute-force results, using a skewed key that spans many tasks."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tripmill.operators import combine, ordered, quantiles
from tripmill.operators.asof import with_next_event
from tripmill.operators.conform import (
    conform_to_schema,
    conform_or_fail,
    split_conforming,
)
from tripmill.operators.dedupe import keep_first, keep_last, select_new_records
from tripmill.operators.sampling import stratified_sample
from tripmill.quality.deliveries import source_file_filter
from tripmill.sources.literals import create_literal_df

SCHEMA = "id bigint, key string, value bigint"

_rng = random.Random(7)
ROWS = [
    (
        row_id,
        _rng.choice([None, "a", "b", *["hot"] * 5, f"rare{row_id}"]),
        _rng.choice([None, *range(40)]),
    )
    for row_id in _rng.sample(range(-5000, 5000), 1200)
]
KEYS = {key for _, key, _ in ROWS}


@pytest.fixture
def frame(spark, as_if_large):
    return create_literal_df(spark, ROWS, SCHEMA)


def get_values_for_key(key, max_id=math.inf):
    return [
        value
        for row_id, row_key, value in ROWS
        if row_key == key and row_id <= max_id and value is not None
    ]


def test_running_aggregates_continue_across_partitions(frame):
    result_df = ordered.with_running_aggregates(
        frame,
        ["key"],
        ["id"],
        total=ordered.running_sum("value"),
        low=ordered.running_min("value"),
        high=ordered.running_max("value"),
        whole=ordered.group_sum("value"),
    )

    def build_expected_row(row_id, key, value):
        prefix = get_values_for_key(key, row_id)
        group = get_values_for_key(key)
        running_aggregates = (
            (sum(prefix), min(prefix), max(prefix)) if prefix else (None, None, None)
        )
        return row_id, key, value, *running_aggregates, sum(group) if group else None

    assert_same_rows(
        collect_rows(result_df), [build_expected_row(*row) for row in ROWS]
    )


def test_skewed_key_is_distributed_across_partitions(frame):
    numbered_df = ordered.with_running_aggregates(
        frame, ["key"], ["id"], place=ordered.row_number()
    )
    partition_sizes = Counter(
        partition_id
        for _, partition_id in collect_rows(
            numbered_df.select("place", F.spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < len(ROWS) / 4


def test_sort_positions_have_no_gaps(frame):
    result_df = ordered.with_sort_position(
        frame, [F.desc_nulls_first("value"), "id"], "place"
    )
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[2] is not None, -(row[2] or 0), row[0])
    )
    assert_same_rows(
        collect_rows(result_df),
        [(*row, position) for position, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("count", [0, 3, 200])
def test_top_n_per_group_handles_small_and_large_limits(frame, configure, count):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    expected = [
        (*row, rank)
        for key in KEYS
        for rank, row in enumerate(sorted(r for r in ROWS if r[1] == key)[:count], 1)
    ]
    assert_same_rows(
        collect_rows(ordered.top_n_per_group(frame, ["key"], ["id"], count)), expected
    )


@pytest.mark.parametrize(
    ("operator", "method", "kind"),
    [
        (quantiles.interpolated_quantiles, "linear", float),
        (quantiles.nearest_rank_quantiles, "inverted_cdf", int),
    ],
)
def test_quantiles_are_exact(frame, operator, method, kind):
    result_df = operator(frame, ["key"], "value", low=0.25, middle=0.5, high=0.9)
    expected = [
        (
            key,
            len(values),
            *map(kind, np.quantile(values, [0.25, 0.5, 0.9], method=method)),
        )
        for key in KEYS
        if (values := get_values_for_key(key))
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_next_event_is_the_earliest_at_or_after_each_row(spark, as_if_large):
    rows, events = ROWS[:1000], ROWS[1000:]
    dfs = [create_literal_df(spark, records, SCHEMA) for records in (rows, events)]
    joined_df = with_next_event(*dfs, ["key"], "value", "id")

    def find_next_event_id(key, time):
        candidates = [
            (t, i)
            for i, k, t in events
            if None not in (key, time, t) and k == key and t >= time
        ]
        return min(candidates)[1] if candidates else None

    expected = [(row_id, find_next_event_id(key, time)) for row_id, key, time in rows]
    assert_same_rows(collect_rows(joined_df.select("id", "next_event.id")), expected)


@pytest.mark.parametrize(("operator", "choose"), [(keep_first, min), (keep_last, max)])
def test_deduplication_keeps_one_complete_row_per_key(frame, operator, choose):
    groups = [[row for row in ROWS if row[1] == key] for key in KEYS]
    assert_same_rows(
        collect_rows(operator(frame, ["key"], "id")),
        [(*choose(group), len(group)) for group in groups],
    )


def test_select_new_records_excludes_existing_keys(spark, frame):
    existing_df = create_literal_df(
        spark, [(None,), ("a",), ("a",), ("elsewhere",)], "key string"
    )
    expected = [min(row for row in ROWS if row[1] == key) for key in KEYS - {None, "a"}]
    assert_same_rows(
        collect_rows(select_new_records(frame, existing_df, ["key"], "id")), expected
    )
    assert_same_rows(
        collect_rows(select_new_records(frame.select("key"), existing_df, ["key"])),
        [row[1:2] for row in expected],
    )


def test_sample_has_exact_stratum_sizes_and_depends_only_on_rows_and_seed(frame):
    sample = collect_rows(stratified_sample(frame, ["key"], "id", 10, seed=1))
    sizes = Counter(key for _, key, _ in ROWS)
    assert Counter(row[1] for row in sample) == {
        key: math.ceil(size / 10) for key, size in sizes.items()
    }
    assert {row[:3] for row in sample} <= set(ROWS)
    assert sum(row[3] for row in sample) == pytest.approx(len(ROWS))
    assert abs(np.mean([row[0] < 0 for row in sample]) - 0.5) < 2.5 / math.sqrt(
        len(sample)
    )

    assert_same_rows(
        collect_rows(
            stratified_sample(frame.repartition(3), ["key"], "id", 10, seed=1)
        ),
        sample,
    )
    assert set(
        collect_rows(stratified_sample(frame, ["key"], "id", 10, seed=2))
    ) != set(sample)


def test_source_file_filter_keeps_rows_from_listed_files(spark, frame):
    files_df = create_literal_df(
        spark, [("a",), ("a",), ("b",), (None,)], "source_file string"
    )
    filtered_df = frame.withColumnRenamed("key", "source_file").filter(
        source_file_filter(files_df)
    )
    assert_same_rows(collect_rows(filtered_df), [r for r in ROWS if r[1] in ("a", "b")])


def test_full_null_safe_join_keeps_keys_from_both_sides(spark):
    left_df = create_literal_df(spark, [(None, 1), (1, 2)], "key bigint, a bigint")
    right_df = create_literal_df(spark, [(None, 3), (2, 4)], "key bigint, b bigint")
    joined_df = combine.join_null_safe(left_df, right_df, ["key"], "full")
    assert_same_rows(
        collect_rows(joined_df), [(None, 1, 3), (1, 2, None), (2, None, 4)]
    )


class TestConforming:
    TYPES = {"seats": "bigint", "time": "timestamp_ntz", "fee": "double"}

    @pytest.fixture
    def loose(self, spark):
        rows = [(2.0, "junk", math.nan), (1.5, None, 1.0), (math.nan, None, 2.0)]
        return create_literal_df(spark, rows, "Seats double, time string, Other double")

    def test_conform_keeps_every_row(self, loose):
        typed_df = conform_to_schema(loose, self.TYPES)
        assert dict(typed_df.dtypes) == {**self.TYPES, "other": "double"}
        assert collect_rows(typed_df) == [
            (2, None, None, None),
            (None, None, 1.0, None),
            (None, None, 2.0, None),
        ]

    def test_rejects_only_rows_with_lossy_numeric_casts(self, loose):
        accepted_df, rejected_df = split_conforming(loose, self.TYPES)
        assert collect_rows(accepted_df.select("seats")) == [(2,), (None,)]
        assert collect_rows(rejected_df) == [(1.5, None, 1.0, "bad value in seats")]

    def test_strict_cast_error_includes_column_name(self, loose):
        with pytest.raises(Exception, match="bad value in seats"):
            conform_or_fail(loose, self.TYPES).collect()
