"""Idempotency and crash recovery tests for merges, upserts, refreshes, backfills and compaction."""

import json
from collections import Counter
from datetime import date

import pytest

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.faults import crash, crash_between_partitions
from tests.records import trip_table, trips, write_parquet
from tripmill import GREEN, YELLOW, Month
from tripmill.plans import merging, summary
from tripmill.plans.backfill import Backfill
from tripmill.plans.compaction import compact_table, control_totals, file_layout
from tripmill.quality.deliveries import select_latest_file_versions
from tripmill.schema import PICKUP
from tripmill.sinks.partitions import list_superseded_files

JANUARY, FEBRUARY, MARCH, APRIL = (
    {PICKUP: f"2024-0{month}-05 08:00"} for month in (1, 2, 3, 4)
)


def get_data_files(catalog, table, condition="true"):
    return set(
        collect_rows(
            catalog.read(table).filter(condition).select("_metadata.file_path")
        )
    )


def test_merge_inserts_each_new_trip_once(spark, catalog):
    merging.create_history(
        catalog, "history", trips(spark, [{}, {}, {PICKUP: None}], YELLOW), YELLOW
    )
    source_df = trips(
        spark,
        [{"tip_amount": 1}, {PICKUP: None}, {"total_amount": -1}, {"total_amount": -2}],
        YELLOW,
    )
    for _ in range(2):
        merging.merge_new_trips(catalog, "history", source_df, YELLOW)
    actual = collect_rows(catalog.read("history").select("origin", "total_amount"))
    assert Counter(actual) == {("existing", 10.0): 3, ("inserted", -1.0): 1}


def test_interrupted_upsert_resumes_without_data_loss(spark, catalog):
    merging.create_current(
        catalog,
        "current",
        trips(spark, [JANUARY, FEBRUARY, MARCH, APRIL], YELLOW),
        YELLOW,
    )
    january_files = get_data_files(catalog, "current", "month_key = 202401")
    corrections = [
        FEBRUARY | {"tip_amount": 1},
        FEBRUARY | {"tip_amount": None},
        MARCH,
        MARCH | {"vendorid": None},
    ]
    corrections.append(APRIL | {"tip_amount": 4})
    source_df = trips(spark, corrections, YELLOW)

    with crash_between_partitions(spark):
        merging.upsert_corrections(catalog, "current", source_df, YELLOW)
    assert catalog.read("current").count() == 4
    for _ in range(2):
        merging.upsert_corrections(catalog, "current", source_df, YELLOW)

    expected = [(202401, 0.0, "unchanged"), (202402, None, "updated")]
    expected += [
        (202403, 0.0, "unchanged"),
        (202403, 0.0, "inserted"),
        (202404, 4.0, "updated"),
    ]
    assert_same_rows(
        collect_rows(
            catalog.read("current").select("month_key", "tip_amount", "outcome")
        ),
        expected,
    )
    assert get_data_files(catalog, "current", "month_key = 202401") == january_files


def test_upsert_does_not_rewrite_files_for_unchanged_or_inserted_rows(spark, catalog):
    merging.create_current(
        catalog, "current", trips(spark, [JANUARY, FEBRUARY, MARCH], YELLOW), YELLOW
    )
    original_files = get_data_files(catalog, "current", "month_key < 202403")
    source_df = trips(
        spark, [JANUARY, FEBRUARY | {"vendorid": 2}, MARCH | {"tip_amount": 1}], YELLOW
    )
    merging.upsert_corrections(catalog, "current", source_df, YELLOW)
    assert get_data_files(catalog, "current", "outcome = 'unchanged'") == original_files
    assert (
        list_superseded_files(catalog, "current").count() == 1
        and catalog.read("current").count() == 4
    )


@pytest.mark.parametrize(
    ("create", "apply"),
    [
        (merging.create_history, merging.merge_new_trips),
        (merging.create_current, merging.upsert_corrections),
    ],
)
def test_invalid_values_and_unknown_columns_are_recorded(spark, catalog, create, apply):
    create(catalog, "trips", trips(spark, [JANUARY], YELLOW), YELLOW)
    overrides = [MARCH | {"passenger_count": 1.5, "night_fee": 2}]
    for _ in range(2):
        apply(
            catalog,
            "trips",
            trips(
                spark, overrides, YELLOW, passenger_count="double", night_fee="bigint"
            ),
            YELLOW,
        )
    result_df = catalog.read("trips").select("passenger_count", "other_columns")
    assert_same_rows(collect_rows(result_df), [(1, None), (None, '{"night_fee":2}')])
    ((_, row_id, reason, record),) = collect_rows(catalog.read("trips_rejected"))
    assert (row_id, reason, json.loads(record)["passenger_count"]) == (
        1,
        "bad value in passenger_count",
        1.5,
    )


def test_select_latest_file_versions_does_not_shuffle(spark, as_if_large):
    latest_df = select_latest_file_versions(
        trips(spark, [{}, {"source_file": "kept"}]), trips(spark, [{"vendorid": 2}])
    )
    assert "Exchange" not in get_physical_plan(latest_df)
    assert_same_rows(
        collect_rows(latest_df.select("source_file", "vendorid")),
        [("kept", 1), ("file", 2)],
    )


def test_refresh_recomputes_only_days_in_redelivered_files(spark, catalog):
    other_day = {PICKUP: "2024-03-06 08:00", "source_file": "kept"}
    initial_rows = [
        JANUARY | {"source_file": "old"},
        MARCH | {"source_file": "old"},
        MARCH | {"source_file": "kept"},
    ]
    summary.build_daily_summary(
        catalog, "daily", trips(spark, [*initial_rows, other_day])
    )
    # This changed amount would appear in the summary if the unaffected day were recomputed.
    current_df = trips(spark, [*initial_rows, other_day | {"total_amount": 99}])
    updates_df = trips(
        spark,
        [
            MARCH | {"source_file": "old", "total_amount": 1},
            {PICKUP: None, "source_file": "new"},
        ],
    )
    for _ in range(2):
        summary.refresh_daily_summary(catalog, "daily", current_df, updates_df)

    result_df = catalog.read("daily").select("pickup_date", "trip_count", "revenue")
    assert_same_rows(
        collect_rows(result_df),
        [(date(2024, 3, 5), 2, 11.0), (date(2024, 3, 6), 1, 10.0), (None, 1, 10.0)],
    )


class TestBackfill:
    RANGE = ([YELLOW, GREEN], Month(2020, 1), Month(2020, 2))

    @pytest.fixture
    def backfill(self, catalog, tmp_path):
        write_parquet(
            tmp_path / "yellow_tripdata_2020-01.parquet", trip_table([{}], YELLOW)
        )
        write_parquet(
            tmp_path / "yellow_tripdata_2020-02.parquet",
            trip_table([{}] * 2, YELLOW, vendorid="double"),
        )
        write_parquet(
            tmp_path / "green_tripdata_2020-02.parquet", trip_table([{}] * 3, GREEN)
        )
        return Backfill(catalog, str(tmp_path), files_per_step=1)

    def stored(self, backfill):
        return [
            (status, row_count)
            for _, status, row_count, _ in sorted(
                collect_rows(backfill.report(*self.RANGE))
            )
        ]

    @pytest.mark.parametrize("step", [1, 2, 4])
    def test_crash_before_ledger_write_still_loads_exactly_once(self, backfill, step):
        with crash(backfill, "record", on_call=step):
            backfill.run(*self.RANGE)
        backfill.run(*self.RANGE)
        assert self.stored(backfill) == [
            ("missing", 0),
            ("loaded", 3),
            ("loaded", 1),
            ("loaded", 2),
        ]

    def test_skips_loaded_files_and_loads_late_files(self, backfill, tmp_path):
        backfill.run(*self.RANGE)
        (tmp_path / "yellow_tripdata_2020-01.parquet").write_text(
            "made-up damage: reading this file would fail"
        )
        write_parquet(
            tmp_path / "green_tripdata_2020-01.parquet", trip_table([{}] * 4, GREEN)
        )
        backfill.run(*self.RANGE)
        assert self.stored(backfill) == [
            ("loaded", 4),
            ("loaded", 3),
            ("loaded", 1),
            ("loaded", 2),
        ]

    def test_empty_file_is_loaded_once_populated(self, backfill, catalog, tmp_path):
        write_parquet(
            tmp_path / "green_tripdata_2020-01.parquet", trip_table([], GREEN)
        )
        backfill.run(*self.RANGE)
        assert self.stored(backfill)[0] == ("missing", 0)
        write_parquet(
            tmp_path / "green_tripdata_2020-01.parquet",
            trip_table([{"Note": "x"}], GREEN, Note="string"),
        )
        backfill.run(*self.RANGE)
        assert self.stored(backfill)[0] == ("loaded", 1)
        late_row = (
            catalog.read("green_trips").filter("source_file LIKE '%2020-01%'").first()
        )
        assert json.loads(late_row.other_columns)["note"] == "x"


class TestCompaction:
    @pytest.fixture
    def rows(self, spark, catalog):
        source_files = ["large"] * 250 + ["even"] * 100 + ["it's/small"] * 9
        trips_df = trips(spark, [{"source_file": name} for name in source_files])
        catalog.replace("trips", trips_df.repartition(5), partition_by=["source_file"])
        return collect_rows(catalog.read("trips"))

    def test_minimizes_files_per_partition(self, catalog, rows, as_if_large):
        small_files = get_data_files(catalog, "trips")
        compact_table(catalog, "trips", file_rows=100)
        expected_layout = [
            ("large", 3, 250, 100),
            ("even", 1, 100, 100),
            ("it's/small", 1, 9, 9),
        ]
        assert_same_rows(collect_rows(file_layout(catalog, "trips")), expected_layout)
        assert_same_rows(collect_rows(catalog.read("trips")), rows)
        assert (
            set(collect_rows(list_superseded_files(catalog, "trips").select("path")))
            == small_files
        )

    def test_is_crash_safe_and_skips_compacted_partitions(self, spark, catalog, rows):
        with crash_between_partitions(spark):
            compact_table(catalog, "trips")
        assert_same_rows(collect_rows(catalog.read("trips")), rows)
        compact_table(catalog, "trips")
        compacted_files = get_data_files(catalog, "trips")
        compact_table(catalog, "trips")
        assert (
            len(compacted_files) == 3
            and get_data_files(catalog, "trips") == compacted_files
        )

    def test_compacted_table_supports_append_and_overwrite(self, spark, catalog, rows):
        compact_table(catalog, "trips")
        catalog.append("trips", trips(spark, [{"source_file": "large"}]))
        catalog.overwrite_partitions("trips", trips(spark, [{"source_file": "even"}]))
        expected_totals = [
            ("large", 2, 251, 2510.0),
            ("even", 1, 1, 10.0),
            ("it's/small", 1, 9, 90.0),
        ]
        assert_same_rows(
            collect_rows(control_totals(catalog, "trips")), expected_totals
        )


def test_invalid_writes_are_rejected(spark, catalog):
    catalog.replace("numbers", spark.range(3))
    with pytest.raises(ValueError, match="single partitions"):
        catalog.overwrite_partitions("numbers", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        catalog.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="chunk_size"):
        catalog.replace("numbers", spark.range(1), chunk_size=0)
    assert catalog.read("numbers").count() == 3


def test_replace_preserves_table_on_failure_and_can_read_from_target(spark, catalog):
    catalog.replace("numbers", spark.range(3, numPartitions=1))
    original_files = get_data_files(catalog, "numbers")
    with pytest.raises(Exception, match="made-up fault"):
        catalog.replace(
            "numbers",
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('made-up fault'), id) AS other"
            ),
        )
    assert collect_rows(catalog.read("numbers")) == [(0,), (1,), (2,)]
    catalog.replace(
        "numbers",
        catalog.read("numbers").selectExpr("id % 2 AS odd", "id"),
        partition_by=["odd"],
    )
    assert_same_rows(collect_rows(catalog.read("numbers")), [(0, 0), (1, 1), (2, 0)])
    assert (
        set(collect_rows(list_superseded_files(catalog, "numbers").select("path")))
        == original_files
    )
