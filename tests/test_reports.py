"""Test reports: hand-computed boundary and ordering cases, approximation accuracy, and physical plans."""

import math
import re
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, connect, collect_rows, sample_dir
from tests.records import parse_timestamp, trip_table, trips, write_parquet, zones
from tripmill.reports import counts, estimates, queries, rankings, revenue, routes
from tripmill.schema import PICKUP, ROUTE

_COLUMNS = (
    PICKUP,
    *ROUTE,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
_EDGE_CASE_ROWS = [
    ("2025-10-31 23:59:59.999999", 74, 75, 0.5, 5, 9, 14),
    ("2025-11-01 00:00:00", 74, 75, 1.0, 0, 1, 1),
    ("2025-11-15 23:00:00", 75, 74, 1.01, 7, 0, 7),
    ("2025-11-15 23:50:00", 75, 74, 100.0, 300, 0, 300),
    ("2025-11-18 00:00:00", 74, 77, 99.5, 20, None, 20),
    ("2025-11-18 08:00:00", 74, 999, 2.0, 10, 50, 60),
    ("2025-11-18 09:00:00", 75, 74, None, -4, 0, -4),
    ("2025-11-18 23:59:59", 76, 74, 0.0, None, None, math.nan),
    ("2025-11-18 12:00:00", None, 74, 3.0, 8, 0, 8),
    ("2025-11-02 10:00:00", 74, 75, 1.0, 6, 2, 8),
    ("2025-12-01 00:00:00", 74, 75, 0.25, 0, 8, 8),
]


@pytest.fixture
def edge_trips(spark):
    return trips(spark, [dict(zip(_COLUMNS, row)) for row in _EDGE_CASE_ROWS])


@pytest.fixture
def edge_zones(spark):
    return zones(spark, (74, "A"), (75, "B"), (76, "B"), (77, None))


def test_period_is_half_open_and_distance_bound_inclusive(edge_trips):
    assert collect_rows(
        counts.short_trip_count(edge_trips, "20251101", "2025-12-01", 1.0)
    ) == [(3,)]
    assert collect_rows(
        counts.short_trip_count(edge_trips, "19990101", "19990102", 1.0)
    ) == [(0,)]


def test_top_days_sort_by_distance_descending_then_date(edge_trips):
    days = [
        (day.isoformat()[5:], miles)
        for day, miles in collect_rows(rankings.top_distance_days(edge_trips, 5))
    ]
    assert days == [
        ("11-18", 104.5),
        ("11-15", 1.01),
        ("11-01", 1.0),
        ("11-02", 1.0),
        ("10-31", 0.5),
    ]


def test_zone_revenue_sorts_nulls_first(edge_trips, edge_zones):
    report_df = revenue.zone_revenue(edge_trips, edge_zones, date(2025, 11, 18))
    assert collect_rows(report_df) == [
        (76, "B", None),
        (74, "A", 80.0),
        (75, "B", -4.0),
    ]


def test_tips_sort_descending_with_nulls_first(edge_trips, edge_zones, as_if_large):
    report_df = rankings.tips_from_zone(
        edge_trips, edge_zones, "2025-11-01", "2025-12-01", 74
    )
    assert collect_rows(report_df) == [
        (74, 77, None, None),
        (74, 75, "B", 2.0),
        (74, 75, "B", 1.0),
    ]


def test_parquet_filter_keeps_negative_zero_fares(spark, tmp_path):
    path = write_parquet(
        tmp_path / "trips.parquet",
        trip_table([{"fare_amount": -0.0}, {"fare_amount": 1e-300}] * 50),
    )
    assert collect_rows(counts.zero_fare_count(spark.read.parquet(path))) == [(50,)]


def test_rollup_returns_grand_total_for_empty_input(spark, edge_zones):
    assert collect_rows(revenue.borough_flow_rollup(trips(spark, []), edge_zones)) == [
        ("all", None, None, 0, None)
    ]


def test_poolable_pairs_are_counted_across_partition_boundaries(spark):
    offsets = [i * i % 7919 for i in range(400)]
    start = parse_timestamp("2024-03-05 23:00")
    records = [
        {PICKUP: start + timedelta(seconds=offset), "vendorid": vendor}
        for vendor, offset in enumerate(offsets)
    ]
    match_counts = [
        sum(abs(offset - other) <= 10 for other in offsets) - 1 for offset in offsets
    ]
    expected = (
        74,
        75,
        400,
        sum(count > 0 for count in match_counts),
        sum(match_counts) // 2,
    )
    assert collect_rows(
        routes.poolable_trips(trips(spark, records), timedelta(seconds=10))
    ) == [expected]


def test_empty_preview_preserves_columns(spark):
    preview_df = queries.head_rows(spark, sample_dir("sf0.001"), count=0)
    assert (
        preview_df.columns[:2] == ["source_file", "row_index"]
        and len(preview_df.columns) == 20
    )
    assert preview_df.isEmpty()


class TestEstimates:
    @pytest.fixture(params=["sample", "awkward"])
    def data_dir(self, request, awkward_dir):
        return sample_dir("sf0.1") if request.param == "sample" else awkward_dir

    def test_route_counts_are_within_two_percent(self, spark, data_dir):
        exact = connect(data_dir).sql("""
            SELECT grain, date_trunc(grain, tpep_pickup_datetime)::DATE, count(DISTINCT (pulocationid, dolocationid))
            FROM (SELECT unnest(['month', 'year']) AS grain, * FROM yellow_trips)
            WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            GROUP BY ALL""")
        estimated = {
            row[:2]: row[2]
            for row in collect_rows(queries.approx_distinct_routes(spark, data_dir))
        }
        assert estimated == pytest.approx(
            {row[:2]: row[2] for row in exact.fetchall()}, rel=0.02
        )

    def test_fare_quantiles_are_observed_values_within_rank_tolerance(
        self, spark, data_dir
    ):
        groups = connect(data_dir).sql("""
            SELECT service, date_trunc('month', pickup)::DATE, list(fare_amount ORDER BY fare_amount)
            FROM (SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, fare_amount FROM yellow_trips
                  UNION ALL SELECT 'green', lpep_pickup_datetime, fare_amount FROM green_trips)
            WHERE pickup IS NOT NULL AND NOT isnan(fare_amount)
            GROUP BY ALL""")
        fares = {row[:2]: row[2] for row in groups.fetchall()}
        rows = collect_rows(queries.approx_fare_quantiles(spark, data_dir))
        assert_same_rows(
            [row[:3] for row in rows],
            [(*group, percentile) for group in fares for percentile in (50, 90, 99)],
        )
        for service, month, percentile, size, fare in rows:
            sorted_fares = fares[service, month]
            tolerance = size / estimates.QUANTILE_ACCURACY + 1
            assert size == len(sorted_fares) and fare in sorted_fares
            assert (
                bisect_left(sorted_fares, fare) + 1 - tolerance
                <= size * percentile / 100
                <= bisect_right(sorted_fares, fare) + tolerance
            )

    def test_sample_covers_every_zone_proportionally(self, spark, data_dir):
        strata = connect(data_dir).sql(
            "SELECT pulocationid, (count(*) + 99) // 100, count(*)::DOUBLE FROM yellow_trips GROUP BY pulocationid"
        )
        sample_by_zone = queries.stratified_trip_sample(spark, data_dir).groupBy(
            "pulocationid"
        )
        assert_same_rows(
            collect_rows(
                sample_by_zone.agg(F.count_distinct("row_id"), F.sum("sample_weight"))
            ),
            strata.fetchall(),
        )


class TestPlans:
    @pytest.fixture
    def plan_of(self, spark, capsys):
        def explain(query):
            query(spark, sample_dir("sf0.01")).explain("formatted")
            return capsys.readouterr().out

        return explain

    def test_scan_uses_predicate_pushdown_and_column_pruning(self, plan_of):
        plan = plan_of(queries.short_trip_count)
        assert (
            "GreaterThanOrEqual(lpep_pickup_datetime" in plan
            and "LessThanOrEqual(trip_distance,1.0)" in plan
        )
        assert (
            "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>"
            in plan
        )

    def test_top_days_avoid_full_sort(self, plan_of):
        assert "TakeOrderedAndProject" in plan_of(queries.top_distance_days)

    def test_small_lookup_is_broadcast(self, plan_of):
        plan = plan_of(queries.tips_from_zone)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

    def test_lookup_above_size_threshold_is_not_broadcast(self, plan_of, as_if_large):
        assert "Broadcast" not in plan_of(queries.tips_from_zone)

    @pytest.mark.parametrize("query", [queries.head_rows, queries.longest_trip_per_day])
    def test_window_group_limit_is_applied_before_shuffle(self, plan_of, query):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))

    def test_count_by_periods_scans_each_service_once(self, plan_of):
        plan = plan_of(queries.count_by_periods)
        assert plan.count("ReadSchema") == 2 and "Join" not in plan
