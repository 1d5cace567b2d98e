"""Boundary tests for audits and reports, with hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.records import parse_timestamp, trips
from tripmill import YELLOW, Month
from tripmill.quality import amounts, deliveries
from tripmill.quality.drift import file_drift
from tripmill.reports.fleet import peak_concurrent_trips
from tripmill.reports.revenue import daily_trend
from tripmill.reports.routes import heavy_routes
from tripmill.schema import DROPOFF, PICKUP
from tripmill.sources.literals import create_literal_df


def make_green_trips(spark, overrides):
    return trips(spark, overrides).withColumn("service", F.lit("green"))


def test_refunds_match_equal_charges_one_to_one_in_order(spark):
    trips_df = trips(
        spark,
        [
            {"total_amount": amount, "vendorid": None}
            for amount in (-10, 10, -10, 10, -10, -4, 0)
        ],
    )
    expected = [(1, 2, -10.0), (3, 4, -10.0), (5, None, -10.0), (6, None, -4.0)]
    assert_same_rows(collect_rows(amounts.match_refunds(trips_df)), expected)


def test_peak_concurrency_uses_half_open_intervals(spark):
    intervals = [
        ("04 23:00", "05 09:00"),
        ("05 08:00", "05 08:10"),
        ("05 08:10", "05 08:20"),
        ("05 08:15", "05 08:15"),
    ]
    trips_df = trips(
        spark,
        [
            {PICKUP: f"2024-03-{start}", DROPOFF: f"2024-03-{end}"}
            for start, end in intervals
        ],
    )
    expected = [
        (date(2024, 3, 4), 1, parse_timestamp("2024-03-04 23:00")),
        (date(2024, 3, 5), 2, parse_timestamp("2024-03-05 08:00")),
    ]
    assert_same_rows(collect_rows(peak_concurrent_trips(trips_df)), expected)


def test_redelivery_diff_counts_duplicates_and_compares_by_value(spark):
    old_df = trips(
        spark, [{}, {}, {}, {"passenger_count": None}, {"source_file": "only old"}]
    )
    overrides = [{}, {}, {"passenger_count": 1.5}, {"source_file": "only new"}]
    new_df = trips(spark, overrides, passenger_count="double")
    assert collect_rows(deliveries.redelivery_diff(old_df, new_df)) == [
        ("file", date(2024, 3, 5), 2, 2, 1)
    ]


def test_verify_landing_reports_each_status(spark):
    months = Month(2024, 1).through(Month(2024, 4))

    def make_row_counts(*counts):
        rows = [
            (YELLOW.file_name(month), count)
            for month, count in zip(months, counts)
            if count
        ]
        return create_literal_df(spark, rows, "source_file string, row_count bigint")

    report_df = deliveries.verify_landing(
        make_row_counts(5, 5, 5, 0), make_row_counts(5, 6, 0, 2), YELLOW, months
    )
    expected = [
        ("2024-01", 5, 5, "ok"),
        ("2024-02", 5, 6, "mismatch"),
        ("2024-03", 5, 0, "not_landed"),
    ]
    assert_same_rows(collect_rows(report_df), [*expected, ("2024-04", 0, 2, "missing")])


def test_daily_trend_includes_empty_days_in_seven_day_rolling_window(spark):
    trips_df = make_green_trips(
        spark,
        [{PICKUP: f"2024-{day} 12:00"} for day in ("02-29", "03-01", "03-01", "03-08")],
    )
    trend_df = (
        daily_trend(trips_df, "2024-03-01", "2024-03-08")
        .filter("service = 'green'")
        .orderBy("pickup_date")
    )
    means, totals = zip(*collect_rows(trend_df.select("week_mean", "revenue_to_date")))
    assert means == pytest.approx(
        [2 / days for days in range(1, 8)] + [1 / 7]
    ) and totals == (*[20.0] * 7, 30.0)


def test_fare_outliers_exclude_boundary_values_and_low_volume_routes(spark):
    fares = [6.99, 7.0, 10, 10, 10, 11, 11, 11, 14.0, 14.01]
    overrides = [{"fare_amount": fare} for fare in fares]
    overrides += [{"fare_amount": fare, "dolocationid": 1} for fare in [*[5] * 8, 900]]
    outliers_df = amounts.route_fare_outliers(
        trips(spark, overrides), min_trips=10, spreads=3
    )
    assert_same_rows(
        collect_rows(outliers_df),
        [(1, 74, 75, 6.99, 10.0, 11.0), (10, 74, 75, 14.01, 10.0, 11.0)],
    )


def test_late_arrival_hour_and_day_thresholds_are_exclusive(spark):
    times = [
        "05 12:00",
        "05 12:00",
        "05 11:00",
        "05 10:59:59.999999",
        "04 12:00",
        "04 11:59:59.5",
    ]
    trips_df = trips(
        spark, [{PICKUP: f"2024-03-{time}"} for time in times] + [{PICKUP: None}]
    )
    assert collect_rows(deliveries.late_arrival_profile(trips_df)) == [
        ("file", 6, 4, 3, 1, 86400.5)
    ]


def test_feed_gap_threshold_is_exclusive(spark):
    trips_df = trips(
        spark,
        [
            {DROPOFF: f"2024-03-{time}"}
            for time in ("03 18:36", "01 18:00", "02 18:00", "02 18:00")
        ],
    )
    gaps_df = deliveries.vendor_feed_gaps(trips_df, timedelta(hours=24))
    assert collect_rows(gaps_df) == [
        (
            1,
            parse_timestamp("2024-03-02 18:00"),
            parse_timestamp("2024-03-03 18:36"),
            24.6,
        )
    ]


def test_heavy_route_threshold_is_inclusive(spark):
    trips_df = trips(
        spark, [{"dolocationid": zone} for zone in [1] * 5 + [2] * 2 + [3] + [None] * 4]
    )
    assert_same_rows(
        collect_rows(heavy_routes(trips_df, 0.25)), [(74, 1, 5), (74, 2, 2)]
    )


def test_revenue_bridge_deduplicates_before_splitting_charges_and_refunds(spark):
    trips_df = make_green_trips(
        spark,
        [{"total_amount": amount} for amount in (10.1, 10.1, 10.1, -4, -4, 7, None)],
    )
    assert collect_rows(amounts.revenue_bridge(trips_df)) == [
        ("green", date(2024, 3, 1), 7, 3, 29.3, 16.2, 13.1, 17.1, -4.0)
    ]


def test_file_drift_flags_only_the_unit_change(spark):
    miles = [0.5 + step / 20 for step in range(100)]
    scale_by_file = {"1 miles": 1, "2 miles": 1, "3 kilometres": 1.609}
    overrides = [
        {"source_file": name, "trip_distance": distance * scale}
        for name, scale in scale_by_file.items()
        for distance in miles
    ]
    drifted_df = file_drift(trips(spark, overrides)).filter("shifted_share > 0")
    ((file, column, share),) = collect_rows(
        drifted_df.select("source_file", "column_name", "shifted_share")
    )
    assert (file, column) == ("3 kilometres", "trip_distance") and share > 0.3
