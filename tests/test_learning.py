"""Test models against exact solutions, synthetic data with known patterns and holdout baselines."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.comparison import connect, collect_rows, sample_dir
from tests.records import parse_timestamp, trips
from tripmill import YELLOW
from tripmill.learning import anomalies, queries
from tripmill.learning.additive import AdditiveModel
from tripmill.learning.demand import forecast_zone_demand
from tripmill.learning.prediction import predict_durations, predict_tipping
from tripmill.learning.profiles import cluster_zone_profiles
from tripmill.learning.tariff import fit_tariffs
from tripmill.schema import DROPOFF, PICKUP
from tripmill.sources.tables import read_trips

START = parse_timestamp("2024-03-05 08:00")


def make_trip(miles, minutes, fare):
    dropoff = START + timedelta(minutes=minutes)
    return {
        "trip_distance": miles,
        DROPOFF: dropoff,
        "fare_amount": fare,
        "total_amount": fare,
    }


def query_sample_data(sql):
    return connect(sample_dir("sf0.01")).sql(sql).fetchall()


@pytest.fixture
def yellow(spark):
    return read_trips(spark, sample_dir("sf0.01"), YELLOW)


def modify_holdout_trips(df, **overrides):
    """Override columns with the given SQL expressions for trips in the holdout period."""
    is_holdout = F.to_date(PICKUP) >= F.lit(queries.CUTOFF)
    return df.withColumns(
        {
            name: F.when(is_holdout, F.expr(expr)).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )


class TestTariff:
    def fit(self, spark, records):
        return collect_rows(
            fit_tariffs(trips(spark, records).withColumn("service", F.lit("green")))
        )

    def test_matches_least_squares(self, spark):
        rng = random.Random(1)
        features = np.array(
            [(1, rng.uniform(0.1, 20), rng.randint(1, 180)) for _ in range(60)]
        )
        fares = features @ [3, 2.5, 0.4] + [rng.gauss(0, 1) for _ in features]
        invalid = [
            make_trip(math.nan, 5, 9),
            make_trip(1, 5, math.inf),
            make_trip(50, 5, 9),
            make_trip(1, 181, 9),
            {"ratecodeid": None},
        ]
        valid = [
            make_trip(miles, minutes, fare)
            for (_, miles, minutes), fare in zip(features, fares)
        ]
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(features, fares)
        (row,) = self.fit(spark, valid + invalid)
        assert row[1:] == pytest.approx(
            (2024, 60, *coefficients, math.sqrt(residual_sum_squares / 60))
        )

    @pytest.mark.parametrize(
        "miles", [lambda minutes: 0.1, lambda minutes: 0.3 * minutes + 0.1]
    )
    def test_returns_nulls_when_distance_is_constant_or_collinear(self, spark, miles):
        records = [
            make_trip(miles(minutes), minutes, minutes) for minutes in range(1, 41)
        ]
        assert self.fit(spark, records) == [("green", 2024, 40, None, None, None, None)]


def test_duration_model_beats_linear_baseline_without_target_leakage(yellow):
    ((holdout_count, baseline_mae),) = query_sample_data("""
        WITH usable AS (
          SELECT trip_distance AS miles, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS duration,
                 tpep_pickup_datetime < '2024-05-01' AS is_past
          FROM yellow_trips WHERE miles > 0 AND miles < 100 AND duration BETWEEN 1 AND 180)
        SELECT count(*), avg(abs(duration - (SELECT regr_intercept(duration, miles) FROM usable WHERE is_past)
                                 - miles * (SELECT regr_slope(duration, miles) FROM usable WHERE is_past)))
        FROM usable WHERE NOT is_past""")
    rows = collect_rows(predict_durations(yellow, queries.CUTOFF))
    assert len(rows) == holdout_count
    assert (
        np.mean([abs(actual - predicted) for _, actual, predicted in rows])
        < 0.6 * baseline_mae
    )

    masked_df = modify_holdout_trips(
        yellow, dropoff_datetime="pickup_datetime + INTERVAL 7 MINUTES", fare_amount="1"
    )
    masked_predictions = {
        row_id: predicted
        for row_id, _, predicted in collect_rows(
            predict_durations(masked_df, queries.CUTOFF)
        )
    }
    assert [masked_predictions[row[0]] for row in rows] == pytest.approx(
        [row[2] for row in rows]
    )


def test_tipping_model_beats_base_rate_without_target_leakage(yellow):
    ((base_rate,),) = query_sample_data(
        """
        SELECT avg((tip_amount > 0)::INTEGER) FROM yellow_trips
        WHERE payment_type = 1 AND NOT isnan(tip_amount) AND tpep_pickup_datetime < '2024-05-01'"""
    )
    _, tipped, probabilities = map(
        np.array, zip(*sorted(collect_rows(predict_tipping(yellow, queries.CUTOFF))))
    )

    def log_loss(probability):
        return -np.mean(np.log(np.where(tipped, probability, 1 - probability)))

    assert log_loss(probabilities) < 0.85 * log_loss(base_rate)
    masked_df = modify_holdout_trips(
        yellow, tip_amount="tip_amount * 0", total_amount="1"
    )
    assert [
        row[2]
        for row in sorted(collect_rows(predict_tipping(masked_df, queries.CUTOFF)))
    ] == pytest.approx(probabilities)


@pytest.mark.parametrize("past", [[], [{}], [{"tip_amount": 1}] * 3])
def test_predictions_stay_in_range_with_minimal_training_data(spark, past):
    holdout = {
        PICKUP: "2024-06-01 08:00",
        DROPOFF: "2024-06-01 08:30",
        "pulocationid": None,
        "dolocationid": 2**62,
    }
    df = trips(
        spark, [*past, holdout, holdout | {"trip_distance": math.nan, "vendorid": None}]
    )
    assert [
        1 <= row[2] <= 180
        for row in collect_rows(predict_durations(df, queries.CUTOFF))
    ] == [True]
    assert [
        0 < row[2] < 1 for row in collect_rows(predict_tipping(df, queries.CUTOFF))
    ] == [True, True]


def test_forecast_beats_seasonal_naive_baseline(yellow):
    daily = query_sample_data(
        "SELECT pulocationid, tpep_pickup_datetime::DATE, count(*) FROM yellow_trips GROUP BY ALL"
    )
    counts = {
        (zone, day): count
        for zone, day, count in daily
        if zone is not None and day is not None
    }
    rows = collect_rows(forecast_zone_demand(yellow, queries.CUTOFF, 14))
    assert len(rows) == 14 * len({zone for zone, day in counts if day < queries.CUTOFF})
    assert all(actual == counts.get((zone, day), 0) for zone, day, actual, _ in rows)

    def predict_baseline(zone, day):
        return counts.get(
            (zone, queries.CUTOFF + timedelta((day - queries.CUTOFF).days % 7 - 7)), 0
        )

    error = math.hypot(*[actual - forecast for _, _, actual, forecast in rows])
    assert error < 0.8 * math.hypot(
        *[actual - predict_baseline(zone, day) for zone, day, actual, _ in rows]
    )


def test_forecast_handles_multi_year_gap_and_ignores_holdout_data(spark):
    history = [
        {PICKUP: parse_timestamp("2001-01-01") + timedelta(day)}
        for day in range(28)
        for _ in range(5)
    ]
    holdout = [{PICKUP: "2024-05-01 08:00"}] * 50
    rows = collect_rows(
        forecast_zone_demand(trips(spark, history + holdout), queries.CUTOFF, 7)
    )
    assert [forecast for *_, forecast in rows] == pytest.approx([5] * 7)


def test_each_zone_is_assigned_to_nearest_centroid(spark):
    rows = sorted(
        collect_rows(queries.cluster_zone_profiles(spark, sample_dir("sf0.01")))
    )
    zone_hours = query_sample_data("""
        SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM yellow_trips
        WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 24 ORDER BY ALL""")
    assert [row[:2] for row in rows] == [
        (zone, len(hours)) for zone, hours in zone_hours
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zone_hours]
    )
    zones, _, clusters, distances = map(np.array, zip(*rows))
    assert len(set(clusters)) == 4
    for cluster in set(clusters):
        is_member = clusters == cluster
        centroid_distances = np.linalg.norm(
            profiles - profiles[is_member].mean(axis=0), axis=1
        )
        assert zones[is_member].min() == cluster
        assert centroid_distances[is_member] == pytest.approx(
            distances[is_member]
        ) and all(centroid_distances >= distances - 1e-9)


def test_each_distinct_profile_forms_a_cluster_when_fewer_than_k(spark):
    records = [{"pulocationid": 1}] * 2 + [{"pulocationid": 2}] * 3
    records += [{"pulocationid": 3, PICKUP: "2024-03-05 23:00"}] * 2
    clusters_df = cluster_zone_profiles(
        trips(spark, [*records, {"pulocationid": 4}]), clusters=4, min_trips=2
    )
    assert sorted(collect_rows(clusters_df)) == [
        (1, 2, 1, 0.0),
        (2, 3, 1, 0.0),
        (3, 2, 3, 0.0),
    ]


def test_k_means_warns_when_not_converged(spark, caplog):
    records = [
        {"pulocationid": zone, PICKUP: f"2024-03-05 {hour:02}:00"}
        for zone in range(9)
        for hour in range(zone)
    ]
    cluster_zone_profiles(
        trips(spark, records), clusters=2, min_trips=1, max_iterations=1
    )
    assert "had not settled after 1 iterations" in caplog.text


@pytest.mark.parametrize(("max_iterations", "warns"), [(1, True), (100, False)])
def test_additive_model_warns_only_when_not_converged(
    spark, caplog, max_iterations, warns
):
    train_df = spark.range(12).selectExpr(
        "id % 3 AS zone", "id % 4 AS hour", "pow(id, 2) AS label", "id + 1 AS trips"
    )
    AdditiveModel.fit(
        train_df,
        ["zone", "hour"],
        LinearRegression,
        penalty_trips=1,
        max_iterations=max_iterations,
    )
    assert ("had not settled" in caplog.text) == warns


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(5)

    def make_normal_trip(destination, miles):
        miles *= rng.uniform(0.9, 1.1)
        return make_trip(miles, 4 * miles * rng.uniform(0.8, 1.2), 3 + 3 * miles) | {
            "dolocationid": destination
        }

    outliers = {
        "distance": make_normal_trip(1, 15),
        "duration": make_normal_trip(1, 2) | {DROPOFF: START - timedelta(minutes=5)},
        "fare": make_normal_trip(1, 2) | {"fare_amount": 48, "total_amount": 48},
        "tip": make_trip(2, 8, 9)
        | {"dolocationid": 1, "tip_amount": 500, "total_amount": 509},
        "total": make_normal_trip(2, 15) | {"total_amount": 900},
    }
    incomplete_trip = dict.fromkeys(
        [PICKUP, "fare_amount", "tip_amount", "total_amount"]
    ) | {"trip_distance": math.nan}
    normal_trips = [make_normal_trip(*route) for route in [(1, 2), (2, 15)] * 200]
    df = trips(spark, [*outliers.values(), incomplete_trip, *normal_trips])
    scores = sorted(anomalies.score_trips(df, anomalies.fit_baselines(df)).collect())

    assert len(scores) == df.count()
    assert [(row.row_id, row.main_aspect) for row in scores if row.is_anomaly] == list(
        enumerate(outliers, 1)
    )
    assert (scores[5].anomaly_score, scores[5].main_aspect) == (0.0, None)
