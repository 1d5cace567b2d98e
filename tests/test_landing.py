"""Tests for landing source files: reruns, schema drift, and missing or failed months."""

import json

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.records import trip_table, write_parquet
from tripmill import YELLOW, Month
from tripmill.plans import landing
from tripmill.plans.landing import (
    LandingPolicy,
    LandingResult,
    land_folder,
    land_months,
    read_landed,
)


@pytest.fixture
def delivery(tmp_path):
    """Return a helper that builds the path of a month's source file."""
    return lambda month: tmp_path / "source" / YELLOW.file_name(Month(2024, month))


@pytest.fixture
def deliver(delivery):
    def write_source_file(month, overrides, **type_overrides):
        write_parquet(
            delivery(month),
            trip_table(overrides, YELLOW, **type_overrides).drop("source_file"),
        )

    return write_source_file


@pytest.fixture
def land(spark, tmp_path):
    def run_landing(*months):
        source = str(tmp_path / "source")
        destination = str(tmp_path / "landed")
        return land_months(
            spark,
            source,
            destination,
            2024,
            months,
            policy=LandingPolicy(pause_seconds=0),
        )

    return run_landing


@pytest.fixture
def landed(spark, tmp_path):
    return lambda *columns: collect_rows(
        read_landed(spark, str(tmp_path / "landed")).select(*columns)
    )


def test_rerun_overwrites_only_requested_months(deliver, land, landed):
    deliver(1, [{"vendorid": 1}])
    deliver(2, [{"vendorid": 2}] * 2)
    results = land(1, 2, 3)
    assert [(result.status, result.landed_rows) for result in results.values()] == [
        ("landed", 1),
        ("landed", 2),
        ("missing", 0),
    ]
    deliver(1, [{"vendorid": 8}])
    deliver(2, [{"vendorid": 9}])
    land(2)
    assert_same_rows(
        landed("source_month", "vendorid"), [("2024-01", 1), ("2024-02", 9)]
    )


def test_type_drift_and_new_columns_merge_into_one_schema(
    spark, tmp_path, deliver, land, landed
):
    deliver(1, [{}])
    drifted_rows = [
        {"passenger_count": 2.0, "airport_fee": 1, "note": "x"},
        {"passenger_count": 2.5},
    ]
    deliver(
        2, drifted_rows, passenger_count="double", airport_fee="bigint", note="string"
    )
    assert land(1, 2)["2024-02"] == LandingResult(
        "landed", landed_rows=1, rejected_rows=1, attempts=1
    )

    assert_same_rows(
        landed("passenger_count", "airport_fee", "note"),
        [(1, None, None), (2, 1.0, "x")],
    )
    (rejected_row,) = spark.read.parquet(str(tmp_path / "landed_rejected")).collect()
    assert (
        rejected_row.source_month,
        json.loads(rejected_row.record)["passenger_count"],
    ) == ("2024-02", 2.5)


def test_redelivery_with_no_valid_rows_still_overwrites_partition(
    deliver, land, landed
):
    deliver(1, [{}])
    land(1)
    deliver(1, [{"ratecodeid": 0.5}], ratecodeid="double")
    land(1)
    assert landed("vendorid") == []


def test_empty_file_is_reported_missing_and_preserves_partition(deliver, land, landed):
    deliver(1, [{"vendorid": 7}])
    land(1)
    deliver(1, [])
    assert land(1) == {"2024-01": LandingResult("missing", attempts=1)}
    assert landed("vendorid") == [(7,)]


def test_corrupt_file_fails_after_three_attempts_and_preserves_partition(
    delivery, deliver, land, landed
):
    deliver(1, [{"vendorid": 1}])
    land(1)
    delivery(1).write_text("made-up damage: this is no Parquet file")
    deliver(2, [{"vendorid": 2}])
    results = land(1, 2)
    assert (results["2024-01"].status, results["2024-01"].attempts) == ("failed", 3)
    assert_same_rows(
        landed("source_month", "vendorid"), [("2024-01", 1), ("2024-02", 2)]
    )


def test_retry_succeeds_after_transient_failure(delivery, deliver, land, monkeypatch):
    deliver(1, [{}])
    delivery(1).write_text("made-up damage: an upload that is still under way")
    monkeypatch.setattr(landing, "sleep", lambda seconds: deliver(1, [{}]))
    assert land(1) == {"2024-01": LandingResult("landed", landed_rows=1, attempts=2)}


def test_missing_column_fails_without_retry(delivery, land):
    write_parquet(delivery(1), trip_table([{}], YELLOW).drop("extra"))
    (result,) = land(1).values()
    assert (result.status, result.attempts) == ("failed", 1) and "extra" in result.error


def test_file_name_with_special_characters_is_valid_partition_value(
    spark, tmp_path, landed
):
    write_parquet(
        tmp_path / "source" / "it's 100%=all.parquet", trip_table([{}], YELLOW)
    )
    (result,) = land_folder(
        spark, str(tmp_path / "source"), str(tmp_path / "landed")
    ).values()
    assert result.status == "landed" and landed("source_file") == [
        ("it's 100%=all.parquet",)
    ]
