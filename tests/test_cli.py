"""Tests that each CLI command dispatches to its job and reports success or failure through its exit code."""

import pytest

from tests.comparison import sample_dir
from tests.records import trip_table, write_lines, write_parquet
from tripmill import YELLOW
from tripmill.cli import main


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    write_parquet(
        source_dir / "yellow_tripdata_2024-03.parquet", trip_table([{}] * 3, YELLOW)
    )
    return str(source_dir)


@pytest.fixture
def run(catalog):
    return lambda *args: main([*map(str, args), "--database", catalog.database])


def test_table_jobs(catalog, run, source, tmp_path):
    assert run("backfill", "yellow", source, "2024-01", "2024-03") == 0
    assert run("compact", "yellow_trips", "--file-rows", 2) == 0
    assert run("build-warehouse", "yellow", source, 2024) == 0
    assert (
        run(
            "ingest",
            "yellow",
            source,
            "--table",
            "arrived",
            "--checkpoint",
            tmp_path / "progress",
        )
        == 0
    )
    tables = ["yellow_trips", "yellow_trips_2024_partitioned", "arrived"]
    assert [catalog.read(table).count() for table in tables] == [3, 3, 3]


def test_failed_landings_and_checks_exit_with_code_one(run, source, tmp_path):
    write_parquet(
        tmp_path / "source" / "yellow_tripdata_2024-04.parquet", trip_table([{}])
    )
    land_args = ["land", "yellow", source, str(tmp_path / "landed"), "2024", "--months"]
    assert main([*land_args, "2", "3"]) == 0
    assert main([*land_args, "4"]) == 1
    assert run("build-models", sample_dir("sf0.001")) == 1


def test_report_prints_to_stdout_or_writes_parquet(spark, tmp_path, capsys):
    report_args = ["report", sample_dir("sf0.001"), "annual_trip_count"]
    assert main(report_args) == 0 and "yellow" in capsys.readouterr().out
    assert main([*report_args, "--output", str(tmp_path / "counts")]) == 0
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_report_reads_loaded_tables_and_validates_arguments(
    spark, run, source, tmp_path, capsys
):
    zones_path = write_lines(
        tmp_path / "zones.csv",
        "LocationID,Borough,Zone,service_zone",
        "74,a,Quay,c",
        "75,a,Mill,c",
    )
    assert (
        run(
            "load-month",
            "yellow",
            source,
            "2024-03",
            "--format",
            "parquet",
            "--zones",
            zones_path,
        )
        == 0
    )
    assert (
        run("report", "zone_revenue", "--table", "yellow_trips", "--day", "2024-03-05")
        == 0
    )
    assert "|30.0" in capsys.readouterr().out
    assert (
        run(
            "report",
            "tips_from_zone",
            "--table",
            "yellow_trips",
            "--month",
            "2024-03",
            "--zone",
            74,
        )
        == 0
    )
    assert capsys.readouterr().out.count("Mill") == 3
    for invalid_args in (
        ["zone_revenue"],
        ["top_distance_days", "--zone", 1],
        ["daily_trend"],
    ):
        with pytest.raises(SystemExit):
            run("report", *invalid_args)
