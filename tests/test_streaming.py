"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and crashes."""

import os
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash
from tests.records import (
    CSV_HEADER,
    parse_timestamp,
    csv_line,
    trip_table,
    write_lines,
    write_parquet,
)
from tripmill import GREEN, YELLOW, streaming
from tripmill.functions.columns import replace_nan_with_null
from tripmill.operators.csv_columns import accepted_rows, parse_csv, rejected_lines
from tripmill.schema import PICKUP, with_common_names
from tripmill.scratch import materialize
from tripmill.sources.csv_text import CsvText
from tripmill.sources.tables import read_csv_tables, read_table
from tripmill.streaming import ingest, refunds
from tripmill.streaming.arrivals import run_available_now, read_parquet_stream
from tripmill.streaming.closing import DayFinalizer
from tripmill.streaming.published import ingest_new_files
from tripmill.streaming.refunds import link_refunds
from tripmill.streaming.spells import maintain_zone_sessions
from tripmill.streaming.totals import maintain_sliding_demand, maintain_zone_revenue

QUARTER_HOUR = timedelta(minutes=15)


class LandingZone:
    """An input directory and the checkpoint of the streaming job that reads it."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder / "inbox"
        self.checkpoint = str(folder / "checkpoint")
        self.folder.mkdir()

    def receive(self, table) -> str:
        return write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", table
        )

    def stream(self, schema=GREEN.record_schema):
        return read_parquet_stream(self.spark, str(self.folder), schema)

    def trips(self):
        return with_common_names(self.stream())

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after a write, so the batch is replayed."""
        commits_dir = Path(self.checkpoint, "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def feed(self, path, job):
        """Write a table as three input files, restart the job for each, and replay the middle batch."""
        table = pq.read_table(path)
        part_size = len(table) // 3 + 1
        for part in range(3):
            self.receive(table.slice(part * part_size, part_size))
            run_available_now(job())
            if part == 1:
                self.forget_last_commit()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def green_file(awkward_dir):
    return f"{awkward_dir}/green_trips.parquet"


def stored(catalog, table="result"):
    return catalog.read(table).drop("month_key", "day_key", "batch_id")


def read_sql_file(name):
    return (Path(streaming.__file__).parent / "sql" / f"{name}.sql").read_text()


def test_ingest_limits_batch_size_and_loads_exactly_once(catalog, inbox):
    def run():
        return ingest.ingest_record_files(
            catalog, str(inbox.folder), "result", inbox.checkpoint, GREEN, batch_files=2
        )

    for _ in range(3):
        inbox.receive(trip_table([{}, {"tip_amount": float("nan")}], GREEN))
    assert run() == {0: 4, 1: 2}
    assert run() == {}
    inbox.forget_last_commit()
    os.utime(inbox.receive(trip_table([{}], GREEN)), (86400, 86400))
    assert run()[2] == 1
    assert Counter(collect_rows(stored(catalog).select("tip_amount"))) == {
        (0.0,): 4,
        (None,): 3,
    }


def test_ingest_new_files_rejects_bad_input_and_recovers_from_crash(catalog, inbox):
    def make_source_table(overrides, **types):
        return trip_table(overrides, YELLOW, **types).drop(["row_id", "source_file"])

    def run(batch_files):
        ingest_new_files(
            catalog, str(inbox.folder), "result", inbox.checkpoint, YELLOW, batch_files
        )

    lines = [f"{csv_line(vendorid=vendor)},1.5,n{vendor}" for vendor in (1, "one", 3)]
    write_lines(
        inbox.folder / "a [1].csv.gz",
        f"{CSV_HEADER},Airport_Fee,note",
        lines[0],
        "",
        *lines[1:],
    )
    for part, passenger_counts in enumerate([[1.0, 1.5], [2.0]]):
        overrides = [
            {"passenger_count": count, "vendorid": 4 + part}
            for count in passenger_counts
        ]
        write_parquet(
            inbox.folder / "b%20.parquet" / f"part-{part}",
            make_source_table(overrides, passenger_count="double"),
        )
    with crash(catalog, "overwrite_partitions", on_call=2):
        run(batch_files=1)
    run(batch_files=1)

    # Simulate corrupt input: two files are missing a column and two are truncated.
    write_lines(
        inbox.folder / "c.csv.gz", CSV_HEADER.replace("extra", "other"), csv_line()
    )
    write_parquet(inbox.folder / "d.parquet", make_source_table([{}]).drop("extra"))
    write_lines(
        inbox.folder / "e.csv.gz",
        CSV_HEADER,
        *[csv_line(vendorid=vendor) for vendor in range(9000)],
    )
    write_parquet(inbox.folder / "f.parquet", make_source_table([{}]))
    for name in ("e.csv.gz", "f.parquet"):
        (inbox.folder / name).write_bytes((inbox.folder / name).read_bytes()[:-100])
    write_parquet(
        inbox.folder / "g.parquet",
        make_source_table([{"vendorid": 7, "Cab": 12}], Cab="bigint"),
    )
    run(batch_files=10)

    expected = [
        ("a [1].csv.gz", 0, 1, 1.5, '{"note":"n1"}'),
        ("a [1].csv.gz", 2, 3, 1.5, '{"note":"n3"}'),
    ]
    expected += [("b%20.parquet", 0, 4, None, None), ("b%20.parquet", 2, 5, None, None)]
    accepted_df = stored(catalog).select(
        "source_file", "row_index", "vendorid", "airport_fee", "other_columns"
    )
    assert_same_rows(
        collect_rows(accepted_df), [*expected, ("g.parquet", 0, 7, None, '{"cab":12}')]
    )
    rejected_rows = sorted(collect_rows(stored(catalog, "result_rejected")))
    assert [(row[0][0], row[1]) for row in rejected_rows] == [
        ("a", 1),
        ("b", 1),
        *[(name, None) for name in "cdef"],
    ]
    reasons = [
        "vendorid",
        "passenger_count",
        "extra",
        "extra",
        "unreadable",
        "unreadable",
    ]
    assert all(reason in row[2] for reason, row in zip(reasons, rejected_rows))
    assert (
        rejected_rows[0][3] == lines[1]
        and '"passenger_count":1.5' in rejected_rows[1][3]
    )


def corrupt_data_pages(files):
    """Corrupt Parquet data pages but leave the footers intact, so only reading row data fails."""
    for file in files:
        path = Path(urlparse(file).path)
        content = path.read_bytes()
        data_size = len(content) - 12 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(content[:4] + b"\xff" * data_size + content[4 + data_size :])
        path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    "memory", ["result", "result_shares", "result_changes", "result_payments"]
)
def test_batch_skips_unrelated_days_and_uses_no_state_store(catalog, inbox, memory):
    sink_args = catalog, "result", inbox.checkpoint
    job = {
        "result": lambda: ingest.append_distinct_trips(
            inbox.stream(), GREEN, *sink_args
        ),
        "result_shares": lambda: maintain_sliding_demand(
            inbox.trips(), 4 * QUARTER_HOUR, QUARTER_HOUR, *sink_args
        ),
        "result_changes": lambda: maintain_zone_sessions(
            inbox.trips(), QUARTER_HOUR, *sink_args
        ),
        "result_payments": lambda: link_refunds(inbox.trips(), *sink_args),
    }[memory]

    def ingest_days(*days):
        records = [
            {PICKUP: f"2024-03-{day} 08:00", "total_amount": amount}
            for day in days
            for amount in (5, -5)
        ]
        inbox.receive(trip_table(records, GREEN))
        return run_available_now(job())

    ingest_days(15)
    corrupt_data_pages(catalog.read(memory).inputFiles())
    assert ingest_days(10, 20) == {1: 4}
    assert not Path(inbox.checkpoint, "state").exists()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog.read(memory).collect()


def test_csv_lines_are_accepted_or_rejected_exactly_once(
    spark, catalog, inbox, awkward_dir
):
    csv_text = read_csv_tables(spark, awkward_dir, YELLOW)

    def job():
        csv_stream = CsvText(csv_text.headers, inbox.stream(csv_text.lines.schema))
        return ingest.append_csv_lines(
            csv_stream, YELLOW, catalog, "result", inbox.checkpoint
        )

    lines = csv_text.lines.toArrow()
    inbox.receive(lines.slice(0, 200))
    with crash(catalog, "overwrite_partitions", on_call=2):
        run_available_now(job())
    inbox.receive(lines.slice(200))
    run_available_now(job())

    parsed_df = materialize(parse_csv(csv_text, YELLOW.types))
    assert_same_rows(
        collect_rows(stored(catalog)), collect_rows(accepted_rows(parsed_df))
    )
    assert_same_rows(
        collect_rows(stored(catalog, "result_rejected")),
        collect_rows(rejected_lines(parsed_df)),
    )
    outcomes = {
        name[16:23]: metrics
        for name, *metrics in collect_rows(ingest.csv_outcomes(catalog, "result"))
    }
    assert (outcomes["2020-11"], outcomes["2021-03"]) == ([2, 0, 20.0], [0, 1, None])


def test_deduplicates_across_restarts(spark, catalog, inbox, green_file):
    def job():
        return ingest.append_distinct_trips(
            inbox.stream(), GREEN, catalog, "result", inbox.checkpoint
        )

    inbox.feed(green_file, job)
    expected = set(
        collect_rows(
            replace_nan_with_null(spark.read.parquet(green_file).select(*GREEN.types))
        )
    )
    assert Counter(collect_rows(stored(catalog))) == Counter(expected)


def test_zone_revenue_includes_late_trips(
    spark, catalog, inbox, awkward_dir, green_file
):
    zones_df = read_table(spark, awkward_dir, "zones")
    inbox.feed(
        green_file,
        lambda: maintain_zone_revenue(
            inbox.trips(), zones_df, catalog, "result", inbox.checkpoint
        ),
    )
    expected_sql = """
        SELECT lpep_pickup_datetime::DATE AS pickup_date, pulocationid, zone_name, count(*) AS trip_count,
               round(sum(total_amount) FILTER (NOT isnan(total_amount)), 2) AS revenue
        FROM green_trips JOIN zones ON locationid = pulocationid
        WHERE pickup_date IS NOT NULL
        GROUP BY ALL"""
    assert_matches_sql(stored(catalog), expected_sql, awkward_dir)


def test_sliding_demand_includes_late_trips(catalog, inbox, awkward_dir, green_file):
    def job():
        return maintain_sliding_demand(
            inbox.trips(),
            4 * QUARTER_HOUR,
            QUARTER_HOUR,
            catalog,
            "result",
            inbox.checkpoint,
        )

    inbox.feed(green_file, job)
    assert_matches_sql(
        stored(catalog), read_sql_file("stream_sliding_demand"), awkward_dir
    )


def test_refunds_match_charges_in_any_arrival_order(
    catalog, inbox, awkward_dir, green_file, monkeypatch
):
    monkeypatch.setattr(refunds, "CHARGES_PER_PART", 1)
    inbox.feed(
        green_file,
        lambda: link_refunds(inbox.trips(), catalog, "result", inbox.checkpoint),
    )
    assert_matches_sql(
        stored(catalog), read_sql_file("stream_refund_pairs"), awkward_dir
    )


def test_sessions_do_not_depend_on_batching(catalog, inbox, awkward_dir, green_file):
    inbox.feed(
        green_file,
        lambda: maintain_zone_sessions(
            inbox.trips(), QUARTER_HOUR, catalog, "result", inbox.checkpoint
        ),
    )
    assert_matches_sql(
        stored(catalog), read_sql_file("stream_zone_busy_spells"), awkward_dir
    )


def test_late_trip_merges_sessions_across_months_after_crash(catalog, inbox):
    def run():
        run_available_now(
            maintain_zone_sessions(
                inbox.trips(), QUARTER_HOUR, catalog, "result", inbox.checkpoint
            )
        )

    inbox.receive(
        trip_table([{PICKUP: "2024-01-31 23:45"}, {PICKUP: "2024-02-01 00:15"}], GREEN)
    )
    run()
    assert stored(catalog).count() == 2
    inbox.receive(trip_table([{PICKUP: "2024-02-01 00:00"}], GREEN))
    with crash(catalog, "refresh"):
        run()
    run()
    assert collect_rows(stored(catalog)) == [
        (
            74,
            parse_timestamp("2024-01-31 23:45"),
            parse_timestamp("2024-02-01 00:15"),
            3,
        )
    ]


def test_late_trip_merges_into_multi_day_session(catalog, inbox):
    for pickups in (
        [parse_timestamp("2024-02-27") + step * QUARTER_HOUR for step in range(900)],
        [parse_timestamp("2024-03-02 12:01")],
    ):
        inbox.receive(trip_table([{PICKUP: pickup} for pickup in pickups], GREEN))
        run_available_now(
            maintain_zone_sessions(
                inbox.trips(), QUARTER_HOUR, catalog, "result", inbox.checkpoint
            )
        )
    assert collect_rows(stored(catalog)) == [
        (74, parse_timestamp("2024-02-27"), parse_timestamp("2024-03-07 08:45"), 901)
    ]


def test_days_are_finalized_only_after_multi_batch_delivery_completes(
    spark, catalog, inbox
):
    finalizer = DayFinalizer(catalog, "closed")

    def ingest_days(source_file, *days):
        for day in days:
            path = inbox.receive(
                trip_table(
                    [{"source_file": source_file, PICKUP: f"2024-03-0{day} 10:00"}],
                    GREEN,
                )
            )
            os.utime(path, (86400, 86400 + int(Path(path).stem)))
        stream_df = read_parquet_stream(
            spark, str(inbox.folder), GREEN.record_schema, batch_files=1
        )
        assert len(
            run_available_now(
                finalizer.job(with_common_names(stream_df), inbox.checkpoint)
            )
        ) == len(days)

    ingest_days("a", 1, 9, 1, 2)
    assert collect_rows(catalog.read("closed")) == []
    finalizer.finish_delivery()
    finalized_rows = [(date(2024, 3, 1), 2), (date(2024, 3, 2), 1)]
    assert_same_rows(collect_rows(catalog.read("closed")), finalized_rows)
    ingest_days("a", 2)
    assert_same_rows(collect_rows(catalog.read("closed")), finalized_rows)
    expected = [
        (date(2024, 3, 1), 2, 0, True),
        (date(2024, 3, 2), 1, 1, True),
        (date(2024, 3, 9), 1, 0, False),
    ]
    assert_same_rows(collect_rows(finalizer.status()), expected)


@pytest.mark.parametrize("restart_after", ["abcd", "bd", "d"])
def test_day_finalization_does_not_depend_on_batching(catalog, inbox, restart_after):
    pickups_by_file = {
        "a": ["2024-03-01 10:00", "2024-03-03 23:59:59.999999"],
        "b": [None],
        "c": [
            "2024-03-01 11:00",
            "2024-03-02 09:00",
            "2024-03-04 00:00",
            "2024-02-01 00:00",
        ],
        "d": ["2024-03-02 10:00", "2024-03-03 00:00"],
    }
    finalizer = DayFinalizer(catalog, "closed")
    for source_file, pickups in pickups_by_file.items():
        inbox.receive(
            trip_table(
                [{"source_file": source_file, PICKUP: pickup} for pickup in pickups],
                GREEN,
            )
        )
        if source_file in restart_after:
            run_available_now(finalizer.job(inbox.trips(), inbox.checkpoint))
            inbox.forget_last_commit()

    expected = [
        (date(2024, 2, 1), 0, 1, True),
        (date(2024, 3, 1), 1, 1, True),
        (date(2024, 3, 2), 1, 1, True),
        (date(2024, 3, 3), 2, 0, False),
        (date(2024, 3, 4), 1, 0, False),
    ]
    assert_same_rows(collect_rows(finalizer.status()), expected)
    assert_same_rows(
        collect_rows(catalog.read("closed")),
        [(date(2024, 3, 1), 1), (date(2024, 3, 2), 1)],
    )
