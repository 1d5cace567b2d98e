"""Test loading real files into the catalog and a database. The malformed lines are synthetic test data."""

import math
import sys
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.records import (
    parse_timestamp,
    trip_table,
    trips,
    write_lines,
    write_parquet,
    zones,
)
from tripmill import GREEN, YELLOW, Month
from tripmill.filesystem import exists
from tripmill.operators import csv_columns
from tripmill.schema import PICKUP
from tripmill.sources.csv_files import MalformedLineError, read_csv, read_csv_text
from tripmill.sources.csv_text import read_csv_lines
from tripmill.sources.text_files import read_text_directory

ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'


@pytest.fixture
def zone_file(tmp_path):
    return write_lines(tmp_path / "zones.csv", ZONE_HEADER, "74,North,Quay,Core")


def csv_path(directory: Path, month: int) -> Path:
    return directory / YELLOW.file_name(Month(2021, month), "csv.gz")


def test_csv_parsing_matches_with_and_without_line_patterns(
    spark, tmp_path, monkeypatch
):
    dates = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    times = [
        "24:00:00",
        "23:60:00",
        "23:59:60",
        "00:00:00.",
        "00:00:00.000001",
        "00:00:00.0000001",
    ]
    fields = [
        "",
        "-",
        ".",
        "-.5",
        "5.",
        "-0",
        "007",
        "1.0",
        "1.00",
        "1.5",
        "9" * 18,
        "9" * 19,
        "9" * 400,
        "NA",
        "NAB",
    ]
    fields += [f"{date} 00:00:00" for date in dates] + [
        f"2024-01-01 {time}" for time in times
    ]
    lines = [
        ",".join(variant if index == target_index else "" for index in range(5))
        for field in fields
        for variant in (field, f'"{field}"', f'"{field}')
        for target_index in range(5)
    ]
    text = read_csv_text(
        spark, [write_lines(tmp_path / "fields.csv", "a,b,c,d,other", *lines)]
    )
    types = {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "string"}
    rows_with_patterns = collect_rows(csv_columns.parse_csv(text, types))
    monkeypatch.setattr(csv_columns, "_line_patterns", lambda headers, types: {})
    assert_same_rows(
        rows_with_patterns, collect_rows(csv_columns.parse_csv(text, types))
    )


def test_lines_are_numbered_across_part_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {number}" for number in range(600)]
    write_lines(tmp_path / "big.csv" / "part-0.txt")
    write_lines(tmp_path / "big.csv" / "part-1.txt", "header", *lines[:400], "")
    write_lines(tmp_path / "big.csv" / "part-2.txt.gz", *lines[400:])
    numbered_df = read_csv_lines(spark, [str(tmp_path / "big.csv")]).select(
        "line_id", "line_text"
    )
    assert_same_rows(collect_rows(numbered_df), enumerate(lines))


def test_read_csv_infers_undeclared_types_and_raises_on_malformed_lines(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "any.csv",
        "Id,Size,Seen,Nothing",
        "1,2,2024-01-01 00:00:00,",
        "2,.5,NA,NULL",
    )
    expected_types = {
        "id": "bigint",
        "size": "double",
        "seen": "string",
        "nothing": "string",
    }
    assert (
        dict(read_csv(spark, [path]).drop("source_file", "line_id").dtypes)
        == expected_types
    )
    typed_df = read_csv(spark, [path], {"seen": "timestamp_ntz"}).select("id", "seen")
    assert_same_rows(
        collect_rows(typed_df), [(1, parse_timestamp("2024-01-01")), (2, None)]
    )
    with pytest.raises(MalformedLineError, match="any.csv, line 1: bad value in size"):
        read_csv(spark, [path], {"size": "bigint"})


@pytest.fixture
def loose_folder(tmp_path):
    overrides = [
        {},
        {"passenger_count": 1.5},
        {PICKUP: "junk", "passenger_count": math.nan},
        {},
    ]
    table = trip_table(
        overrides, GREEN, passenger_count="double", pickup_datetime="string"
    )
    write_parquet(
        tmp_path / GREEN.file_name(Month(2024, 3)),
        table.rename_columns({"vendorid": "VendorID"}),
    )
    return str(tmp_path)


def test_chunk_size_limits_parquet_row_group_size(catalog):
    catalog.replace(
        "numbers", catalog.spark.range(1000, numPartitions=1), chunk_size=300
    )
    (file,) = catalog.read("numbers").inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    assert [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ] == [300, 300, 300, 100]


def test_read_text_directory_preserves_file_names_and_contents(spark, tmp_path):
    contents = {
        "a b+c%20.txt": "one\r\ntwo\n",
        "b.txt": "﻿é " * 50_000,
        "skip me.txt": "x",
    }
    contents = {"_notes 1.txt": "y", ".profile.gz": "z", "_a=b": "c"} | contents
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    files_df = read_text_directory(spark, str(tmp_path), skip_name="skip me.txt")
    assert_same_rows(collect_rows(files_df), list(contents.items())[:-1])
