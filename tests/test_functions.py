"""Tests for column expressions, using plain Python as the reference where possible."""

import csv
import io
import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.records import parse_timestamp
from tripmill.functions import conversion, money, times
from tripmill.functions.columns import log_scale, replace_nan_with_null
from tripmill.functions.csv_fields import field_value, split_fields
from tripmill.periods import Month, as_date
from tripmill.sources.literals import create_literal_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values of one type."""

    def apply_to_values(function, values, dtype="string"):
        df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
        return [
            result for (result,) in collect_rows(df.select(function(F.col("value"))))
        ]

    return apply_to_values


def test_text_to_integer_is_exact_or_null(apply):
    mantissas = [
        "0",
        "7",
        "15",
        "1.5",
        "1.50",
        ".5",
        "7.",
        "-7.000",
        "+0.95",
        "1." + "0" * 40 + "1",
    ]
    mantissas += [
        str(2**53 + 1),
        f"{2**63 - 1}.0",
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "7",
    ]
    texts = [
        mantissa + exponent
        for mantissa in mantissas
        for exponent in ("", "e0", "e1", "E-1", "e+18", "e-40")
    ]

    def parse_exact_integer(text):
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    assert apply(conversion.text_to_integer, texts) == [
        parse_exact_integer(text) for text in texts
    ]


def test_text_to_integer_handles_extreme_exponents_without_expansion(apply):
    assert apply(
        conversion.text_to_integer, ["1e999999999", "1e-999999999", "0e999999999"]
    ) == [None, None, 0]


@pytest.mark.parametrize(
    "function", [conversion.text_to_integer, conversion.text_to_double]
)
def test_numeric_parsing_accepts_only_decimal_notation(apply, function):
    invalid = [
        "",
        " ",
        "1d",
        "1f",
        "0x10",
        "Infinity",
        "nan",
        "1e",
        "1 2",
        "1,0",
        "\t1",
        "1\n",
        "１",
        "1e999",
    ]
    assert apply(function, [" 12 ", *invalid]) == [12] + [None] * len(invalid)


def test_text_to_time_accepts_only_complete_valid_timestamps(apply):
    valid = [
        "2024-02-29 23:59:59",
        " 2024-03-10 02:30:00.000001 ",
        "0001-01-01 00:00:00.5",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "junk",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-1-01 00:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = [parse_timestamp(text.strip()) for text in valid] + [None] * len(invalid)
    assert apply(conversion.text_to_time, valid + invalid) == expected


def test_double_converts_to_bigint_only_if_integral_and_in_range(apply):
    values = [3.0, -0.0, -(2.0**63), 2.0**63, 1.5, math.inf, math.nan, None]
    converted = apply(
        lambda value: conversion.convert(value, "double", "bigint"), values, "double"
    )
    assert converted == [3, 0, -(2**63), None, None, None, None, None]


@pytest.mark.parametrize(
    "time", ["2024-03-10 02:30:00", "2024-07-01 12:00:00.000001", "2024-11-03 06:30:00"]
)
def test_timestamp_converts_to_timestamp_ntz_in_utc(spark, time):
    converted = conversion.convert(
        F.expr(f"TIMESTAMP '{time}Z'"), "timestamp", "timestamp_ntz"
    )
    assert collect_rows(spark.range(1).select(converted)) == [(parse_timestamp(time),)]


def test_split_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['"' * 20_000, "x" * 20_000])
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
    assert apply(split_fields, buffer.getvalue().splitlines()) == rows


def test_split_fields_returns_null_for_malformed_quotes(apply):
    assert apply(split_fields, ['a,"b', 'a,b"c', '"a"b,c', '"a""']) == [None] * 4


def test_null_markers_require_exact_match(apply):
    assert apply(field_value, ["", "NA", "N/A", "NULL", "NaN", "na", " NA"]) == [
        None
    ] * 5 + ["na", " NA"]


def test_replace_nan_with_null_handles_dotted_column_names(spark):
    df = create_literal_df(
        spark,
        [(math.nan, math.inf, "NaN", 1)],
        "`a.b` double, c float, d string, e bigint",
    )
    assert collect_rows(replace_nan_with_null(df)) == [(None, math.inf, "NaN", 1)]
    assert replace_nan_with_null(df).dtypes == df.dtypes


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e13, *[0.07] * 1000, -1e13], 70.0),
        ([0.004] * 5, 0.02),
        ([1.0, math.nan, None], 1.0),
        ([math.nan, None], None),
        ([1.0, math.inf], math.inf),
    ],
)
def test_sums_are_exact_to_the_cent(apply, amounts, total):
    assert apply(money.sum_amounts, amounts, "double") == [total]


def test_log_scale_is_finite_for_every_finite_number(apply):
    scaled = apply(
        log_scale, [0.0, 2.0, -1e18, 1e300, math.inf, math.nan, None], "double"
    )
    assert scaled == pytest.approx(
        [*map(math.asinh, (0, 2, -1e18, 1e150)), None, None, None]
    )


def test_half_cents_round_away_from_zero(apply):
    assert apply(
        money.nearest_cent, [0.125, -0.125, 0.124, 1.1, 99999.99], "double"
    ) == [13, -13, 12, 110, 9999999]


def test_durations_ignore_daylight_saving(spark):
    pairs = [
        ("2024-03-10 01:30", "2024-03-10 03:30:00.000001"),
        ("2024-11-03 00:30", "2024-11-03 02:30"),
    ]
    df = create_literal_df(
        spark,
        [(parse_timestamp(a), parse_timestamp(b)) for a, b in pairs],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert collect_rows(df.select(times.micros_between("a", "b"))) == [
        (7_200_000_001,),
        (7_200_000_000,),
    ]


def test_month_handles_year_boundary_and_rejects_invalid_input():
    assert list(map(str, Month.parse("2020-11").through(Month(2021, 1)))) == [
        "2020-11",
        "2020-12",
        "2021-01",
    ]
    assert (Month(2020, 12).start, Month(2020, 12).end) == (
        date(2020, 12, 1),
        date(2021, 1, 1),
    )
    with pytest.raises(ValueError, match="between 1 and 12"):
        Month(2020, 13)
    with pytest.raises(ValueError, match="before the first"):
        Month(2020, 2).through(Month(2020, 1))


def test_as_date_accepts_compact_and_dashed_formats():
    assert as_date("20251118") == as_date("2025-11-18") == date(2025, 11, 18)
    with pytest.raises(ValueError, match="expected a date"):
        as_date("18.11.2025")
