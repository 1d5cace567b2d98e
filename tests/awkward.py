"""Generate an edge-case dataset. All values, including the corrupted text, are synthetic test data."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.records import (
    CSV_HEADER,
    ZONE_TYPES,
    arrow_table,
    parse_timestamp,
    csv_line,
    trip_table,
    write_parquet,
)
from tripmill.schema import DROPOFF, GREEN, PICKUP, TRIP_TYPES, YELLOW, Service

# Reporting period boundaries, and hours skipped or repeated by daylight-saving transitions.
_BASE_TIMESTAMPS = [
    "1969-12-31 23:50:00",
    "2020-01-01 00:00:00",
    "2020-03-08 02:30:00",
    "2021-01-01 00:00:00",
    "2024-03-01 00:00:00",
    "2024-03-10 01:55:00",
    "2024-03-16 00:00:00",
    "2024-05-01 00:00:00",
    "2025-11-01 00:00:00",
    "2025-11-02 01:50:00",
    "2025-11-18 00:00:00",
    "2025-12-01 00:00:00",
]
_OFFSET_SECONDS = [
    -1e-6,
    0,
    0,
    1e-6,
    0.5,
    60,
    300,
    300.000001,
    900,
    900.000001,
    3600,
    86400,
    86400.000001,
    172800,
]
_MONTHS = [
    "2020-01",
    "2020-12",
    "2024-01",
    "2024-03",
    "2024-03",
    "2024-13",
    "2025-10",
    "2025-11",
    "2025-11",
]
_ZONE_IDS = [None, -1, 1, 2, 3, 74, 74, 74, 74, 75, 75, 2**53 + 1]
_AMOUNTS = [
    None,
    math.nan,
    -10.0,
    -0.01,
    -0.0,
    0.0,
    1e-9,
    0.1,
    0.2,
    10.0,
    10.0,
    10.0,
    10.0,
    10.3,
    99999.99,
]
_DIRTY_INTEGERS = [None, math.nan, math.inf, 1.5, 2.0**63, -(2.0**63), *[1.0] * 12]
_DIRTY_TIMESTAMPS = [
    None,
    "",
    "  ",
    "junk",
    "2025-02-30 00:00:00",
    "2025-11-18 24:00:00",
    "2025-11-18",
    "2025-11-18T08:00:00",
    "2025-11-18 08:00:00.1234567",
    " 2025-11-18 23:59:59.999999 ",
    *["2025-11-18 08:00:00"] * 5,
]
_CSV_FIELDS = [
    *[
        "",
        "NA",
        '"N/A"',
        "NULL",
        "NaN",
        "nan",
        " NA",
        " ",
        '""',
        '"7"',
        '"a ""b"", c"',
        '"open',
        'in"side',
    ],
    *[
        "+7",
        " 7 ",
        "7.0",
        "7.5",
        ".70",
        "7.",
        "1e3",
        "1d",
        "$7",
        "9007199254740993",
        "99999999999999999999",
    ],
    *["2021-01-01 00:00:00.5", "2021-02-29 00:00:00", "2021-01-01 0:00:00", "1,2"],
]


def _random_trip(rng: random.Random, service: Service) -> dict:
    pickup = parse_timestamp(rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )
    dropoff = pickup + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    file_name = f"{service.name}_tripdata_{rng.choice(_MONTHS)}.parquet"
    return {
        **{
            column: rng.choice(_AMOUNTS)
            for column, dtype in TRIP_TYPES.items()
            if dtype == "double"
        },
        "source_file": rng.choice(
            [file_name] * 20
            + [f"{service.name.upper()}_tripdata_2024-01.parquet", "a b+c%.bak"]
        ),
        "vendorid": rng.choice([None, 1, 1, 2]),
        PICKUP: rng.choice([pickup] * 9 + [None]),
        DROPOFF: rng.choice([dropoff] * 9 + [None]),
        "passenger_count": rng.choice([None, 0, 1]),
        "trip_distance": rng.choice(
            [None, math.nan, -1.0, 0.0, 1.0, 1.01, 99.99, 100.0]
        ),
        "store_and_fwd_flag": rng.choice([None, "", "N", "n", "N ", "Ｎ", "N" * 700]),
        "pulocationid": rng.choice(_ZONE_IDS),
        "dolocationid": rng.choice(_ZONE_IDS),
        "payment_type": rng.choice([None, 1, 1, 2, 3]),
    }


def _trips(rng: random.Random, service: Service) -> list[dict]:
    """Generate trips with duplicates and refunds, skewed so that one trip accounts for a third of the rows."""
    trips = [_random_trip(rng, service) for _ in range(300)]
    refunds = [{**trip, "total_amount": -10.0} for trip in rng.choices(trips, k=60)]
    skewed_rows = [{"source_file": f"{service.name}_tripdata_2024-03.parquet"}] * 190
    rows = (
        trips
        + refunds
        + rng.choices(trips, k=40)
        + skewed_rows
        + [{**skewed_rows[0], "total_amount": -10.0}] * 10
    )
    rng.shuffle(rows)
    return _assign_ids(rng, rows, "row_id")


def _assign_ids(rng: random.Random, rows: list[dict], id_column: str) -> list[dict]:
    ids = rng.sample(range(-(2**40), 2**60), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def _random_csv_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def file_name(month: str) -> str:
        return f"yellow_tripdata_{month}.csv.gz"

    def make_dirty_line() -> str:
        return csv_line(**{rng.choice(list(TRIP_TYPES)): rng.choice(_CSV_FIELDS)})

    headers = {
        "2020-11": CSV_HEADER,
        "2020-12": CSV_HEADER.replace("extra", "other"),
        "2021-01": CSV_HEADER.upper().replace("EXTRA", '"EXTRA"'),
        "2021-02": f"note,Airport_Fee,{CSV_HEADER}",
        "2021-05": CSV_HEADER,
    }
    texts = {
        "2020-11": [csv_line(), "", csv_line()],
        "2020-12": [make_dirty_line() for _ in range(20)],
        "2021-01": [make_dirty_line() for _ in range(500)]
        + ["", " ", headers["2021-01"], csv_line()[:40]],
        "2021-02": [f"x,{field},{csv_line()}" for field in _CSV_FIELDS],
        "2021-03": [csv_line()],
    }
    line_rows = [
        {"source_file": file_name(month), "line_text": text}
        for month in texts
        for text in texts[month]
    ]
    header_rows = [
        {"source_file": file_name(month), "header_line": header}
        for month, header in headers.items()
    ]
    return header_rows, _assign_ids(rng, line_rows, "line_id")


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all edge-case tables to ``data_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    yellow = _trips(rng, YELLOW)
    green = _trips(rng, GREEN)
    redelivered_trips = [
        trip
        for trip in yellow
        if "2024-03" in trip["source_file"] and rng.random() < 0.8
    ]
    new_trips = [
        {**_random_trip(rng, YELLOW), "source_file": "yellow_tripdata_2024-06.parquet"}
        for _ in range(30)
    ]
    redelivery = [
        trip
        | rng.choice(
            [{}, {"passenger_count": rng.choice(_DIRTY_INTEGERS)}, {"tip_amount": None}]
        )
        for trip in redelivered_trips + new_trips
    ]
    widened_types = {"passenger_count": "double", "ratecodeid": "double"}
    raw_types = {
        **widened_types,
        "payment_type": "double",
        PICKUP: "string",
        DROPOFF: "string",
    }
    dirty_values = {
        name: _DIRTY_TIMESTAMPS if dtype == "string" else _DIRTY_INTEGERS
        for name, dtype in raw_types.items()
    }
    raw_trips = [
        trip | {name: rng.choice(values) for name, values in dirty_values.items()}
        for trip in green
    ]
    zones = [
        (None, "A", "x", "s"),
        (1, None, None, None),
        (2, "A", "x", "s"),
        (2, "A", "x", "s"),
    ]
    zones += [(74, "A", "x", "s"), (74, "B", "y ", "s"), (75, "B", "x", "s")]
    zone_lines = [
        '"LocationID",borough,"ZONE",service_zone',
        "1,NA,,N/A",
        '2.0,A,"x",s',
        "x,A,x,s",
        "3,A,x",
    ]
    zone_lines += ["74,A,x,s", '74,B,"y, ""z""",s', '3,A,"open,s', "-1,É, x,s", ""]
    headers, lines = _random_csv_tables(rng)

    line_types = {"line_id": "bigint", "source_file": "string", "line_text": "string"}
    tables = {
        "yellow_trips": trip_table(yellow, YELLOW),
        "yellow_redelivery": trip_table(
            _assign_ids(rng, redelivery, "row_id"),
            YELLOW,
            **widened_types,
            airport_fee="double",
        ),
        "green_trips": trip_table(green, GREEN),
        "green_raw": trip_table(raw_trips, GREEN, **raw_types, **GREEN.optional_types),
        "zones": arrow_table(
            [dict(zip(ZONE_TYPES, zone)) for zone in zones], ZONE_TYPES
        ),
        "csv_headers": arrow_table(
            headers, {"source_file": "string", "header_line": "string"}
        ),
        "yellow_csv_lines": arrow_table(lines, line_types),
        "zone_csv_lines": arrow_table(
            [
                {"line_id": 3 * i - 5, "line_text": text}
                for i, text in reversed(list(enumerate(zone_lines)))
            ],
            line_types,
        ).drop("source_file"),
    }
    for name, table in tables.items():
        write_parquet(data_dir / f"{name}.parquet", table)
    return str(data_dir)
