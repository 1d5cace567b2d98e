"""Helpers for building synthetic trip records, DataFrames and files."""

import gzip
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.schema import DROPOFF, PICKUP, TRIP_TYPES, YELLOW, Service

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

ZONE_TYPES = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

DEFAULT_TRIP = {
    "vendorid": 1,
    PICKUP: "2024-03-05 08:00:00",
    DROPOFF: "2024-03-05 08:10:00",
    "passenger_count": 1,
    "trip_distance": 2.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 74,
    "dolocationid": 75,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 10.0,
    "congestion_surcharge": 0.0,
}

CSV_HEADER = ",".join(YELLOW.types)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO string into a wall-clock datetime."""
    return datetime.fromisoformat(text)


def arrow_table(rows: list[dict], column_types: dict[str, str]) -> pa.Table:
    """Build a typed Arrow table from rows. Missing values become null, and timestamps may be ISO strings."""

    def get_value(row: dict, name: str) -> object:
        value = row.get(name)
        return (
            parse_timestamp(value)
            if column_types[name] == "timestamp_ntz" and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array([get_value(row, name) for row in rows], ARROW_TYPES[dtype])
            for name, dtype in column_types.items()
        }
    )


def trip_table(
    overrides: list[dict], service: Service | None = None, **type_overrides: str
) -> pa.Table:
    """Build one row per override of ``DEFAULT_TRIP``, using the service's column names or else the common ones."""
    rows = [
        {"row_id": row_id, "source_file": "file", **DEFAULT_TRIP, **override}
        for row_id, override in enumerate(overrides, 1)
    ]
    table = arrow_table(
        rows,
        {"row_id": "bigint", "source_file": "string", **TRIP_TYPES, **type_overrides},
    )
    return (
        table.rename_columns([service.column(name) for name in table.column_names])
        if service
        else table
    )


def trips(
    spark: SparkSession,
    overrides: list[dict],
    service: Service | None = None,
    **type_overrides: str,
) -> DataFrame:
    """Return the result of ``trip_table`` as a DataFrame."""
    table = trip_table(overrides, service, **type_overrides)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def zones(
    spark: SparkSession, *id_name_pairs: tuple[int | None, str | None]
) -> DataFrame:
    """Build a zone lookup DataFrame from (id, zone name) pairs."""
    rows = [
        {"locationid": zone_id, "zone_name": name} for zone_id, name in id_name_pairs
    ]
    return spark.createDataFrame(arrow_table(rows, ZONE_TYPES))


def write_parquet(path: Path, table: pa.Table) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def csv_line(**overrides: object) -> str:
    """Format ``DEFAULT_TRIP`` with the given overrides as a CSV line matching ``CSV_HEADER``."""
    return ",".join(map(str, {**DEFAULT_TRIP, **overrides}.values()))


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, compressed if its name ends in ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)
