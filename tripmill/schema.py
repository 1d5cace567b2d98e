"""Trip record schema and definitions of the yellow and green taxi services."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.periods import Month

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"

# Required trip file columns, in their usual order. Each service prefixes the two timestamp columns.
TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# The amounts that add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Metadata columns added during ingestion.
RESERVED_NAMES = ("source_file", "row_index", "line_id", "line_text", "reject_reason")

ROUTE = ("pulocationid", "dolocationid")

# Records have no primary key. This natural key identifies a trip and is shared by its duplicates and refunds.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)

# Codes of payment_type and ratecodeid.
CARD_PAYMENT = 1
CASH_PAYMENT = 2
METERED_RATE = 1

# Distances of this many miles or more are treated as meter errors.
IMPLAUSIBLE_MILES = 100.0


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_columns(
    source: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing (case-insensitive)."""
    present_lower = {name.lower() for name in present}
    missing = [name for name in required if name.lower() not in present_lower]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the declared columns: {', '.join(missing)}"
        )


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


@dataclass(frozen=True)
class Service:
    """A taxi service's file naming convention, timestamp column prefix and optional numeric columns."""

    name: str
    time_prefix: str
    optional_numbers: tuple[str, ...] = ()

    @staticmethod
    def named(name: str) -> "Service":
        """Look up a service by name."""
        for service in SERVICES:
            if service.name == name:
                return service
        raise ValueError(f"there is no service named {name!r}")

    def column(self, common_name: str) -> str:
        """Return the service-specific name of a trip column."""
        return (
            f"{self.time_prefix}_{common_name}"
            if common_name in (PICKUP, DROPOFF)
            else common_name
        )

    @property
    def pickup(self) -> str:
        """The name of the pick-up timestamp column."""
        return self.column(PICKUP)

    @property
    def dropoff(self) -> str:
        """The name of the drop-off timestamp column."""
        return self.column(DROPOFF)

    @property
    def trip_key(self) -> list[str]:
        """``TRIP_KEY`` with service-specific column names."""
        return [self.column(name) for name in TRIP_KEY]

    @property
    def types(self) -> dict[str, str]:
        """``TRIP_TYPES`` with service-specific column names."""
        return {self.column(name): dtype for name, dtype in TRIP_TYPES.items()}

    @property
    def optional_types(self) -> dict[str, str]:
        """The optional columns and their types."""
        return dict.fromkeys(self.optional_numbers, "double")

    @property
    def known_types(self) -> dict[str, str]:
        """All required and optional columns and their types."""
        return self.types | self.optional_types

    @property
    def record_schema(self) -> str:
        """The DDL schema of a source record: ``row_id`` (delivery order), ``source_file`` and the trip columns."""
        return to_ddl_schema(
            {"row_id": "bigint", "source_file": "string", **self.types}
        )

    def file_name(self, month: Month, extension: str = "parquet") -> str:
        """Return the name of the published file for the given month."""
        return f"{self.name}_tripdata_{month}.{extension}"

    def year_pattern(self, year: int) -> str:
        """Return a glob that matches the given year's Parquet files."""
        return f"{self.name}_tripdata_{year:04d}-*.parquet"


YELLOW = Service("yellow", "tpep", ("airport_fee",))
GREEN = Service("green", "lpep", ("ehail_fee", "trip_type"))
SERVICES = (YELLOW, GREEN)


def with_common_names(trips: DataFrame) -> DataFrame:
    """Strip the service prefix from the timestamp columns so that reports work with any service."""
    renames = {
        service.column(name): name for service in SERVICES for name in (PICKUP, DROPOFF)
    }
    return trips.withColumnsRenamed(renames)
