"""Entry points that run the standard data quality checks and audits on the tables in a data directory."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.columns import replace_nan_with_null
from tripmill.functions.times import DAY
from tripmill.operators.combine import labelled_union
from tripmill.operators.csv_inference import profile_fields
from tripmill.operators.dedupe import keep_first
from tripmill.operators.zones import parse_zones
from tripmill.periods import Month
from tripmill.quality import amounts, checks, deliveries, drift, lookup
from tripmill.schema import GREEN, ROUTE, YELLOW
from tripmill.sources.csv_text import split_off_header
from tripmill.sources.tables import (
    read_all_trips,
    read_csv_tables,
    read_table,
    read_trips,
)

# Required green trip columns. Records missing any of them drop out of the reports.
REPORTED_COLUMNS = (GREEN.pickup, "trip_distance", *ROUTE, "tip_amount", "total_amount")

# Columns whose types in the raw green files are looser than in the declared schema.
AUDITED_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "payment_type",
    GREEN.pickup,
    GREEN.dropoff,
)


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("yellow_trips", "green_trips"),
) -> DataFrame:
    """Return the data type and non-null count of every column in the given tables."""
    profiles = {
        table: checks.profile_columns(read_table(spark, data_dir, table))
        for table in tables
    }
    return labelled_union("table_name", profiles)


def check_unique(
    spark: SparkSession, data_dir: str, key: Sequence[str] = tuple(YELLOW.trip_key)
) -> DataFrame:
    """Return duplicate values of a candidate key in the yellow trips."""
    return checks.find_duplicate_keys(read_table(spark, data_dir, "yellow_trips"), key)


def check_not_null(
    spark: SparkSession, data_dir: str, tested: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Return green records that are missing a required value, with the name of the column."""
    failures = checks.find_missing_values(
        read_table(spark, data_dir, "green_trips"), tested
    )
    return failures.select("row_id", "column_name", "source_file")


def drop_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate yellow records, keeping the first of each with its occurrence count in ``copies``."""
    trips = read_table(spark, data_dir, "yellow_trips").select(
        "row_id", "source_file", *YELLOW.types
    )
    return keep_first(replace_nan_with_null(trips), list(YELLOW.types), "row_id")


def check_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs from both services that don't match exactly one zone."""
    return lookup.find_broken_zone_references(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new zone lookup file against the current table and count the affected yellow trips."""
    new_zones = parse_zones(
        split_off_header(read_table(spark, data_dir, "zone_csv_lines"), "zone lookup")
    )
    old_zones = read_table(spark, data_dir, "zones")
    return lookup.zone_lookup_changes(
        old_zones, new_zones, read_trips(spark, data_dir, YELLOW)
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow records whose total doesn't equal the sum of their charges."""
    return amounts.find_unreconciled_totals(read_trips(spark, data_dir, YELLOW))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each yellow refund to the charge it reverses, if any."""
    return amounts.match_refunds(read_trips(spark, data_dir, YELLOW))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each service's monthly revenue before and after deduplication."""
    return amounts.revenue_bridge(read_all_trips(spark, data_dir))


def route_fare_outliers(
    spark: SparkSession, data_dir: str, min_trips: int = 10, spreads: float = 3.0
) -> DataFrame:
    """Return yellow fares that are outliers for their route."""
    return amounts.route_fare_outliers(
        read_trips(spark, data_dir, YELLOW), min_trips, spreads
    )


def verify_landing(
    spark: SparkSession,
    data_dir: str,
    first: Month = Month(2024, 1),
    last: Month = Month(2024, 6),
) -> DataFrame:
    """Reconcile monthly row counts of landed yellow trips against the source, including redeliveries."""
    landed_counts = deliveries.count_rows_per_file(
        read_table(spark, data_dir, "yellow_trips")
    )
    redelivered_counts = deliveries.count_rows_per_file(
        read_table(spark, data_dir, "yellow_redelivery")
    )
    source_counts = deliveries.select_latest_file_versions(
        landed_counts, redelivered_counts
    )
    return deliveries.verify_landing(
        source_counts, landed_counts, YELLOW, first.through(last)
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redelivered yellow files against their original versions, by pickup date."""
    redelivery = read_trips(spark, data_dir, YELLOW, "redelivery")
    return deliveries.redelivery_diff(read_trips(spark, data_dir, YELLOW), redelivery)


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between consecutive yellow files."""
    return drift.file_drift(read_trips(spark, data_dir, YELLOW))


def conversion_audit(
    spark: SparkSession, data_dir: str, audited: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Count the values in the raw green files that would pass or fail type conversion."""
    raw_records = read_table(spark, data_dir, "green_raw")
    return deliveries.conversion_audit(
        raw_records, {name: GREEN.types[name] for name in audited}
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each yellow CSV file."""
    return profile_fields(read_csv_tables(spark, data_dir, YELLOW))


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each yellow file that fall outside the file's month."""
    return deliveries.out_of_month_trips(read_trips(spark, data_dir, YELLOW), YELLOW)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving records in each yellow file and measure their lag."""
    return deliveries.late_arrival_profile(read_trips(spark, data_dir, YELLOW))


def vendor_feed_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = DAY
) -> DataFrame:
    """Return gaps in each yellow vendor's feed that exceed ``longer_than``."""
    return deliveries.vendor_feed_gaps(read_trips(spark, data_dir, YELLOW), longer_than)
