"""Write jobs that take their input from the tables in a data folder. Each reads back its output and returns it.

Tables are written to ``catalog``, or to a temporary database if none is given.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.combine import labelled_union
from tripmill.periods import Day, Month
from tripmill.plans import export, merging, models, screening, summary
from tripmill.plans.warehouse import PARTITIONED, PLAIN, Warehouse
from tripmill.quality.deliveries import count_total_and_distinct_rows
from tripmill.schema import GREEN, ROUTE, YELLOW, with_common_names
from tripmill.scratch import scratch_path
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.monthly import drop_date_keys
from tripmill.sinks.store import DEFAULT_CHUNK_SIZE
from tripmill.sources.tables import (
    source_year_filter,
    read_all_trips,
    read_csv_tables,
    read_table,
    read_trips,
    table_path,
)


def export_month_parquet(
    spark: SparkSession,
    data_dir: str,
    month: Month = Month(2025, 11),
    output_folder: str | None = None,
) -> DataFrame:
    """Export the green trips picked up in a month as Parquet, to a temporary folder by default."""
    trips = read_table(spark, data_dir, "green_trips").select("row_id", *GREEN.types)
    path = export.export_month(
        trips, GREEN, month, output_folder or scratch_path(spark, "export")
    )
    return spark.read.parquet(path)


def build_and_check_models(
    spark: SparkSession,
    data_dir: str,
    vendor_id: int = 1,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Build the table of all trips and a single-vendor view of it, then validate the ID column of both."""
    catalog = catalog or Catalog.temporary(spark)
    model_definitions = models.trip_models(read_all_trips(spark, data_dir), vendor_id)
    models.build_models(catalog, model_definitions)
    return models.check_models(catalog, model_definitions).select(
        "model", "check_name", "failures", "passed"
    )


def build_declared_models(
    spark: SparkSession,
    data_dir: str,
    model_definitions: Sequence[models.Model] = models.ZONE_MODELS,
    source_tables: Sequence[str] = ("yellow_trips", "green_trips", "zones"),
    catalog: Catalog | None = None,
) -> DataFrame:
    """Register the sources as external tables, build the given models on them, and run their checks."""
    catalog = catalog or Catalog.temporary(spark)
    for table in source_tables:
        catalog.create_external(table, table_path(data_dir, table))
    models.build_models(catalog, model_definitions)
    return models.check_models(catalog, model_definitions)


def quarantine_invalid_trips(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Split green trips into clean and quarantine tables and return each record's verdict and destination."""
    catalog = catalog or Catalog.temporary(spark)
    trips = read_table(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "zones")
    screening.validate_and_store_trips(
        catalog, trips, zones, GREEN, "green_clean", "green_quarantine"
    )
    clean_df = catalog.read("green_clean").withColumn("verdict", F.lit("ok"))
    combined_df = labelled_union(
        "destination",
        {"clean": clean_df, "quarantine": catalog.read("green_quarantine")},
    )
    return combined_df.select("row_id", "verdict", "destination")


def location_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ROUTE,
    year: int = 2024,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Load a year of yellow trip files into an unpartitioned table and read only the given columns."""
    warehouse = Warehouse(catalog or Catalog.temporary(spark), YELLOW, year)
    warehouse.store_plain(
        read_table(spark, data_dir, "yellow_trips").filter(
            source_year_filter(YELLOW, year)
        )
    )
    return warehouse.read(PLAIN, columns)


def vendors_in_range(
    spark: SparkSession,
    data_dir: str,
    start_date: Day = date(2024, 3, 1),
    end_date: Day = date(2024, 3, 15),
    year: int = 2024,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Build a year's unpartitioned and partitioned yellow tables and query both for vendors active in a date range."""
    return _build_plain_and_partitioned_tables(
        spark, data_dir, year, catalog
    ).active_vendors([PARTITIONED, PLAIN], start_date, end_date)


def layout_scan_costs(
    spark: SparkSession,
    data_dir: str,
    start_date: Day = date(2024, 3, 1),
    end_date: Day = date(2024, 3, 15),
    year: int = 2024,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Build a year's unpartitioned and partitioned yellow tables and return scan cost bounds for a date range."""
    return _build_plain_and_partitioned_tables(
        spark, data_dir, year, catalog
    ).scan_costs([PARTITIONED, PLAIN], start_date, end_date)


def _build_plain_and_partitioned_tables(
    spark: SparkSession, data_dir: str, year: int, catalog: Catalog | None
) -> Warehouse:
    warehouse = Warehouse(catalog or Catalog.temporary(spark), YELLOW, year)
    trips = read_table(spark, data_dir, "yellow_trips").filter(
        source_year_filter(YELLOW, year)
    )
    warehouse.store_plain(trips)
    warehouse.store_partitioned(trips)
    return warehouse


def merge_new_trips(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Create the yellow trip history table, then insert the new trips from the redelivery."""
    catalog = catalog or Catalog.temporary(spark)
    table = "yellow_history"
    merging.create_history(
        catalog, table, read_table(spark, data_dir, "yellow_trips"), YELLOW
    )
    merging.merge_new_trips(
        catalog, table, read_table(spark, data_dir, "yellow_redelivery"), YELLOW
    )
    return catalog.read(table).select(
        "origin", "row_id", *merging.get_trip_key_columns(YELLOW), "total_amount"
    )


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Create a deduplicated yellow trip table, then upsert the redelivery's corrections and new trips."""
    catalog = catalog or Catalog.temporary(spark)
    table = "yellow_current"
    merging.create_current(
        catalog, table, read_table(spark, data_dir, "yellow_trips"), YELLOW
    )
    merging.upsert_corrections(
        catalog, table, read_table(spark, data_dir, "yellow_redelivery"), YELLOW
    )
    return catalog.read(table).select(
        *merging.get_trip_key_columns(YELLOW), *merging.CORRECTED_AMOUNTS, "outcome"
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Build the yellow trip summary by day and zone, then refresh it with the redelivery."""
    catalog = catalog or Catalog.temporary(spark)
    table = "yellow_daily_summary"
    trips = read_trips(spark, data_dir, YELLOW)
    summary.build_daily_summary(catalog, table, trips)
    summary.refresh_daily_summary(
        catalog, table, trips, read_trips(spark, data_dir, YELLOW, "redelivery")
    )
    return drop_date_keys(catalog.read(table))
