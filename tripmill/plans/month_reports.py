"""Standard monthly reports: load a month once, then query the stored tables as often as needed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.combine import labelled_union
from tripmill.periods import Day, Month
from tripmill.plans.loading import ZONE_TABLE, load_parquet_month
from tripmill.reports import counts, rankings, revenue
from tripmill.schema import ROUTE, with_common_names
from tripmill.sinks.store import TableStore


@dataclass(frozen=True)
class StoredReports:
    """Monthly reports over the trip and zone tables written to a catalog or database by any load job."""

    store: TableStore
    table: str = "green_trips"

    def short_trip_count(self, month: Month, max_miles: float = 1.0) -> DataFrame:
        """Count a month's short trips, using ``max_miles`` as the distance threshold."""
        return counts.short_trip_count(self._trips(), month.start, month.end, max_miles)

    def top_distance_days(self, num_days: int = 5) -> DataFrame:
        """Return the pickup dates with the highest total distance, in descending order."""
        return rankings.top_distance_days(self._trips(), num_days)

    def zone_revenue(self, day: Day) -> DataFrame:
        """Return one day's revenue per pickup zone, in descending order with nulls first."""
        return revenue.zone_revenue(self._trips(), self.store.read(ZONE_TABLE), day)

    def tips_from_zone(self, month: Month, zone_id: int) -> DataFrame:
        """Return a month's trips from one zone with their destinations, ordered by tip descending, nulls first."""
        return rankings.tips_from_zone(
            self._trips(), self.store.read(ZONE_TABLE), month.start, month.end, zone_id
        )

    def all_reports(self, month: Month, day: Day, zone_id: int) -> DataFrame:
        """Union all four reports. ``value`` holds each report's metric, and columns a report lacks are null."""
        reports = {
            "short_trips": self.short_trip_count(month).select(
                F.col("trip_count").cast("double").alias("value")
            ),
            "top_days": self.top_distance_days().withColumnRenamed(
                "total_distance", "value"
            ),
            "zone_revenue": self.zone_revenue(day).withColumnRenamed(
                "revenue", "value"
            ),
            "tips": self.tips_from_zone(month, zone_id).withColumnRenamed(
                "tip_amount", "value"
            ),
        }
        return labelled_union("report", reports).select(
            "report", "pickup_date", *ROUTE, "zone_name", "value"
        )

    def _trips(self) -> DataFrame:
        return with_common_names(self.store.read(self.table))


def load_then_zone_revenue(
    store: TableStore,
    source_folder: str,
    zone_file: str,
    year: int,
    month: int,
    day: Day,
    table: str = "green_trips",
) -> DataFrame:
    """Load a month of green trips and the zone lookup, then query the tables for one day's revenue per zone."""
    load_parquet_month(store, source_folder, zone_file, year, month, table)
    return StoredReports(store, table).zone_revenue(day)


def load_then_month_reports(
    store: TableStore,
    source_folder: str,
    zone_file: str,
    year: int,
    month: int,
    day: Day,
    zone_id: int,
    table: str = "green_trips",
) -> DataFrame:
    """Load a month of green trips and the zone lookup, then run all four monthly reports on the stored tables."""
    load_parquet_month(store, source_folder, zone_file, year, month, table)
    return StoredReports(store, table).all_reports(Month(year, month), day, zone_id)
