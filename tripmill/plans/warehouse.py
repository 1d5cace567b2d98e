"""Table layouts for one year of a service's trips, and queries whose cost depends on the layout."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.filesystem import base_name, list_data_paths, join_path
from tripmill.functions.times import date_literal, between_dates
from tripmill.operators.combine import labelled_union
from tripmill.periods import Day
from tripmill.plans.landing import LandingPolicy, LandingResult, land_months
from tripmill.reports.counts import trip_count, zero_fare_count
from tripmill.reports.revenue import revenue_by
from tripmill.schema import YELLOW, Service, to_ddl_schema
from tripmill.session import get_shuffle_partitions
from tripmill.sinks.catalog import Catalog
from tripmill.sources.literals import create_literal_df

EXTERNAL = "external"
VIEW = "view"
PLAIN = "plain"
PARTITIONED = "partitioned"

DROPOFF_DATE = "dropoff_date"


@dataclass(frozen=True)
class Warehouse:
    """Manages the ``<service>_trips_<year>_<layout>`` tables in a catalog database.

    ``external`` reads the source files in place and ``view`` is a view over it. ``plain`` is an unpartitioned
    snapshot, and ``partitioned`` is a snapshot partitioned by drop-off date and clustered by vendor.
    """

    catalog: Catalog
    service: Service
    year: int

    def table(self, layout: str) -> str:
        """Return the table name for a layout."""
        return f"{self.service.name}_trips_{self.year}_{layout}"

    def read(self, layout: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read a layout's trips, scanning only the given columns."""
        return self.catalog.read(self.table(layout)).drop(DROPOFF_DATE).select(*columns)

    def build(self, source_dir: str) -> None:
        """Create or replace the external table over the year's files in ``source_dir``, and both snapshots."""
        self.register_files(source_dir)
        self.store_copies()

    def store_copies(self) -> None:
        """Create or replace both snapshots of the external table. A failed write keeps the previous version."""
        self.store_plain(self.read(EXTERNAL))
        self.store_partitioned(self.read(EXTERNAL))

    def register_files(self, source_dir: str) -> None:
        """Create or replace the external table and its view without copying data.

        ``source_dir`` holds either source files with matching types, or a dataset landed from files of any types.
        """
        external_table = self.table(EXTERNAL)
        pattern = self.service.year_pattern(self.year)
        partition_columns = {
            base_name(path).partition("=")[0]
            for path in list_data_paths(self.catalog.spark, source_dir)
        }
        if "source_month" in partition_columns:
            pattern = f"source_month={self.year:04d}-*"
        elif "source_file" in partition_columns:
            pattern = f"source_file={pattern}"
        self.catalog.create_external(external_table, join_path(source_dir, pattern))
        self.catalog.create_view(
            self.table(VIEW), f"SELECT * FROM {self.catalog.name(external_table)}"
        )

    def notice_new_files(self) -> None:
        """Refresh the external table so that it and its view include new files. Snapshots are not updated."""
        self.catalog.refresh(self.table(EXTERNAL))

    def store_plain(self, trips: DataFrame) -> None:
        """Create or replace the unpartitioned snapshot."""
        self.catalog.replace(self.table(PLAIN), trips)

    def store_partitioned(self, trips: DataFrame) -> None:
        """Create or replace the snapshot that supports partition pruning by date and file skipping by vendor."""
        # Using pickup time as the last range key lets Spark split a skewed (date, vendor) pair.
        clustered_trips = (
            trips.withColumn(DROPOFF_DATE, F.to_date(self.service.dropoff))
            .repartitionByRange(
                get_shuffle_partitions(self.catalog.spark),
                DROPOFF_DATE,
                "vendorid",
                self.service.pickup,
            )
            .sortWithinPartitions(DROPOFF_DATE, "vendorid")
        )
        self.catalog.replace(
            self.table(PARTITIONED), clustered_trips, partition_by=[DROPOFF_DATE]
        )

    def dropped_off_on(self, layout: str, first_day: Day, last_day: Day) -> DataFrame:
        """Return trips dropped off in an inclusive date range, pruning partitions in the partitioned layout."""
        trips = self._scan_for_days(layout, first_day, last_day).drop(DROPOFF_DATE)
        return (
            trips
            if layout == PARTITIONED
            else trips.filter(between_dates(self.service.dropoff, first_day, last_day))
        )

    def _scan_for_days(self, layout: str, first_day: Day, last_day: Day) -> DataFrame:
        """Return all rows in the files that Spark must open for a date range query."""
        trips = self.catalog.read(self.table(layout))
        if layout != PARTITIONED:
            return trips
        # Spark doesn't infer a partition filter from a predicate on the partition column's source timestamp.
        return trips.filter(
            F.col(DROPOFF_DATE).between(date_literal(first_day), date_literal(last_day))
        )

    def scan_costs(
        self, layouts: Sequence[str], first_day: Day, last_day: Day
    ) -> DataFrame:
        """Count the files opened and rows matched by a date range query on each layout.

        ``bytes_at_most`` and ``rows_at_most`` are the full sizes of those files. They are upper bounds, not
        measurements: the actual scan also skips row groups using statistics and prunes unused columns.
        """

        def estimate_scan_cost(layout: str) -> DataFrame:
            file_stats = (
                self._scan_for_days(layout, first_day, last_day)
                .groupBy("_metadata.file_path", "_metadata.file_size")
                .agg(
                    F.count("*").alias("file_rows"),
                    F.count_if(
                        between_dates(self.service.dropoff, first_day, last_day)
                    ).alias("matches"),
                )
            )
            return file_stats.agg(
                F.count("*").alias("opened_files"),
                F.sum("file_size").alias("bytes_at_most"),
                F.sum("file_rows").alias("rows_at_most"),
                F.sum("matches").alias("matching_rows"),
            )

        return _query_each_layout(layouts, estimate_scan_cost).fillna(0)

    def row_counts(self, layouts: Sequence[str]) -> DataFrame:
        """Count the rows in each layout from Parquet footers, without reading any columns."""
        return _query_each_layout(layouts, lambda layout: trip_count(self.read(layout)))

    def distinct_values(self, layouts: Sequence[str], column: str) -> DataFrame:
        """Return the distinct values of a column in each layout, including null."""
        return _query_each_layout(
            layouts, lambda layout: self.read(layout, [column]).distinct()
        )

    def active_vendors(
        self, layouts: Sequence[str], first_day: Day, last_day: Day
    ) -> DataFrame:
        """Return the vendors with a drop-off in the date range, for each layout."""
        return _query_each_layout(
            layouts,
            lambda layout: self.dropped_off_on(layout, first_day, last_day)
            .select("vendorid")
            .distinct(),
        )

    def answers(
        self, layouts: Sequence[str], first_day: Day, last_day: Day
    ) -> DataFrame:
        """Run the standard queries on each layout, returning ``trip_count`` by ``question`` and ``item_id``.

        They count all trips, zero-fare trips, trips per pickup location, and drop-offs per vendor in the date range.
        """

        def count_trips_by(trips: DataFrame, group_column: str) -> DataFrame:
            return trips.groupBy(F.col(group_column).alias("item_id")).agg(
                F.count("*").alias("trip_count")
            )

        def run_queries(layout: str) -> DataFrame:
            query_results = {
                "all_trips": trip_count(self.read(layout)),
                "zero_fares": zero_fare_count(self.read(layout)),
                "pickup_locations": count_trips_by(self.read(layout), "pulocationid"),
                "vendors": count_trips_by(
                    self.dropped_off_on(layout, first_day, last_day), "vendorid"
                ),
            }
            return labelled_union("question", query_results).select(
                "question", "item_id", "trip_count"
            )

        return _query_each_layout(layouts, run_queries)

    def daily_vendor_revenue(self, layouts: Sequence[str]) -> DataFrame:
        """Aggregate trips and revenue by drop-off date and vendor. These control totals must match across layouts."""
        dropoff_date = F.to_date(self.service.dropoff).alias(DROPOFF_DATE)
        return _query_each_layout(
            layouts,
            lambda layout: revenue_by(self.read(layout), dropoff_date, "vendorid"),
        )

    def file_coverage(self, layouts: Sequence[str]) -> DataFrame:
        """Count rows per ``source_file`` in each layout, as a freshness check."""
        return _query_each_layout(
            layouts,
            lambda layout: self.read(layout)
            .groupBy("source_file")
            .agg(F.count("*").alias("trip_count")),
        )


def land_then_query(
    catalog: Catalog,
    source_dir: str,
    destination: str,
    year: int,
    months: Iterable[int],
    first_day: Day,
    last_day: Day,
    service: Service = YELLOW,
    policy: LandingPolicy = LandingPolicy(),
) -> tuple[dict[str, LandingResult], DataFrame]:
    """Land the given months, build the year's three tables on the landed data, and run the standard queries.

    Returns each month's verified landing result, and ``Warehouse.answers`` for ``first_day`` through ``last_day``.
    A missing or failed month keeps its previously landed data. If the year has none, the tables are empty.
    """
    spark = catalog.spark
    warehouse = Warehouse(catalog, service, year)
    landing_results = land_months(
        spark, source_dir, destination, year, months, service, policy
    )
    if any(
        base_name(path).startswith(f"source_month={year:04d}-")
        for path in list_data_paths(spark, destination)
    ):
        warehouse.register_files(destination)
    else:
        catalog.ensure(
            warehouse.table(EXTERNAL),
            create_literal_df(spark, [], to_ddl_schema(service.known_types)),
        )
    warehouse.store_copies()
    return landing_results, warehouse.answers(
        [EXTERNAL, PLAIN, PARTITIONED], first_day, last_day
    )


def _query_each_layout(
    layouts: Sequence[str], query: Callable[[str], DataFrame]
) -> DataFrame:
    return labelled_union("layout", {layout: query(layout) for layout in layouts})
