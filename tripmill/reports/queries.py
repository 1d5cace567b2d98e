"""Entry points that run the standard reports on the tables in a data directory.

Reports that persist their results write to ``catalog``, or to a temporary database if none is given.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.columns import replace_nan_with_null
from tripmill.periods import Day, Month
from tripmill.reports import (
    counts,
    estimates,
    fleet,
    listings,
    rankings,
    revenue,
    routes,
)
from tripmill.reports.counts import Period
from tripmill.schema import GREEN, SERVICES, TRIP_TYPES, YELLOW
from tripmill.sinks.catalog import Catalog
from tripmill.sources.tables import (
    source_year_filter,
    read_all_trips,
    read_table,
    read_trips,
)

REPORT_MONTH = Month(2025, 11)
REPORT_DAY = date(2025, 11, 18)
REPORT_PERIODS = (
    Period("november", "20251101", "20251201"),
    Period("one_day", "20251118", "20251119"),
    Period("year_2020", "2020-01-01", "2021-01-01"),
    Period("early_march", "2024-03-01", "2024-03-16"),
    Period("unset", "2024-01-01", None),
)


def _write_and_read_back(
    df: DataFrame, table: str, catalog: Catalog | None
) -> DataFrame:
    catalog = catalog or Catalog.temporary(df.sparkSession)
    catalog.replace(table, df)
    return catalog.read(table)


def short_trip_count(
    spark: SparkSession,
    data_dir: str,
    month: Month = REPORT_MONTH,
    max_miles: float = 1.0,
) -> DataFrame:
    """Count short green trips in the given month."""
    return counts.short_trip_count(
        read_trips(spark, data_dir, GREEN), month.start, month.end, max_miles
    )


def annual_trip_count(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Count pick-ups per service in the given year."""
    return counts.annual_trip_count(
        {service.name: read_trips(spark, data_dir, service) for service in SERVICES},
        year,
    )


def zero_fare_count(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Count zero-fare records in the given year's yellow source files."""
    return counts.zero_fare_count(
        read_trips(spark, data_dir, YELLOW).filter(source_year_filter(YELLOW, year))
    )


def count_by_periods(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = REPORT_PERIODS
) -> DataFrame:
    """Count pick-ups for both services in each reporting period."""
    return counts.count_by_periods(read_all_trips(spark, data_dir), periods)


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly share of yellow trips and its growth."""
    return counts.vendor_monthly_share(read_trips(spark, data_dir, YELLOW))


def service_zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow and green pick-up counts per year and zone."""
    return counts.service_zone_comparison(read_all_trips(spark, data_dir))


def zone_revenue(
    spark: SparkSession, data_dir: str, day: Day = REPORT_DAY
) -> DataFrame:
    """Return green trip revenue per pick-up zone for the given day, largest first."""
    return revenue.zone_revenue(
        read_trips(spark, data_dir, GREEN), read_table(spark, data_dir, "zones"), day
    )


def monthly_zone_revenue(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Store and return the monthly totals of both services per pick-up zone."""
    totals = revenue.monthly_zone_revenue(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return _write_and_read_back(totals, "monthly_zone_revenue", catalog)


def borough_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trip counts and revenue per borough pair, with subtotals."""
    return revenue.borough_flow_rollup(
        read_trips(spark, data_dir, YELLOW), read_table(spark, data_dir, "zones")
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type breakdown per service and month."""
    return revenue.payment_mix_monthly(read_all_trips(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Return trip counts and revenue per service for every day of the given year."""
    return revenue.daily_trend(
        read_all_trips(spark, data_dir), date(year, 1, 1), date(year, 12, 31)
    )


def top_distance_days(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Return the top days by total green trip distance."""
    return rankings.top_distance_days(read_trips(spark, data_dir, GREEN), days)


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's longest green trip."""
    return rankings.longest_trip_per_day(read_trips(spark, data_dir, GREEN))


def tips_from_zone(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH, zone_id: int = 74
) -> DataFrame:
    """Return green trips for the given month and pick-up zone, largest tip first."""
    trips = read_trips(spark, data_dir, GREEN)
    zones = read_table(spark, data_dir, "zones")
    return rankings.tips_from_zone(trips, zones, month.start, month.end, zone_id)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all yellow trips by tip amount."""
    return rankings.rank_by_tip(read_trips(spark, data_dir, YELLOW))


def top_tip_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destinations of the highest-tipped green trips per month and pick-up zone."""
    return rankings.top_tip_per_zone(
        read_trips(spark, data_dir, GREEN), read_table(spark, data_dir, "zones")
    )


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the most frequent yellow trip destinations per pick-up zone."""
    return rankings.top_destinations_per_zone(
        read_trips(spark, data_dir, YELLOW), count
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile yellow trip duration per route."""
    return routes.route_duration_percentiles(read_trips(spark, data_dir, YELLOW))


def poolable_trips(
    spark: SparkSession, data_dir: str, reach: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count the yellow trips per route that could have shared a cab."""
    return routes.poolable_trips(read_trips(spark, data_dir, YELLOW), reach)


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of yellow trips."""
    heavy_hitters = routes.heavy_routes(read_trips(spark, data_dir, YELLOW), min_share)
    return heavy_hitters.withColumnRenamed("trip_count", "trip_estimate")


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow pick-up counts and mean speed per zone and hour of the week."""
    return fleet.hour_of_week_demand(read_trips(spark, data_dir, YELLOW))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of yellow cabs (arrivals minus departures) per zone and hour."""
    return fleet.zone_hourly_net_flow(read_trips(spark, data_dir, YELLOW))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent yellow trips."""
    return fleet.peak_concurrent_trips(read_trips(spark, data_dir, YELLOW))


def wait_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait from each yellow drop-off to the same vendor's next pick-up in that zone."""
    return fleet.wait_to_next_pickup(read_trips(spark, data_dir, YELLOW))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Store monthly sketches of the yellow routes and use them to estimate distinct route counts."""
    sketches = estimates.monthly_route_sketches(read_trips(spark, data_dir, YELLOW))
    return estimates.distinct_route_estimates(
        _write_and_read_back(sketches, "monthly_route_sketches", catalog)
    )


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, percent_levels: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate fare percentiles per service and month."""
    return estimates.fare_quantiles(read_all_trips(spark, data_dir), percent_levels)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of yellow trips that covers every pick-up zone."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return estimates.sample_by_pickup_zone(
        trips.select("row_id", "pulocationid", YELLOW.pickup, "total_amount"),
        one_in,
        seed,
    )


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips of both services under common column names."""
    return replace_nan_with_null(
        read_all_trips(spark, data_dir).select("service", "row_id", *TRIP_TYPES)
    )


def trips_with_zones(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Store and return the fact table of both services, enriched with pick-up and drop-off zone names."""
    facts = listings.trips_with_zones(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return _write_and_read_back(facts, "trips_with_zones", catalog)


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each yellow source file."""
    preview = listings.head_of_each_file(
        read_table(spark, data_dir, "yellow_trips"), count
    )
    return preview.select("source_file", "row_index", *YELLOW.types)
