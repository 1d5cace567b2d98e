"""Rankings and top-N reports for days, trips, tips and destinations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, nan_as_null
from tripmill.functions.money import is_positive, sum_amounts
from tripmill.functions.times import month_start, in_time_range
from tripmill.operators.ordered import top_n_per_group, with_sort_position
from tripmill.operators.records import to_trip_records
from tripmill.operators.zones import join_zones
from tripmill.periods import Day
from tripmill.reports.routes import route_counts
from tripmill.schema import IMPLAUSIBLE_MILES, PICKUP, ROUTE


def top_distance_days(
    trips: DataFrame, days: int, below_miles: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Return the top pick-up dates by total distance, descending. Null pick-up times form a single group."""
    return (
        trips.filter(F.col("trip_distance") < below_miles)
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(sum_amounts("trip_distance").alias("total_distance"))
        .orderBy(F.desc("total_distance"), F.asc_nulls_last("pickup_date"))
        .limit(days)
    )


def longest_trip_per_day(
    trips: DataFrame, below_miles: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Return the longest trip under ``below_miles`` per pick-up date, breaking ties by lowest ``row_id``."""
    valid_trips = (
        to_trip_records(trips)
        .filter(all_not_null(PICKUP) & (F.col("trip_distance") < below_miles))
        .select(
            F.to_date(PICKUP).alias("pickup_date"), "row_id", "trip_distance", *ROUTE
        )
    )
    return top_n_per_group(
        valid_trips, ["pickup_date"], [F.desc("trip_distance"), "row_id"], 1
    ).drop("place")


def tips_from_zone(
    trips: DataFrame, zones: DataFrame, start: Day, end: Day, zone_id: int
) -> DataFrame:
    """Return a period's trips from one zone with destination names, sorted by tip descending, nulls first.

    Both zones must be in the lookup. Ties are broken by ``row_id``, which avoids skew in the sort.
    """
    zone_trips = to_trip_records(trips).filter(
        in_time_range(PICKUP, start, end) & (F.col("pulocationid") == zone_id)
    )
    return (
        _with_destination_names(zone_trips, zones)
        .withColumn("tip_amount", nan_as_null("tip_amount"))
        .orderBy(F.desc_nulls_first("tip_amount"), "row_id")
        .select(*ROUTE, "zone_name", "tip_amount")
    )


def _with_destination_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the zone lookup on both route keys. The origin join adds no column but can drop or duplicate rows."""
    return join_zones(
        join_zones(df, zones, "pulocationid"),
        zones,
        "dolocationid",
        zone_name="zone_name",
    )


def rank_by_tip(trips: DataFrame) -> DataFrame:
    """Assign each trip a ``sort_position`` by tip descending, nulls first, breaking ties by ``row_id``."""
    tips = to_trip_records(trips).select(
        "row_id", *ROUTE, nan_as_null("tip_amount").alias("tip_amount")
    )
    ranked = with_sort_position(
        tips, [F.desc_nulls_first("tip_amount"), "row_id"], "sort_position"
    )
    return ranked.select("row_id", "sort_position", *ROUTE, "tip_amount")


def top_tip_per_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the largest tip and its destination per month and pick-up zone, including tied destinations."""
    route_max_tips = (
        trips.filter(all_not_null(PICKUP) & is_positive("tip_amount"))
        .groupBy(month_start(PICKUP).alias("pickup_month"), *ROUTE)
        .agg(F.max("tip_amount").alias("tip_amount"))
    )
    return (
        _with_destination_names(route_max_tips, zones)
        .withColumn(
            "top_tip",
            F.max("tip_amount").over(
                Window.partitionBy("pickup_month", "pulocationid")
            ),
        )
        .filter(F.col("tip_amount") == F.col("top_tip"))
        .select("pickup_month", *ROUTE, "zone_name", "top_tip")
        .distinct()
    )


def top_destinations_per_zone(trips: DataFrame, count: int) -> DataFrame:
    """Return each pick-up zone's most frequent destinations, with their shares of the zone's trips."""
    zone_total = F.sum("trip_count").over(Window.partitionBy("pulocationid"))
    shares = route_counts(trips).withColumn(
        "trip_share", F.col("trip_count") / zone_total
    )
    top_routes = top_n_per_group(
        shares, ["pulocationid"], [F.desc("trip_count"), "dolocationid"], count
    )
    return top_routes.select(
        "pulocationid", "place", "dolocationid", "trip_count", "trip_share"
    )
