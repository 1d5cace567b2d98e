"""Graph algorithms applied to trip data. Trips are scanned once and aggregated into one edge per route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.times import SECOND, whole_units_between
from tripmill.network.catchments import find_catchments
from tripmill.network.centrality import page_rank
from tripmill.network.communities import detect_communities
from tripmill.network.paths import shortest_paths
from tripmill.operators.quantiles import nearest_rank_quantiles
from tripmill.reports.routes import route_counts
from tripmill.schema import DROPOFF, PICKUP, ROUTE
from tripmill.scratch import materialize


def _filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pulocationid") != F.col("dolocationid"))


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return route_counts(trips).toDF("source", "target", "weight")


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, weighting routes by trip count."""
    return page_rank(_build_flow_edges(trips), damping).withColumnRenamed(
        "node", "locationid"
    )


def fastest_zone_paths(trips: DataFrame) -> DataFrame:
    """Find the fastest path between each pair of zones, weighting routes by median duration in whole seconds."""
    durations = _filter_inter_zone_trips(trips).select(
        *ROUTE, whole_units_between(PICKUP, DROPOFF, SECOND).alias("seconds")
    )
    medians = nearest_rank_quantiles(
        durations.filter(F.col("seconds") >= 1), ROUTE, "seconds", weight=0.5
    )
    paths = shortest_paths(
        medians.select(*ROUTE, "weight").toDF("source", "target", "weight")
    )
    return paths.toDF("origin_id", "destination_id", "travel_seconds", "legs")


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination other than itself, and the resulting catchment area."""
    catchments = find_catchments(_build_flow_edges(_filter_inter_zone_trips(trips)))
    return catchments.withColumnsRenamed(
        {"node": "locationid", "main_target": "main_destination"}
    )


def zone_districts(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster zones into districts so that most trips stay within one. A district's ID is its smallest zone ID.

    Returns one row per zone: ``departures`` counts its outgoing trips and ``internal_departures`` those that end
    in the same district. ``district_size`` and ``district_internal_share`` are district-level metrics.
    """
    flows = materialize(_build_flow_edges(trips))
    districts = materialize(
        detect_communities(flows, resolution).toDF("locationid", "district_id")
    )
    internal = F.col("source_district") == F.col("target_district")
    departures = (
        flows.join(districts.toDF("source", "source_district"), "source")
        .join(districts.toDF("target", "target_district"), "target")
        .groupBy(F.col("source").alias("locationid"))
        .agg(
            F.sum("weight").alias("departures"),
            F.sum(F.when(internal, F.col("weight"))).alias("internal_departures"),
        )
    )
    by_district = Window.partitionBy("district_id")
    internal_count = F.sum("internal_departures").over(by_district)
    total_count = F.sum("departures").over(by_district)
    return (
        districts.join(departures, "locationid", "left")
        .fillna(0)
        .withColumn("district_size", F.count("*").over(by_district))
        .withColumn(
            "district_internal_share", F.try_divide(internal_count, total_count)
        )
    )
