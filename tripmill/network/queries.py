"""Entry points that run the standard zone graph analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.network import zones
from tripmill.schema import GREEN, YELLOW
from tripmill.sources.tables import read_all_trips, read_trips


def zone_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank from yellow taxi trips."""
    return zones.zone_flow_rank(read_trips(spark, data_dir, YELLOW), damping)


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between each pair of zones over yellow taxi routes."""
    return zones.fastest_zone_paths(read_trips(spark, data_dir, YELLOW))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas based on each zone's most frequent green taxi destination."""
    return zones.zone_catchments(read_trips(spark, data_dir, GREEN))


def zone_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Cluster zones into service districts so that most yellow and green trips stay within a district."""
    return zones.zone_districts(read_all_trips(spark, data_dir), resolution)
