"""Entry points that train and apply the standard models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.learning import anomalies, demand, prediction, profiles, tariff
from tripmill.periods import Day
from tripmill.schema import YELLOW
from tripmill.sources.tables import read_all_trips, read_trips

# Train/test split date: models train on trips before this day and predict the rest.
CUTOFF = date(2024, 5, 1)


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tariff per service and year from metered fares."""
    return tariff.fit_tariffs(read_all_trips(spark, data_dir))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return predicted and actual durations in minutes for yellow trips on or after ``cutoff``."""
    return prediction.predict_durations(read_trips(spark, data_dir, YELLOW), cutoff)


def predict_card_tipping(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Return the tip probability and actual outcome for card-paid yellow trips on or after ``cutoff``."""
    return prediction.predict_tipping(read_trips(spark, data_dir, YELLOW), cutoff)


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, start: Day = CUTOFF, days: int = 14
) -> DataFrame:
    """Return forecast and actual yellow pick-ups per zone and day."""
    return demand.forecast_zone_demand(read_trips(spark, data_dir, YELLOW), start, days)


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_trips: int = 24
) -> DataFrame:
    """Cluster zones by the hourly distribution of their yellow pick-ups."""
    return profiles.cluster_zone_profiles(
        read_trips(spark, data_dir, YELLOW), clusters, min_trips
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yellow trip's anomaly score and per-feature deviations from its peer group baselines."""
    trips = read_trips(spark, data_dir, YELLOW)
    return anomalies.score_trips(trips, anomalies.fit_baselines(trips))
