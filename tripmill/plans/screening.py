"""Validate trip records and quarantine invalid ones to keep them out of reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.operators.zones import with_zone_exists_flag
from tripmill.schema import IMPLAUSIBLE_MILES, Service
from tripmill.sinks.store import TableStore


def with_validation_verdict(
    trips: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule each record fails, or ``ok``. Refunds are allowed."""
    flagged_df = with_zone_exists_flag(trips, zones, "pulocationid", "_origin_known")
    flagged_df = with_zone_exists_flag(
        flagged_df, zones, "dolocationid", "_destination_known"
    )
    miles = F.col("trip_distance")
    verdict = (
        F.when(~all_not_null(service.pickup, service.dropoff), "missing_time")
        .when(F.col(service.dropoff) < F.col(service.pickup), "negative_duration")
        .when(
            miles.isNull()
            | F.isnan(miles)
            | (miles < 0)
            | (miles >= IMPLAUSIBLE_MILES),
            "bad_distance",
        )
        .when(~(F.col("_origin_known") & F.col("_destination_known")), "unknown_zone")
        .otherwise("ok")
    )
    return flagged_df.withColumn("verdict", verdict).drop(
        "_origin_known", "_destination_known"
    )


def validate_and_store_trips(
    store: TableStore,
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    clean_table: str,
    quarantine_table: str,
) -> None:
    """Overwrite ``clean_table`` with valid records and ``quarantine_table`` with invalid ones and their verdicts."""
    validated_df = with_validation_verdict(trips, zones, service)
    store.replace(
        clean_table, validated_df.filter(F.col("verdict") == "ok").drop("verdict")
    )
    store.replace(quarantine_table, validated_df.filter(F.col("verdict") != "ok"))
