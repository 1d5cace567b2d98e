"""Referential integrity checks and change impact analysis for the zone lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.operators.combine import labelled_union
from tripmill.schema import ROUTE


def find_broken_zone_references(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return location IDs, per service and role, for which a lookup join would drop or duplicate trips."""
    role_columns = [
        F.col("pulocationid").alias("pickup"),
        F.col("dolocationid").alias("dropoff"),
    ]
    trip_counts = (
        all_trips.groupBy("service", *role_columns)
        .count()
        .unpivot(["service", "count"], ["pickup", "dropoff"], "zone_role", "locationid")
        .groupBy("service", "zone_role", "locationid")
        .agg(F.sum("count").alias("trip_count"))
    )
    lookup_counts = zones.groupBy("locationid").agg(F.count("*").alias("zone_rows"))
    violation_type = F.when(F.col("locationid").isNull(), "missing_id").when(
        F.col("zone_rows") == 0, "unknown"
    )
    return (
        trip_counts.join(lookup_counts, "locationid", "left")
        .fillna(0, ["zone_rows"])
        .filter(F.col("zone_rows") != 1)
        .withColumn("problem", violation_type.otherwise("repeated"))
        .select(
            "service", "zone_role", "locationid", "problem", "zone_rows", "trip_count"
        )
    )


def zone_lookup_changes(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return location IDs added, removed or changed in the new lookup, with the number of trips each affects."""
    lookup_entries = (
        labelled_union("edition", {"old": old_zones, "new": new_zones})
        .filter(all_not_null("locationid"))
        .groupBy("locationid", "borough", "zone_name", "service_zone")
        .agg(
            *[
                F.bool_or(F.col("edition") == version).alias(f"in_{version}")
                for version in ("old", "new")
            ]
        )
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    changes = (
        lookup_entries.groupBy("locationid")
        .agg(change_type.alias("change_kind"))
        .filter(all_not_null("change_kind"))
    )
    trip_counts = (
        trips.groupBy(*ROUTE)
        .count()
        .withColumn("locationid", F.explode(F.array_distinct(F.array(*ROUTE))))
        .groupBy("locationid")
        .agg(F.sum("count").alias("trip_count"))
    )
    return changes.join(trip_counts, "locationid", "left").fillna(0, ["trip_count"])
