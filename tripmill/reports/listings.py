"""Row-level trip reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import replace_nan_with_null
from tripmill.operators.ordered import top_n_per_group
from tripmill.operators.zones import join_zones
from tripmill.schema import DROPOFF, PICKUP


def head_of_each_file(records: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` records per ``source_file`` by ``row_id``, with a zero-based ``row_index``."""
    first_rows = top_n_per_group(
        records, ["source_file"], ["row_id"], count, "row_index"
    )
    return replace_nan_with_null(
        first_rows.withColumn("row_index", F.col("row_index") - 1)
    )


def trips_with_zones(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pick-up and drop-off borough and zone names, dropping trips if either zone is not in the lookup."""
    enriched = join_zones(
        all_trips,
        zones,
        "pulocationid",
        pickup_borough="borough",
        pickup_zone="zone_name",
    )
    enriched = join_zones(
        enriched,
        zones,
        "dolocationid",
        dropoff_borough="borough",
        dropoff_zone="zone_name",
    )
    return replace_nan_with_null(
        enriched.select(
            "service",
            "row_id",
            PICKUP,
            DROPOFF,
            "pulocationid",
            "pickup_borough",
            "pickup_zone",
            "dolocationid",
            "dropoff_borough",
            "dropoff_zone",
            "trip_distance",
            "total_amount",
        )
    )
