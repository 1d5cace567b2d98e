"""Source file audits: completeness, timeliness, type conversion and differences between file versions."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, replace_nan_with_null
from tripmill.functions.conversion import convert, is_missing
from tripmill.functions.money import sum_amounts
from tripmill.functions.times import (
    DAY,
    HOUR,
    SECOND,
    elapsed,
    to_micros,
    micros_between,
    month_key,
    time_slot,
)
from tripmill.operators.combine import labelled_union, union_all
from tripmill.operators.ordered import running_max, with_running_aggregates
from tripmill.operators.records import to_trip_records
from tripmill.periods import Month
from tripmill.schema import DROPOFF, PICKUP, TRIP_TYPES, Service
from tripmill.sinks.partitions import partition_values
from tripmill.sources.literals import create_literal_df


def count_rows_per_file(records: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each ``source_file``."""
    return records.groupBy("source_file").agg(F.count("*").alias("row_count"))


def count_total_and_distinct_rows(trips: DataFrame) -> DataFrame:
    """Return total rows, distinct records and revenue per file and pickup date, to detect duplicate loads."""
    return trips.groupBy("source_file", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("row_id").alias("source_records"),
        sum_amounts("total_amount").alias("revenue"),
    )


def verify_landing(
    source_counts: DataFrame,
    landed_counts: DataFrame,
    service: Service,
    months: Sequence[Month],
) -> DataFrame:
    """Reconcile source and landed row counts from ``count_rows_per_file`` for each requested month."""
    expected_files = [(service.file_name(month), str(month)) for month in months]
    status = (
        F.when(F.col("source_rows") == 0, "missing")
        .when(F.col("landed_rows") == 0, "not_landed")
        .when(F.col("source_rows") != F.col("landed_rows"), "mismatch")
        .otherwise("ok")
    )
    comparison = create_literal_df(
        source_counts.sparkSession,
        expected_files,
        "source_file string, source_month string",
    )
    for name, counts in {
        "source_rows": source_counts,
        "landed_rows": landed_counts,
    }.items():
        requested_counts = counts.filter(
            F.col("source_file").isin([file_name for file_name, _ in expected_files])
        )
        comparison = comparison.join(
            requested_counts.withColumnRenamed("row_count", name), "source_file", "left"
        )
    return comparison.fillna(0).select(
        "source_month", "source_rows", "landed_rows", status.alias("status")
    )


def source_file_filter(records: DataFrame) -> Column:
    """Build a predicate matching any ``source_file`` in ``records``. Unlike a join, an IN list needs no shuffle."""
    return F.col("source_file").isin(partition_values(records, "source_file"))


def select_latest_file_versions(
    original: DataFrame, redelivery: DataFrame
) -> DataFrame:
    """Return rows from the latest version of each file. A redelivered file replaces the one of the same name."""
    return union_all([original.filter(~source_file_filter(redelivery)), redelivery])


def conversion_audit(
    raw_records: DataFrame, target_types: Mapping[str, str]
) -> DataFrame:
    """Count missing, losslessly converted and unconvertible values per file and column in ``target_types``."""
    source_types = {name.lower(): dtype for name, dtype in raw_records.dtypes}

    def build_conversion_stats(name: str) -> Column:
        missing_count = F.count_if(is_missing(F.col(name), source_types[name]))
        converted_count = F.count(
            convert(F.col(name), source_types[name], target_types[name])
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            missing_count.alias("missing_values"),
            converted_count.alias("converted_values"),
            (F.count("*") - missing_count - converted_count).alias("failed_values"),
        )

    file_stats = raw_records.groupBy("source_file").agg(
        F.array(*map(build_conversion_stats, target_types)).alias("tallies")
    )
    return file_stats.select("source_file", F.inline("tallies"))


def out_of_month_trips(trips: DataFrame, service: Service) -> DataFrame:
    """Count each monthly file's pickups before, during and after the month in its file name."""
    monthly_stats = trips.groupBy(
        "source_file", month_key(PICKUP).alias("trip_month")
    ).agg(
        F.count(PICKUP).alias("timed"),
        F.count_if(F.col(PICKUP).isNull()).alias("no_time"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    name_pattern = (
        rf"\A{service.name}_tripdata_((?!0000)\d{{4}}-(?:0[1-9]|1[0-2]))\.parquet\z"
    )
    file_month = F.replace(
        F.regexp_extract("source_file", name_pattern, 1), F.lit("-")
    ).try_cast("int")
    offset_sign = F.signum(F.col("trip_month") - file_month)
    bucket_signs = {"before_month": -1, "in_month": 0, "after_month": 1}
    return (
        monthly_stats.groupBy("source_file").agg(
            *[
                F.sum((offset_sign == sign).cast("int") * F.col("timed")).alias(name)
                for name, sign in bucket_signs.items()
            ],
            F.sum("no_time").alias("no_time"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
        # Non-matching file names have null sums. Filtering on the name would evaluate the regex on every record.
        .filter(all_not_null("in_month"))
    )


def late_arrival_profile(trips: DataFrame) -> DataFrame:
    """Count late-arriving records per file and measure their lag behind the running maximum pickup time."""
    pickups = (
        to_trip_records(trips)
        .filter(all_not_null(PICKUP))
        .select("source_file", "row_id", PICKUP)
    )
    pickups_with_max = with_running_aggregates(
        pickups, ["source_file"], ["row_id"], latest=running_max(PICKUP)
    )
    lag = F.col("lag")
    return (
        pickups_with_max.withColumn("lag", micros_between(PICKUP, "latest"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(lag > 0).alias("late_rows"),
            F.count_if(lag > to_micros(HOUR)).alias("over_hour"),
            F.count_if(lag > to_micros(DAY)).alias("over_day"),
            (F.max(lag) / to_micros(SECOND)).alias("max_lag_seconds"),
        )
    )


def vendor_feed_gaps(trips: DataFrame, longer_than: timedelta) -> DataFrame:
    """Return gaps between a vendor's consecutive drop-offs that exceed ``longer_than``.

    Such a gap can't fit in a time bucket of that width, so only each bucket's first and last drop-off are sorted.
    """
    time_buckets = (
        trips.filter(all_not_null("vendorid", DROPOFF))
        .groupBy("vendorid", time_slot(DROPOFF, longer_than).alias("slot"))
        .agg(F.min(DROPOFF).alias("gap_end"), F.max(DROPOFF).alias("last_dropoff"))
    )
    return (
        time_buckets.withColumn(
            "gap_start",
            F.lag("last_dropoff").over(Window.partitionBy("vendorid").orderBy("slot")),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(longer_than))
        .select(
            "vendorid",
            "gap_start",
            "gap_end",
            elapsed("gap_start", "gap_end", HOUR).alias("gap_hours"),
        )
    )


def redelivery_diff(original: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Count unchanged, removed and added records per redelivered file and pickup date.

    Records are compared on all trip columns, counting duplicates, so an update is one removal and one addition.
    """
    old_trips = original.filter(source_file_filter(redelivery))
    new_trips = redelivery.filter(source_file_filter(old_trips))
    drifted_columns = [
        name
        for name, dtype in TRIP_TYPES.items()
        if any((name, dtype) not in df.dtypes for df in (old_trips, new_trips))
    ]
    records = labelled_union(
        "edition",
        {
            "old": _normalize_for_comparison(old_trips, drifted_columns),
            "new": _normalize_for_comparison(new_trips, drifted_columns),
        },
    )
    record_counts = records.groupBy(records.drop("edition").columns).agg(
        *[
            F.count_if(F.col("edition") == version).alias(version)
            for version in ("old", "new")
        ]
    )
    unchanged_count = F.least("old", "new")
    return record_counts.groupBy(
        "source_file", F.to_date(PICKUP).alias("pickup_date")
    ).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("old") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("new") - unchanged_count).alias("added_rows"),
    )


def _normalize_for_comparison(
    trips: DataFrame, drifted_columns: Sequence[str]
) -> DataFrame:
    """Convert drifted columns to their declared types, keeping unconvertible values in extra string columns."""
    records = replace_nan_with_null(trips.select("source_file", *TRIP_TYPES))
    source_types = dict(records.dtypes)
    converted_columns = {
        name: convert(F.col(name), source_types[name], TRIP_TYPES[name])
        for name in drifted_columns
    }
    rescued_columns = {
        f"unfit_{name}": F.when(value.isNull(), F.col(name).cast("string"))
        for name, value in converted_columns.items()
    }
    return records.withColumns(converted_columns | rescued_columns)
