"""Distribution drift detection between consecutive monthly files, e.g. after a change of units, codes or coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.columns import log_scale
from tripmill.operators.combine import join_null_safe
from tripmill.scratch import materialize

# Categorical columns are compared by value, and measures by log-scale bucket.
CATEGORICAL_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "payment_type",
    "pulocationid",
)
MEASURE_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


def _log_scale_bucket(name: str) -> Column:
    """Return the log-scale bucket index for a measure column."""
    return F.floor(2 * log_scale(name)).alias(name)


def file_drift(trips: DataFrame) -> DataFrame:
    """Measure distribution drift per file and column against the ``previous_file`` in file name order.

    ``shifted_share`` is the total variation distance: the share of records, from 0 to 1, that would have to
    change for the distributions to match. Nulls form their own bucket, and their share is also reported.
    The trips are scanned once to build the histograms.
    """
    histograms = materialize(
        trips.select(
            "source_file",
            *CATEGORICAL_COLUMNS,
            *map(_log_scale_bucket, MEASURE_COLUMNS)
        )
        .unpivot("source_file", None, "column_name", "value")
        .groupBy("source_file", "column_name", "value")
        .count()
    )
    file_order_window = Window.partitionBy("column_name").orderBy("source_file")
    file_totals = (
        histograms.groupBy("source_file", "column_name")
        .agg(F.sum("count").alias("file_rows"))
        .withColumn("next_file", F.lead("source_file").over(file_order_window))
    )
    shares = histograms.join(file_totals, ["source_file", "column_name"]).withColumn(
        "share", F.expr("count / file_rows")
    )
    previous_shares = shares.filter(F.col("next_file").isNotNull()).selectExpr(
        "next_file AS source_file",
        "column_name",
        "value",
        "source_file AS previous_file",
        "share AS previous_share",
    )
    current_shares = shares.select("source_file", "column_name", "value", "share")

    def sum_null_share(share_column: str) -> Column:
        return F.sum(F.when(F.col("value").isNull(), F.col(share_column)).otherwise(0))

    return (
        join_null_safe(
            current_shares,
            previous_shares,
            ["source_file", "column_name", "value"],
            "full",
        )
        .fillna(0, ["share", "previous_share"])
        .groupBy("source_file", "column_name")
        .agg(
            F.max("previous_file").alias("previous_file"),
            (F.sum(F.abs(F.col("share") - F.col("previous_share"))) / 2).alias(
                "shifted_share"
            ),
            sum_null_share("share").alias("missing_share"),
            sum_null_share("previous_share").alias("previous_missing_share"),
        )
        .filter(F.col("previous_file").isNotNull())
    )
