"""Column profiling and key checks for any table. A check reports its failures and passes if there are none."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import FLOAT_TYPES, all_not_null, column, nan_as_null

CHECKS = ("unique", "not_null")


def _nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column, replacing NaN with null if it has a floating-point type."""
    dtypes = {column_name.lower(): dtype for column_name, dtype in df.dtypes}
    return (
        nan_as_null(name) if dtypes.get(name.lower()) in FLOAT_TYPES else column(name)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and non-null count in one scan. NaN counts as null."""
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).cast("bigint").alias("column_position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(_nan_to_null(df, name)).alias("non_null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*column_profiles).alias("entries")).select(
        F.inline("entries")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in ``n_records``, ignoring keys that contain null or NaN."""
    return (
        df.filter(all_not_null(*[_nan_to_null(df, name) for name in key_columns]))
        .groupBy(*map(column, key_columns))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null or NaN, identified by ``column_name``."""
    null_column_names = [
        F.when(_nan_to_null(df, name).isNull(), name) for name in required_columns
    ]
    incomplete_rows = df.filter(F.coalesce(*null_column_names).isNotNull())
    return incomplete_rows.withColumn(
        "column_name", F.explode(F.array(*null_column_names))
    ).filter(all_not_null("column_name"))


def check_column(df: DataFrame, name: str, checks: Sequence[str] = CHECKS) -> DataFrame:
    """Run ``checks`` on a column in one scan, returning each result with the row count in ``model_rows``.

    ``failures`` counts duplicated values for ``unique``, and null or NaN rows for ``not_null``. Only
    ``unique`` shuffles the values.
    """
    group_key = (
        _nan_to_null(df, name)
        if "unique" in checks
        else F.when(_nan_to_null(df, name).isNotNull(), True)
    )
    value_counts = df.groupBy(group_key.alias("value")).agg(
        F.count("*").alias("copies")
    )
    failure_counts = value_counts.agg(
        F.zeroifnull(F.sum("copies")).alias("model_rows"),
        F.count_if(F.col("value").isNotNull() & (F.col("copies") > 1)).alias("unique"),
        F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("copies")))).alias(
            "not_null"
        ),
    )
    results = failure_counts.unpivot(
        "model_rows", None, "check_name", "failures"
    ).filter(F.col("check_name").isin(*checks))
    return results.withColumn("passed", F.col("failures") == 0)
