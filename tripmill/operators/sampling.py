"""Deterministic stratified sampling with exact per-stratum sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.combine import join_null_safe
from tripmill.operators.ordered import row_number, with_running_aggregates
from tripmill.scratch import materialize

# The leading bits of a row's hash determine its bucket. Ten bits cap the histogram at 1,024 rows per stratum.
_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, one_in: int, seed: int
) -> DataFrame:
    """Sample one in every ``one_in`` rows per stratum (at least one) and add a ``sample_weight`` column.

    Rows with the lowest seeded hashes of their unique IDs are selected, so the sample is independent of
    partitioning and row order. An exact histogram of the hashes identifies the buckets needed to fill each
    stratum's quota; only rows in those buckets are sorted.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), id_column)
    hashed_df = df.withColumns(
        {"_lot": row_hash, "_band": F.shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    quotas = materialize(_compute_stratum_quotas(hashed_df, strata, one_in))
    candidates = join_null_safe(hashed_df, quotas, strata).filter(
        F.col("_band") <= F.col("_last_band")
    )
    ranked_df = with_running_aggregates(
        materialize(candidates), strata, ["_lot", id_column], _place=row_number()
    )
    weight = (F.col("_size") / F.col("_quota")).alias("sample_weight")
    return ranked_df.filter(F.col("_place") <= F.col("_quota")).select(
        *df.columns, weight
    )


def _compute_stratum_quotas(
    hashed_df: DataFrame, strata: Sequence[str], one_in: int
) -> DataFrame:
    """Return each stratum's row count, sample quota, and the hash bucket at which the quota is reached."""
    stratum_window = Window.partitionBy(*strata)
    return (
        hashed_df.groupBy(*strata, "_band")
        .count()
        .withColumn("_size", F.sum("count").over(stratum_window))
        .withColumn("_reached", F.sum("count").over(stratum_window.orderBy("_band")))
        .withColumn("_quota", F.ceil(F.col("_size") / one_in))
        .filter(F.col("_reached") >= F.col("_quota"))
        .groupBy(*strata, "_size", "_quota")
        .agg(F.min("_band").alias("_last_band"))
    )
