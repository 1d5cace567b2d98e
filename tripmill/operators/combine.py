"""Union and join helpers.

These joins use no broadcast hints. Spark broadcasts a side whose size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and AQE splits skewed partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {
                key: F.coalesce(column(key), column(alias))
                for key, alias in aliases.items()
            }
        )
    return joined.drop(*aliases.values())
