"""Schema enforcement for loosely typed records, matching columns by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import column, replace_nan_with_null
from tripmill.functions.conversion import convert, is_missing

REJECT_REASON_COLUMN = "reject_reason"
OTHER_COLUMNS = "other_columns"

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _find_type_mismatches(
    df: DataFrame, types: Mapping[str, str]
) -> list[tuple[str, str, str]]:
    """Return (name, actual type, declared type) for each column whose type differs from the declared one."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    return [
        (name, actual[name], dtype)
        for name, dtype in types.items()
        if actual.get(name, dtype) != dtype
    ]


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types and lowercase all column names, keeping every row.

    NaN and values that cannot be converted become null. Missing declared columns are added as nulls, and
    undeclared columns pass through.
    """
    df = df.toDF(*[name.lower() for name in df.columns])
    converted = {
        name: convert(column(name), source, target)
        for name, source, target in _find_type_mismatches(df, types)
    }
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in df.columns
    }
    return replace_nan_with_null(df).withColumns(converted | missing)


def reject_reason(
    df: DataFrame, types: Mapping[str, str], strict_times: bool = False
) -> Column:
    """Return a message naming a row's first column that ``conform_to_schema`` cannot convert, or null if none.

    Unless ``strict_times`` is set, an unparseable timestamp does not reject the row, since its fare is still usable.
    """
    reasons = [
        F.when(
            ~is_missing(column(name), source)
            & convert(column(name), source, target).isNull(),
            f"bad value in {name}",
        )
        for name, source, target in _find_type_mismatches(df, types)
        if strict_times or target != "timestamp_ntz"
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def split_conforming(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split into typed rows whose numeric values are all valid, and raw rejected rows with a ``reject_reason``."""
    reason = reject_reason(df, types)
    rejected = df.filter(reason.isNotNull()).withColumn(REJECT_REASON_COLUMN, reason)
    return conform_to_schema(df.filter(reason.isNull()), types), rejected


def conform_or_fail(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply ``conform_to_schema``, but fail on the first invalid numeric value when the result is evaluated."""
    reason = reject_reason(df, types)
    return conform_to_schema(
        df.filter(F.assert_true(reason.isNull(), reason).isNull()), types
    )


def columns_to_json(names: Sequence[str]) -> Column:
    """Serialize columns to a JSON object, omitting nulls, so records with different schemas can share a table."""
    return F.to_json(F.struct(*map(column, names)), _JSON_OPTIONS)


def pack_unknown_columns(df: DataFrame, known_cols: Sequence[str]) -> DataFrame:
    """Select the known columns and pack the rest as JSON into ``other_columns``, which is null if it would be empty."""
    unknown_cols = [name for name in df.columns if name not in known_cols]
    packed = (
        F.nullif(columns_to_json(unknown_cols), F.lit("{}"))
        if unknown_cols
        else F.lit(None).cast("string")
    )
    return df.select(*map(column, known_cols), packed.alias(OTHER_COLUMNS))
