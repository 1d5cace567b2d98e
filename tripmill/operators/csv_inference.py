"""CSV column type inference based on a full scan of the values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.conversion import (
    DECIMAL_PATTERN,
    fits_double,
    parse_strict_integer,
)
from tripmill.functions.csv_fields import field_value, split_fields
from tripmill.operators.csv_columns import parse_headers
from tripmill.sources.csv_text import CsvText


def profile_fields(text: CsvText) -> DataFrame:
    """Count the integer, decimal and text values in each column of each file, and infer the column's type.

    Scans all values without sampling. Lines whose field count differs from the header's are skipped.
    """
    names = text.headers.select(
        "source_file", split_fields(F.col("header_line")).alias("names")
    )
    values = (
        text.lines.filter(F.col("line_text") != "")
        .join(
            names.select("source_file", F.size("names").alias("width")), "source_file"
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            "source_file",
            F.posexplode(F.when(F.size("fields") == F.col("width"), F.col("fields"))),
        )
        .filter(field_value(F.col("col")).isNotNull())
    )
    value_kind = (
        F.when(parse_strict_integer(F.col("col")).isNotNull(), "integer")
        .when(F.col("col").rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )
    count_cols = {kind: f"{kind}_values" for kind in ("integer", "decimal", "text")}
    counts = (
        values.withColumn("kind", value_kind)
        .groupBy("source_file", "pos")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in count_cols.items()
            ]
        )
    )
    return (
        names.select("source_file", F.posexplode("names").alias("pos", "column_name"))
        .join(counts, ["source_file", "pos"], "left")
        .fillna(0, list(count_cols.values()))
        .select(
            "source_file",
            (F.col("pos") + 1).cast("bigint").alias("field_position"),
            "column_name",
            *count_cols.values(),
            _narrowest_type(*map(F.col, count_cols.values())).alias("inferred_type"),
        )
    )


def _narrowest_type(integers: Column, decimals: Column, texts: Column) -> Column:
    return (
        F.when(texts > 0, "string")
        .when(decimals > 0, "double")
        .when(integers > 0, "bigint")
        .otherwise("string")
    )


def infer_undeclared_types(text: CsvText, declared: Iterable[str]) -> dict[str, str]:
    """Infer the narrowest type that holds all values of each undeclared column. Declared columns are skipped.

    A column is typed as string if a double would lose precision, such as with 20-digit IDs.
    """
    headers = parse_headers(text.headers).select("source_file", "names")
    declared_names = set(declared)
    header_fields = sorted(
        (pos, name) for row in headers.collect() for pos, name in enumerate(row.names)
    )
    undeclared = list(
        dict.fromkeys(name for _, name in header_fields if name not in declared_names)
    )
    if not undeclared:
        return {}

    positions = F.transform(
        F.lit(undeclared), lambda name: F.array_position("names", name).cast("int") - 1
    )
    layouts = headers.select(
        "source_file", F.size("names").alias("width"), positions.alias("places")
    )
    values = F.transform("places", lambda pos: field_value(F.get("fields", pos)))
    value = F.col("value")
    all_integers = F.bool_and(parse_strict_integer(value).isNotNull())
    dtype = (
        F.when(all_integers, "bigint")
        .when(F.bool_and(fits_double(value)), "double")
        .otherwise("string")
    )
    inferred_types = (
        text.lines.filter(F.col("line_text") != "")
        .join(layouts.filter(F.array_max("places") >= 0), "source_file")
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            F.posexplode(F.when(F.size("fields") == F.col("width"), values)).alias(
                "column", "value"
            )
        )
        .filter(value.isNotNull())
        .groupBy("column")
        .agg(dtype)
    )
    return dict.fromkeys(undeclared, "string") | {
        undeclared[pos]: dtype for pos, dtype in inferred_types.collect()
    }
