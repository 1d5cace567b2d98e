"""Parsing of CSV lines into typed columns using each file's own header.

Headers are joined to the lines as data, so files with different column orders and counts are
parsed in a single pass, in batch or streaming mode.

Most lines are canonical and take a fast path: one whole-line regex proves that splitting on commas and casting is
exact. Only the remaining lines are validated and normalized field by field, which is several times slower.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.conversion import convert
from tripmill.functions.csv_fields import NULL_TOKENS, split_fields
from tripmill.operators.conform import REJECT_REASON_COLUMN
from tripmill.schema import RESERVED_NAMES
from tripmill.sources.csv_text import CsvText

_MONTH_DAY_PATTERN = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)(?<!02-29|02-30)|(?:0[13578]|1[02])-31)"
)
_CANONICAL_PATTERNS = {
    "bigint": r"-?\d{1,18}+(?:\.0)?",
    "double": r"-?(?:\d{1,18}+(?:\.\d*+)?+|\.\d++)",
    "timestamp_ntz": rf"[12]\d{{3}}-{_MONTH_DAY_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?",
    "string": "".join(f"(?!{re.escape(token)})" for token in NULL_TOKENS if token)
    + '[^",]++',
}

# Sentinel for a field that fails type conversion. It is a null token, so it cannot collide with a canonical value.
_INVALID_VALUE = "N/A"


def parse_headers(headers: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Add each header's lowercase column ``names`` and its ``missing`` required columns.

    To keep names unique, an unnamed column becomes ``column_<position>``, and a name that is a duplicate
    or in ``RESERVED_NAMES`` is suffixed with its position in the same way.
    """
    fields = F.coalesce(split_fields(F.lower("header_line")), F.array())

    def make_unique_name(name: Column, pos: Column) -> Column:
        needs_suffix = name.isin("", *RESERVED_NAMES) | (_index_of(fields, name) < pos)
        suffixed = F.concat_ws(
            "_", F.when(name == "", "column").otherwise(name), pos + 1
        )
        return F.when(needs_suffix, suffixed).otherwise(name)

    names = F.transform(fields, make_unique_name)
    missing = F.array_except(_string_array_literal(required), "names")
    return headers.withColumn("names", names).withColumn("missing", missing)


def parse_csv(
    text: CsvText,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each non-empty line into typed columns, or record why it was rejected.

    The result has ``source_file``, ``line_id``, the required and optional columns, ``reject_reason`` and
    ``line_text``. The last two are null for valid lines. An optional column is null in files without it.
    Write or cache the result before filtering it, or Spark will parse each line again for the filter.
    """
    types = {**required, **(optional or {})}
    headers = parse_headers(text.headers, required)
    patterns = _line_patterns(headers, types)
    type_map = F.map_from_arrays(
        _string_array_literal(types), _string_array_literal(types.values())
    )
    layouts = headers.select(
        "*",
        F.transform("names", lambda name: type_map[name]).alias("kinds"),
        F.transform(F.map_keys(type_map), lambda name: _index_of("names", name)).alias(
            "places"
        ),
        _index_of(_string_array_literal(patterns), F.col("header_line")).alias(
            "layout"
        ),
    )

    line = F.col("line_text")
    is_canonical = F.when(F.col("layout").isNull(), False)
    for layout, pattern in enumerate(patterns.values()):
        is_canonical = is_canonical.when(F.col("layout") == layout, line.rlike(pattern))
    normalized = F.transform(
        split_fields(line),
        lambda field, pos: _normalize_field(field, F.get("kinds", pos), types),
    )
    cells = F.when(is_canonical, F.split(F.replace(line, F.lit('"')), ",")).otherwise(
        normalized
    )
    reason = _reject_reason()
    return (
        text.lines.filter(line != "")
        .join(layouts, "source_file", "left")
        .withColumn("cells", cells)
        # The lambda in the reject reason excludes this projection from whole-stage codegen, which would put
        # all casts in a single method too large for the JVM to compile.
        .select(
            "source_file",
            "line_id",
            *[
                _cast_cell(index, kind).alias(name)
                for index, (name, kind) in enumerate(types.items())
            ],
            reason.alias(REJECT_REASON_COLUMN),
            F.when(reason.isNotNull(), line).alias("line_text"),
        )
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_csv`` as typed rows."""
    return parsed.filter(F.col(REJECT_REASON_COLUMN).isNull()).drop(
        REJECT_REASON_COLUMN, "line_text"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from ``parse_csv`` with their raw text and reject reason."""
    rejected = parsed.filter(F.col(REJECT_REASON_COLUMN).isNotNull())
    return rejected.select("source_file", "line_id", "line_text", REJECT_REASON_COLUMN)


def _string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return F.lit(list(values)).cast("array<string>")


def _index_of(array: Column | str, value: Column) -> Column:
    """Return the 0-based index of a value in an array, or -1 if it is not found."""
    return F.array_position(array, value).cast("int") - 1


def _line_patterns(headers: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    """Map each distinct header line to the regex for its canonical data lines."""
    names_by_header = dict(headers.select("header_line", "names").collect())
    return {
        header: _build_canonical_line_pattern(names_by_header[header], types)
        for header in sorted(names_by_header)
    }


def _build_canonical_line_pattern(
    names: Iterable[str], types: Mapping[str, str]
) -> str:
    """Build a regex for lines with these columns in which every field is empty or canonical, optionally quoted."""
    field_patterns = [_CANONICAL_PATTERNS[types.get(name, "string")] for name in names]
    return (
        r"\A"
        + ",".join(f'(?>{pattern}|"(?:{pattern})?"|)' for pattern in field_patterns)
        + r"\z"
    )


def _normalize_field(field: Column, kind: Column, types: Mapping[str, str]) -> Column:
    """Normalize a field so it casts exactly. Null tokens become empty and invalid values become ``_INVALID_VALUE``."""
    normalized = F.when(field.isin(*NULL_TOKENS), "")
    for dtype in sorted(set(types.values())):
        normalized = normalized.when(
            kind == dtype, convert(field, "string", dtype).cast("string")
        )
    return F.coalesce(normalized.otherwise(field), F.lit(_INVALID_VALUE))


def _cast_cell(index: int, kind: str) -> Column:
    cell = f"get(cells, get(places, {index}))"
    if kind == "bigint":
        return F.expr(
            f"try_cast(nullif(substring_index({cell}, '.', 1), '') AS bigint)"
        )
    return F.expr(f"try_cast(nullif({cell}, '') AS {kind})")


def _reject_reason() -> Column:
    invalid = F.filter("names", lambda _, pos: F.get("cells", pos) == _INVALID_VALUE)
    return (
        F.when(F.col("names").isNull(), "no header")
        .when(
            F.size("missing") > 0,
            F.concat(F.lit("header lacks "), F.array_join("missing", ", ")),
        )
        .when(F.col("cells").isNull(), "broken quotes")
        .when(F.size("cells") != F.size("names"), "wrong field count")
        .when(
            F.array_contains("cells", _INVALID_VALUE),
            F.concat(F.lit("bad value in "), F.array_join(invalid, ", ")),
        )
    )
