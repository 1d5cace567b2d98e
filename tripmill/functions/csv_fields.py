"""Column expressions for strict parsing of CSV lines.

Spark's CSV reader repairs malformed lines by closing unterminated quotes and padding missing fields. Loads must
reject such lines and preserve their raw text, so they read lines as text and parse them with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields; null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def field_value(field: Column) -> Column:
    """Return the field's text, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~field.isin(*NULL_TOKENS), field)
