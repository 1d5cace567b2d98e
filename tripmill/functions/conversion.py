"""Lossless type conversions: each returns the exact value or null.

Spark's built-in casts are more lenient. They truncate 1.5 to 1, parse ``1d`` as a number and accept partial timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import FLOAT_TYPES, finite_or_null, nan_as_null
from tripmill.functions.times import MICROSECOND, interval_literal, midnight_literal

# Accepted string formats. Leading and trailing spaces are allowed.
INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})? *\z"

_WHOLE_NUMBER_PATTERN = r"\A *[+-]?\d++(?:\.0*+)? *\z"
_BIGINT_BOUND = float(2**63)


def parse_strict_integer(text: Column) -> Column:
    """Parse a string of digits with an optional sign as a bigint; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _significant_digits(number_text: Column) -> Column:
    return F.btrim(F.regexp_replace(number_text, r"[eE].*|\D", ""), F.lit("0"))


def text_to_integer(text: Column) -> Column:
    """Parse any decimal representation of a 64-bit integer, such as ``7``, ``7.0`` or ``0.7e1``."""
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(19,0)").try_cast("bigint")
    # Check the magnitude first to keep extreme exponents out of decimal arithmetic.
    in_range = F.abs(text.try_cast("double")).between(1, _BIGINT_BOUND)
    return (
        F.when(
            text.rlike(_WHOLE_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(
            in_range & (digits == _significant_digits(rounded.cast("string"))), rounded
        )
    )


def text_to_double(text: Column) -> Column:
    """Parse a decimal string, with an optional exponent, as a finite double."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def fits_double(text: Column) -> Column:
    """Return true for decimal strings within double precision: integers below 2 ** 53, or others of up to 17 digits."""
    value = text_to_double(text)
    within_precision = F.when(
        text.rlike(INTEGER_PATTERN), F.abs(value) < 2**53
    ).otherwise(F.length(_significant_digits(text)) <= 17)
    return value.isNotNull() & within_precision


def text_to_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss[.ffffff]`` string as a ``timestamp_ntz``."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def number_to_integer(number: Column) -> Column:
    """Cast a floating-point or decimal value to bigint; null if fractional or out of range."""
    truncated = number.try_cast("bigint")
    return F.when((truncated == number) & (number < _BIGINT_BOUND), truncated)


_STRING_PARSERS = {
    "bigint": text_to_integer,
    "double": text_to_double,
    "timestamp_ntz": text_to_time,
}


def convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert between two Spark types. NaN and values that the target type cannot represent become null."""
    if source_type in FLOAT_TYPES:
        value = nan_as_null(value)
    if source_type == target_type:
        return value
    if source_type == "string" and target_type in _STRING_PARSERS:
        return _STRING_PARSERS[target_type](value)
    if target_type == "bigint" and source_type.startswith((*FLOAT_TYPES, "decimal")):
        return number_to_integer(value)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # Publishers that store wall-clock times as instants encode them as UTC.
        return midnight_literal("1970-01-01") + interval_literal(
            MICROSECOND
        ) * F.unix_micros(value)
    return value.try_cast(target_type)


def is_missing(value: Column, source_type: str) -> Column:
    """Return true for null, NaN or blank strings."""
    if source_type in FLOAT_TYPES:
        return nan_as_null(value).isNull()
    if source_type == "string":
        return value.isNull() | (F.trim(value) == "")
    return value.isNull()
