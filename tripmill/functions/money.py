"""Arithmetic on monetary amounts stored as doubles.

Summing such amounts directly causes rounding errors that depend on row order. Integer cents sum
exactly in a double, so amounts are aggregated in cents and converted back at the end.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, column, nan_as_null


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents for summing. Genuine fractional cents are preserved; NaN becomes null."""
    value = column(amount)
    cents = value * 100
    rounded_cents = F.rint(cents)
    return nan_as_null(
        F.when(rounded_cents / 100 == value, rounded_cents).otherwise(cents)
    )


def nearest_cent(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    # ``round`` is slow, as it converts via decimal strings. A factor just above 100 breaks ``rint`` ties away from zero.
    return F.rint(column(amount) * math.nextafter(100, math.inf))


def to_amount(total_cents: ColumnOrName) -> Column:
    """Convert cents to an amount rounded to two decimal places."""
    return F.round(column(total_cents)) / 100


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum amounts to two decimal places, ignoring nulls and NaN; null if no values remain."""
    return to_amount(F.sum(to_cents(amount)))


def is_positive(amount: ColumnOrName) -> Column:
    """Return true for amounts above zero, and null for NaN, which Spark would treat as positive."""
    return nan_as_null(amount) > 0
