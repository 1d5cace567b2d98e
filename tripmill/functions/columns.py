"""Column helpers for identifier quoting, integer division and treating NaN as null."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

FLOAT_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats it literally, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name, or return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def all_not_null(*values: ColumnOrName) -> Column:
    """Return a condition that is true when all values are non-null."""
    return reduce(operator.and_, (column(value).isNotNull() for value in values))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact integer quotient of integers or intervals, avoiding the cast to double that ``/`` makes."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark otherwise sorts NaN above all numbers and propagates it through sums."""
    return F.nanvl(column(value), F.lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    col = column(value)
    return F.when(F.abs(col) < math.inf, col)


def log_scale(value: ColumnOrName) -> Column:
    """Apply ``asinh`` to finite values. It is logarithmic for large values but also defined for zero and negatives."""
    col = column(value)
    # Spark's asinh squares its input, which can overflow, and suffers catastrophic cancellation for large negatives.
    return F.signum(finite_or_null(col)) * F.asinh(F.least(F.abs(col), F.lit(1e150)))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [quoted(name) for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    return df.replace({math.nan: None}, subset=float_cols) if float_cols else df
