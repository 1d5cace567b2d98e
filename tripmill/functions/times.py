"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

These functions are independent of the session time zone. Spark's ``date_trunc``, ``timestampdiff`` and
``date_format`` convert to that zone first, which gives incorrect results around daylight-saving transitions.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.columns import ColumnOrName, column, integer_divide
from tripmill.periods import Day, as_date

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(f"INTERVAL {to_micros(duration)} MICROSECOND")


def midnight_literal(day: Day | None) -> Column:
    """Return a ``timestamp_ntz`` literal for the start of a day; null for ``None``."""
    return F.lit(None if day is None else as_date(day).isoformat()).cast(
        "timestamp_ntz"
    )


def date_literal(day: Day | None) -> Column:
    """Return a date literal; null for ``None``."""
    return midnight_literal(day).cast("date")


def in_time_range(
    timestamp: ColumnOrName, start: Day | None, end: Day | None
) -> Column:
    """Return true for timestamps in ``[start, end)``, with both bounds at midnight. Supports predicate pushdown."""
    return (column(timestamp) >= midnight_literal(start)) & (
        column(timestamp) < midnight_literal(end)
    )


def between_dates(timestamp: ColumnOrName, first_day: Day, last_day: Day) -> Column:
    """Return true for timestamps from ``first_day`` through ``last_day``, inclusive."""
    return in_time_range(timestamp, first_day, as_date(last_day) + DAY)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(column(timestamp)), "month")


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as an integer partition value such as 202403, or 0 for null."""
    return F.coalesce(
        F.year(column(timestamp)) * 100 + F.month(column(timestamp)), F.lit(0)
    )


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of complete units from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), interval_literal(unit))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return whole_units_between(start, end, MICROSECOND)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of units."""
    return micros_between(start, end) / to_micros(unit)


def time_slot(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return whole_units_between(midnight_literal("0001-01-01"), timestamp, width)
