"""Feature expressions shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.times import MINUTE, elapsed
from tripmill.schema import DROPOFF, IMPLAUSIBLE_MILES, PICKUP

# Durations outside this range of minutes are treated as clock errors.
PLAUSIBLE_MINUTES = (1, 180)


def trip_minutes() -> Column:
    """Return a trip's wall-clock duration in minutes."""
    return elapsed(PICKUP, DROPOFF, MINUTE)


def has_plausible_distance(max_miles: float = IMPLAUSIBLE_MILES) -> Column:
    """Return true for distances strictly between zero and ``max_miles``."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_miles)


def log_miles() -> Column:
    """Return the natural logarithm of the trip distance; null if the distance is implausible."""
    return F.when(has_plausible_distance(), F.log("trip_distance"))


def distance_band(bands_per_log_unit: int) -> Column:
    """Return the log-scale bin index of the trip distance; null if the distance is implausible."""
    return F.floor(log_miles() * bands_per_log_unit)


def is_weekend() -> Column:
    """Return true for pick-ups on Saturday or Sunday."""
    return F.weekday(PICKUP) >= 5
