"""Tariff estimation from metered fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import finite_or_null
from tripmill.learning.features import (
    PLAUSIBLE_MINUTES,
    has_plausible_distance,
    trip_minutes,
)
from tripmill.schema import METERED_RATE, PICKUP

# Distance and duration are treated as collinear if 1 - r**2 between them is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    all_trips: DataFrame, min_trips: int = 30, max_miles: float = 50.0
) -> DataFrame:
    """Return the least-squares base fare, per-mile rate, per-minute rate and RMSE for each service and year.

    Each group's means and covariances are aggregated in a single pass and used to solve the normal equations. All
    four results are null if distance and duration are collinear or either is constant.
    """
    metered_trips = (
        all_trips.filter(
            (F.col("ratecodeid") == METERED_RATE) & has_plausible_distance(max_miles)
        )
        .select(
            "service",
            F.year(PICKUP).cast("bigint").alias("pickup_year"),
            finite_or_null("fare_amount").alias("fare"),
            F.col("trip_distance").alias("miles"),
            trip_minutes().alias("minutes"),
        )
        .filter((F.col("fare") > 0) & F.col("minutes").between(*PLAUSIBLE_MINUTES))
    )
    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_fare_miles = F.covar_pop("fare", "miles")
    cov_fare_minutes = F.covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_solvable = (
        _is_non_constant("miles")
        & _is_non_constant("minutes")
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes)
    )
    per_mile = F.when(
        is_solvable,
        F.try_divide(
            cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes,
            determinant,
        ),
    )
    per_minute = F.when(
        is_solvable,
        F.try_divide(
            cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes,
            determinant,
        ),
    )
    residual_variance = (
        F.var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        metered_trips.groupBy("service", "pickup_year")
        .agg(
            F.count("*").alias("trip_count"),
            (
                F.avg("fare")
                - per_mile * F.avg("miles")
                - per_minute * F.avg("minutes")
            ).alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.sqrt(F.when(residual_variance < 0, 0).otherwise(residual_variance)).alias(
                "rmse"
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
    )


def _is_non_constant(col_name: str) -> Column:
    """Check whether a column varies using min and max, as the computed variance of a constant can exceed zero."""
    return F.min(col_name) < F.max(col_name)
