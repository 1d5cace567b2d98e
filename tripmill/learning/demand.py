"""Daily pick-up demand forecasts per zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null
from tripmill.functions.times import DAY, date_literal, midnight_literal
from tripmill.periods import Day, as_date
from tripmill.schema import PICKUP
from tripmill.scratch import materialize

# Half-life of the exponential decay used to weight historical days.
_HALF_LIFE_DAYS = 56

# Zone and citywide weekly seasonality have equal weight when a zone is expected to have this many trips on a weekday.
_SEASONALITY_PRIOR_TRIPS = 10.0


def forecast_zone_demand(trips: DataFrame, start: Day, days: int) -> DataFrame:
    """Return forecast and actual pick-ups for ``days`` days from ``start``, for every zone with earlier trips.

    A forecast is the product of the typical citywide volume on that weekday, the zone's share of trips and the
    zone's seasonal factor for that weekday. All three give more weight to recent days.
    """
    daily_counts = materialize(
        trips.filter(
            all_not_null("pulocationid")
            & (F.col(PICKUP) < midnight_literal(as_date(start) + days * DAY))
        )
        .groupBy("pulocationid", F.to_date(PICKUP).alias("day"))
        .agg(F.count("*").alias("trips"))
    )
    history = daily_counts.filter(F.col("day") < date_literal(start))
    age_days = F.datediff(date_literal(history.agg(F.max("day")).first()[0]), "day")
    history = history.withColumns(
        {"weekday": F.weekday("day"), "weight": F.pow(0.5, age_days / _HALF_LIFE_DAYS)}
    )

    zone_weekday_totals = history.groupBy("pulocationid", "weekday").agg(
        F.expr("sum(weight * trips)").alias("zone_trips")
    )
    city_total = zone_weekday_totals.agg(F.sum("zone_trips")).scalar()
    zone_shares = zone_weekday_totals.groupBy("pulocationid").agg(
        (F.sum("zone_trips") / city_total).alias("share")
    )
    horizon = F.lit([as_date(start) + offset * DAY for offset in range(days)])
    seasonal_factor = (F.zeroifnull("zone_trips") + _SEASONALITY_PRIOR_TRIPS) / (
        F.col("share") * F.col("city_trips") + _SEASONALITY_PRIOR_TRIPS
    )
    return (
        zone_shares.withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.weekday("day"))
        .join(zone_weekday_totals, ["pulocationid", "weekday"], "left")
        .join(_aggregate_city_weekdays(history), "weekday", "left")
        .join(daily_counts, ["pulocationid", "day"], "left")
        .select(
            "pulocationid",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull(
                F.col("usual_volume") * F.col("share") * seasonal_factor
            ).alias("forecast_trips"),
        )
    )


def _aggregate_city_weekdays(history: DataFrame) -> DataFrame:
    """Return the citywide weighted trip count and typical daily volume per weekday.

    Each day is also weighted by its trip count, so days left almost empty by a missing file have negligible effect.
    """
    city_daily_counts = history.groupBy("day", "weekday", "weight").agg(
        F.sum("trips").alias("trips")
    )
    weighted_trips = F.col("weight") * F.col("trips")
    return city_daily_counts.groupBy("weekday").agg(
        F.sum(weighted_trips).alias("city_trips"),
        F.try_divide(
            F.sum(weighted_trips * F.col("trips")), F.sum(weighted_trips)
        ).alias("usual_volume"),
    )
