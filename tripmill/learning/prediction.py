"""Trip duration and tipping prediction from zone, time and distance features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.columns import all_not_null, nan_as_null
from tripmill.functions.money import is_positive
from tripmill.functions.times import midnight_literal
from tripmill.learning.additive import AdditiveModel
from tripmill.learning.features import (
    PLAUSIBLE_MINUTES,
    distance_band,
    has_plausible_distance,
    is_weekend,
    log_miles,
    trip_minutes,
)
from tripmill.periods import Day
from tripmill.schema import CARD_PAYMENT, PICKUP, ROUTE
from tripmill.scratch import materialize

# Longer trips are faster, so duration scales roughly with this power of distance. The distance band
# coefficients correct for differences between bands; this exponent only sets the slope within a band.
_DISTANCE_POWER = 0.7

# Predicted tip probabilities are clamped to at least this far from 0 and 1.
_MIN_PROBABILITY = 0.001


def predict_durations(trips: DataFrame, cutoff: Day) -> DataFrame:
    """Train on plausible trips before ``cutoff`` and predict durations for those on or after it.

    The model is fitted to log duration, which makes effects multiplicative and limits the influence of slow
    outliers. It uses only distance, zones and pick-up time as features.
    """
    derived_features = {
        "hour": F.hour(PICKUP),
        "weekend": is_weekend(),
        "distance_band": distance_band(2),
    }
    categorical_cols = [*ROUTE, *derived_features]
    valid_trips = trips.filter(
        has_plausible_distance() & trip_minutes().between(*PLAUSIBLE_MINUTES)
    )
    train_df, test_df = _train_test_split(
        valid_trips.withColumns({**derived_features, "actual_minutes": trip_minutes()}),
        cutoff,
    )

    distance_term = _DISTANCE_POWER * log_miles()
    aggregated_trips = train_df.groupBy(categorical_cols).agg(
        F.avg(F.log("actual_minutes") - distance_term).alias("label"),
        F.count("*").alias("trips"),
    )
    model = AdditiveModel.fit(
        materialize(aggregated_trips),
        categorical_cols,
        LinearRegression,
        penalty_trips=5,
    )
    predicted_minutes = _clamp(
        F.exp(model.prediction() + distance_term), *PLAUSIBLE_MINUTES
    )
    return test_df.select(
        "row_id", "actual_minutes", predicted_minutes.alias("predicted_minutes")
    )


def predict_tipping(trips: DataFrame, cutoff: Day) -> DataFrame:
    """Train on card trips before ``cutoff`` and predict the tip probability for those on or after it.

    Cash tips aren't recorded, so only card trips are used. The tip and total are excluded from the features.
    """
    derived_features = {
        "hour": F.hour(PICKUP),
        "distance_band": distance_band(2),
        "congested": is_positive("congestion_surcharge"),
    }
    categorical_cols = ["pulocationid", "vendorid", "ratecodeid", *derived_features]
    valid_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT)
        & all_not_null(nan_as_null("tip_amount"))
    )
    train_df, test_df = _train_test_split(
        valid_trips.withColumns(
            {**derived_features, "tipped": is_positive("tip_amount")}
        ),
        cutoff,
    )

    aggregated_trips = train_df.groupBy(
        *categorical_cols, F.col("tipped").cast("double").alias("label")
    ).agg(F.count("*").alias("trips"))
    model = AdditiveModel.fit(
        materialize(aggregated_trips),
        categorical_cols,
        LogisticRegression,
        penalty_trips=2,
    )
    probability = _clamp(
        1 / (1 + F.exp(-model.prediction())), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return test_df.select("row_id", "tipped", probability.alias("tip_probability"))


def _train_test_split(trips: DataFrame, cutoff: Day) -> tuple[DataFrame, DataFrame]:
    return trips.filter(F.col(PICKUP) < midnight_literal(cutoff)), trips.filter(
        F.col(PICKUP) >= midnight_literal(cutoff)
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
