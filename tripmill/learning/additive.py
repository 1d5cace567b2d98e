"""Additive models that predict by summing one coefficient per categorical feature.

Training data is pre-aggregated: trips with identical features become one weighted row. The trips are therefore
scanned once, and the cost of an optimiser iteration does not grow with the trip count.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fit has converged when an iteration reduces the loss by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and coefficients (``effects``) for the feature-hashed columns in ``categories``.

    An unseen value contributes nothing unless its hash collides with a seen value's. More buckets reduce collisions.
    """

    categories: Sequence[str]
    intercept: float = 0.0
    effects: Sequence[float] = (0.0,)

    @classmethod
    def fit(
        cls,
        aggregated_trips: DataFrame,
        categories: Sequence[str],
        estimator_cls: type[LinearRegression | LogisticRegression],
        penalty_trips: float,
        num_buckets: int = 2**14,
        max_iterations: int = 25,
    ) -> AdditiveModel:
        """Fit the model to the ``label`` column, weighting rows by ``trips``.

        A ridge penalty equivalent to ``penalty_trips`` trips shrinks the coefficients of rare values towards zero.
        Features are hashed into ``num_buckets`` buckets, which fixes the model size regardless of cardinality. Logs a
        warning if the fit has not converged after ``max_iterations``; a much higher limit makes it sensitive to row order.
        """
        total_trips = aggregated_trips.agg(F.sum("trips")).first()[0]
        if not total_trips:
            return cls(categories)
        hashing_tf = HashingTF(
            numFeatures=num_buckets, inputCol="terms", outputCol="features"
        )
        train_df = hashing_tf.transform(
            aggregated_trips.select(
                _hash_features(categories).alias("terms"), "label", "trips"
            )
        )
        model = estimator_cls(
            weightCol="trips",
            regParam=penalty_trips / total_trips,
            standardization=False,
            maxIter=max_iterations,
        ).fit(train_df)
        losses = model.summary.objectiveHistory
        if (
            len(losses) > max_iterations
            and losses[-1] < (1 - _CONVERGENCE_TOLERANCE) * losses[-2]
        ):
            logger.warning(
                "The fit of %s had not settled after %d iterations",
                ", ".join(categories),
                max_iterations,
            )
        return cls(categories, model.intercept, model.coefficients.toArray().tolist())

    def prediction(self) -> Column:
        """Return the linear predictor as a native column expression. For a logistic model this is the log-odds."""
        coefficients = F.from_json(F.lit(json.dumps(self.effects)), "array<double>")

        def add_coefficient(acc: Column, term: Column) -> Column:
            # ``hash`` is the same Murmur3 function that HashingTF uses to assign buckets.
            return acc + coefficients[F.pmod(F.hash(term), F.lit(len(self.effects)))]

        return F.aggregate(
            _hash_features(self.categories), F.lit(self.intercept), add_coefficient
        )


def _hash_features(categories: Sequence[str]) -> Column:
    return F.array(
        *[F.xxhash64(F.lit(name), F.col(name).cast("bigint")) for name in categories]
    )
