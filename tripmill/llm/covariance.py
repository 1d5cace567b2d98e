"""Minimum covariance determinant (MCD) estimation for any number of cohorts of any size.

The MCD estimate is the mean and covariance of the fixed-size subset of a cohort's vectors whose covariance has the
smallest determinant. It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the
vectors closest to the current estimate, re-estimate, and repeat.

Each C-step is a single aggregation over all vectors. Moments are summed per shell (a narrow bin of Mahalanobis
distance), and the new estimate combines the nearest shells, giving the last one a fractional weight. No task has to
hold a cohort's vectors in memory.
"""

import math
import warnings
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.documents import broadcast_if_small
from tripmill.llm.workers import ship_package
from tripmill.operators.ordered import top_n_per_group
from tripmill.scratch import Transform

# Number of shells per unit of log squared distance, so each shell spans about 3% in distance.
_SHELLS = 16
_ESTIMATES_SCHEMA = "cohort string, attempt int, centre array<double>, whitening array<double>, log_det double, gain double"


def fit_mcd(
    vectors: DataFrame,
    dimensions: int,
    support_fraction: float,
    step: Transform,
    max_steps: int = 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate each ``cohort``'s ``centre`` and ``whitening`` matrix from ``support_fraction`` of its ``vector`` values.

    Every covariance is regularized by adding the identity matrix, so it stays invertible when a feature is
    constant. Scale the features so that one unit is the smallest meaningful spread.

    C-steps run from two initializations (the medians, and the empirical mean and covariance), and the result with
    the smaller determinant is returned. An estimate has converged when a step reduces its log-determinant by less
    than ``tolerance``. Emits a warning if any estimate has not converged after ``max_steps``.
    """
    ship_package(vectors.sparkSession)
    single_shell = vectors.withColumns(
        {"attempt": F.lit(1), "shell": F.lit(0), "log_det": F.lit(math.inf)}
    )
    initial = _init_from_medians(vectors, dimensions).unionByName(
        _update_estimates(single_shell, dimensions, 1.0).drop("log_det", "gain")
    )
    estimates = step(
        initial.withColumns({"log_det": F.lit(math.inf), "gain": F.lit(math.inf)})
    )
    is_improving = F.col("gain") >= tolerance
    shell = F.floor(F.log(squared_mahalanobis_distance(dimensions) + 0.01) * _SHELLS)
    for _ in range(max_steps):
        binned = vectors.join(
            broadcast_if_small(estimates.filter(is_improving)), "cohort"
        ).withColumn("shell", shell)
        estimates = step(
            _update_estimates(binned, dimensions, support_fraction).unionByName(
                estimates.filter(~is_improving)
            )
        )
        if estimates.filter(is_improving).isEmpty():
            break
    else:
        warnings.warn(
            f"some covariance estimates still moved after {max_steps} steps",
            stacklevel=2,
        )
    return top_n_per_group(estimates, ["cohort"], ["log_det", "attempt"], 1).select(
        "cohort", "centre", "whitening"
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre``, given a lower triangular ``whitening``."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * dimensions + col}] * (vector[{col}] - centre[{col}])"
            for col in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    total, half = 0.0, value / 2
    for power in count(dof / 2):
        term = math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        total += term
        if power > half and term < 1e-17:
            return total


def chi_square_quantile(share: float, dof: int) -> float:
    """Compute the chi-square quantile: the squared distance that encloses ``share`` of a normal distribution."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _init_from_medians(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Initialize each cohort with identity covariance and medians approximated from histograms of bin width 0.25."""
    values = vectors.select("cohort", F.posexplode("vector").alias("axis", "value"))
    histogram = values.groupBy(
        "cohort", "axis", (F.rint(F.col("value") * 4) / 4).alias("value")
    ).count()
    axis_window = Window.partitionBy("cohort", "axis")
    reaches_median = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    upper_bins = histogram.withColumn("past_half", reaches_median).filter("past_half")
    medians = upper_bins.groupBy("cohort", "axis").agg(F.min("value").alias("value"))
    centre = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
        "centre"
    )
    initial_columns = {
        "attempt": F.lit(0),
        "whitening": F.lit(np.eye(dimensions).ravel()),
    }
    return medians.groupBy("cohort").agg(centre).withColumns(initial_columns)


def _update_estimates(
    binned: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Recompute the estimates from the ``support_fraction`` of vectors with the smallest ``shell``."""
    # Prepending a 1 makes the pairwise products yield the count, the sums and the second moments.
    factors = ["1D", *(f"vector[{axis}]" for axis in range(dimensions))]
    products = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(factors, 2)
    )
    # Grouping by the cohort column directly would stop Spark from splitting a skewed cohort in the upstream join.
    group_key = F.struct("cohort", "attempt", "log_det").alias("estimate")
    aggregated = binned.groupBy(group_key, "shell").agg(
        F.expr(f"array({products})").alias("moments")
    )
    shells = aggregated.select("estimate.*", "shell", "moments")
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    return shells.groupBy("cohort", "attempt").applyInArrow(
        lambda group: _combine_shells(group, dimensions, support_fraction, correction),
        _ESTIMATES_SCHEMA,
    )


def _combine_shells(
    shells: pa.Table, dimensions: int, support_fraction: float, correction: float
) -> pa.Table:
    sums = (
        shells["moments"].combine_chunks().flatten().to_numpy().reshape(len(shells), -1)
    )
    sums = sums[np.argsort(shells["shell"].to_numpy())]
    counts = sums[:, 0]
    weights = np.clip(
        (math.ceil(support_fraction * counts.sum()) - (np.cumsum(counts) - counts))
        / counts,
        0,
        1,
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = weights @ sums / (weights @ counts)
    moments += np.triu(moments, 1).T

    centre = moments[0, 1:]
    cholesky_factor = np.linalg.cholesky(
        correction * (moments[1:, 1:] - np.outer(centre, centre)) + np.eye(dimensions)
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "cohort": shells["cohort"][:1],
            "attempt": shells["attempt"][:1],
            "centre": [centre.tolist()],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [shells["log_det"][0].as_py() - log_det],
        }
    )
