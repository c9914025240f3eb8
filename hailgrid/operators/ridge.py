"""L2-regularised linear and logistic regression for a few dozen features."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, exp, lit

_MAX_ITERATIONS = 30
_MAX_STEP_SIZE = 4.0
_CONVERGENCE_TOLERANCE = 0.01


def _compute_partial_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the Gram matrix of one partition, flattened to ``(position, product)`` rows."""
    matrices = (
        batch[0].flatten().to_numpy().reshape(len(batch), -1) for batch in batches
    )
    flat_gram = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
    yield pa.record_batch({"position": np.arange(len(flat_gram)), "product": flat_gram})


def fit_ridge_regression(
    df: DataFrame,
    features: Column,
    label: Column,
    penalty: float,
    prior_strength: float = 0,
) -> list[float]:
    """Fit weights for the ``features`` array, minimising mean squared error plus ``penalty`` times the squared L2 norm.

    ``prior_strength`` is a number of pseudo-observations that shrink each weight toward 0, so its effect decreases
    as the row count grows. Empty input returns an empty list.

    The normal equations are aggregated on the executors, and only their sums are collected. This is several times
    faster than MLlib, which builds a vector object per row and scans the data twice.
    """
    examples = df.select(
        concat(array(lit(1.0), label), features).cast("array<double>").alias("example")
    )
    gram_df = (
        examples.mapInArrow(
            _compute_partial_gram_matrix, "position long, product double"
        )
        .groupBy("position")
        .sum("product")
    )
    flat_gram = np.array([total for _, total in sorted(gram_df.collect())])
    if len(flat_gram) == 0 or flat_gram[0] == 0:
        return []
    moments = flat_gram.reshape(math.isqrt(len(flat_gram)), -1) / flat_gram[0]
    penalty_matrix = np.diag(
        penalty + prior_strength / flat_gram[0] * moments.diagonal()[2:]
    )
    return np.linalg.lstsq(moments[2:, 2:] + penalty_matrix, moments[2:, 1])[0].tolist()


def predict_probability(
    base_log_odds: Column, features: Sequence[Column], weights: Sequence[float]
) -> Column:
    """Add the weighted ``features`` to ``base_log_odds`` and apply the sigmoid to get a probability."""
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        base_log_odds,
    )
    return 1 / (1 + exp(-log_odds))


def fit_logistic_regression(
    df: DataFrame,
    base_log_odds: Column,
    features: Sequence[Column],
    label: Column,
    penalty: float,
) -> list[float]:
    """Fit ``predict_probability`` weights, minimising total log loss plus ``penalty / 2`` times the squared L2 norm.

    The penalty does not scale with the row count, so small inputs give weights near 0 and empty input gives
    weights of exactly 0. Uses Newton's method, with one aggregation per iteration.
    """
    num_features = len(features)
    weights = np.zeros(num_features)
    upper_indices = np.triu_indices(num_features)
    for _ in range(_MAX_ITERATIONS):
        scored_df = df.select(
            array(*features),
            label.cast("double"),
            predict_probability(base_log_odds, features, weights.tolist()),
        )
        x, y, p = col("x"), col("y"), col("p")
        terms = [(p - y) * x[i] for i in range(num_features)]
        terms += [
            p * (1 - p) * x[i] * x[j] for i, j in np.transpose(upper_indices).tolist()
        ]
        sums = np.array(
            [
                total or 0.0
                for total in scored_df.toDF("x", "y", "p")
                .agg(*map(F.sum, terms))
                .first()
            ]
        )
        hessian = np.zeros((num_features, num_features))
        hessian[upper_indices] = hessian.T[upper_indices] = sums[num_features:]
        step = np.linalg.solve(
            hessian + penalty * np.eye(num_features),
            sums[:num_features] + penalty * weights,
        )
        weights -= step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights.tolist()
