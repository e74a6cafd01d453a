"""Linear models, returned as plain column expressions so that scoring needs no UDF."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps the fit stable with constant or collinear features.
_BASE_PENALTY = 1e-3
# Extra regularization, weighted as this many examples. It stabilizes small samples and decays as they grow.
_PRIOR_EXAMPLES = 5.0


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str, default: float
) -> Column:
    """Return a ridge regression estimate of ``label`` from non-null ``features``, or ``default`` for empty input.

    The weights are solved from the first and second moments, which are computed in a single aggregation.
    """
    names = [*features, label]
    products = (
        F.avg(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(names, 2)
    )
    row_count, means, products = examples.agg(
        F.count("*"), F.array(*map(F.avg, names)), F.array(*products)
    ).first()
    if not row_count:
        return F.lit(default)
    moments = np.zeros((len(names), len(names)))
    rows, columns = np.triu_indices(len(names))
    moments[rows, columns] = moments[columns, rows] = products
    covariances = moments - np.outer(means, means)
    weights = np.linalg.solve(
        covariances[:-1, :-1] + _compute_penalty(row_count) * np.eye(len(features)),
        covariances[:-1, -1],
    )
    return _linear_term(features, weights, intercept=means[-1] - weights @ means[:-1])


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit an MLlib logistic regression on non-null ``features`` and return the probability that the 0/1 ``label`` is 1."""
    row_count, positive_rate = examples.agg(F.count("*"), F.avg(label)).first()
    if not row_count or positive_rate in (0, 1):
        return F.lit(positive_rate if row_count else 0.5)
    vectors = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).alias("label"),
    )
    model = LogisticRegression(regParam=_compute_penalty(row_count), tol=1e-4).fit(
        vectors
    )
    return 1 / (
        1
        + F.exp(-_linear_term(features, model.coefficients.toArray(), model.intercept))
    )


def _compute_penalty(row_count: int) -> float:
    return _BASE_PENALTY + _PRIOR_EXAMPLES / row_count


def _linear_term(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(features, weights)),
        F.lit(float(intercept)),
    )
