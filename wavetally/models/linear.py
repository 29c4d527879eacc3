"""Compute second moments in a single pass over the data and fit ridge regressions from them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wavetally.models.batches import sum_over_batches

# A centred sum of squares below this fraction of the raw one is floating-point error, so the column counts as constant.
ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (centred sums of cross-products) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A fitted regression. ``r_squared`` is ``None`` for a constant target."""

    coefficients: np.ndarray
    intercept: float
    r_squared: float | None


def compute_moments(vectors: DataFrame, n_dims: int) -> Moments:
    """Compute the moments of a DataFrame whose only column holds vectors of length ``n_dims``."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return augmented.T @ augmented

    gram = sum_over_batches(vectors, (n_dims + 1, n_dims + 1), compute_gram_matrix)
    count = int(gram[0, 0])
    sums = gram[0, 1:]
    cross_products = gram[1:, 1:]
    mean = sums / max(count, 1)
    scatter = cross_products - np.outer(sums, mean)
    has_variance = np.diag(scatter) > ZERO_VARIANCE_TOLERANCE * np.diag(cross_products)
    return Moments(count, mean, scatter * np.outer(has_variance, has_variance))


def fit_ridge(moments: Moments, penalty: float) -> LinearModel:
    """Fit a ridge regression of the first vector element on the others. The intercept isn't penalised."""
    s_yy = moments.scatter[0, 0]
    s_xy = moments.scatter[1:, 0]
    s_xx = moments.scatter[1:, 1:]
    coefficients = np.linalg.solve(s_xx + penalty * np.eye(len(s_xy)), s_xy)
    explained_sum_squares = coefficients @ (2 * s_xy - s_xx @ coefficients)
    return LinearModel(
        coefficients,
        float(moments.mean[0] - coefficients @ moments.mean[1:]),
        float(explained_sum_squares / s_yy) if s_yy > 0 else None,
    )
