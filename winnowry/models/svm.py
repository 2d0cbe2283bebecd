"""A linear support vector machine without an intercept, trained with the cutting-plane method.

See Joachims, "Training Linear SVMs in Linear Time" (2006). Each pass sums the rows that violate the margin,
which gives a cutting plane that bounds the mean hinge loss from below. The accumulated planes give the next
weights and a lower bound on the objective, so training can stop at a known optimality gap. ``LinearSVC`` has
no such bound, and takes hundreds of passes when many duplicate rows lie on the margin.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

TOLERANCE = 1e-5

_MAX_DUAL_STEPS = 10_000


def fit_svm(
    train: DataFrame,
    features: Sequence[str],
    n_rows: int,
    penalty: float,
    max_passes: int,
) -> list[float]:
    """Return the weights that minimize mean hinge loss plus ``penalty / 2`` times their squared L2 norm.

    ``train`` should be materialized and have ``n_rows`` rows with a ``label`` of 0 or 1.
    """
    signed_df = train.selectExpr(
        *(f"(2 * label - 1) * `{name}` AS x{i}" for i, name in enumerate(features))
    )
    weights = best_weights = np.zeros(len(features))
    offsets = np.zeros(1)
    slopes = np.zeros((1, len(features)))
    alpha = np.ones(1)
    best_objective = np.inf
    for _ in range(max_passes):
        plane = _margin_violation_sums(signed_df, weights) / n_rows
        offset, slope = plane[0], plane[1:]
        objective = offset - slope @ weights + penalty * (weights @ weights) / 2
        if objective < best_objective:
            best_objective, best_weights = objective, weights

        offsets = np.append(offsets, offset)
        slopes = np.vstack([slopes, slope])
        alpha = _solve_dual(offsets, slopes @ slopes.T / penalty, np.append(alpha, 0))
        weights = alpha @ slopes / penalty
        lower_bound = alpha @ offsets - penalty * (weights @ weights) / 2
        if best_objective - lower_bound <= TOLERANCE * lower_bound:
            break
    return best_weights.tolist()


def _margin_violation_sums(signed_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the count of rows with a margin below 1, followed by the sum of each column over those rows."""
    margin = " + ".join(
        f"{name} * {weight!r}D"
        for name, weight in zip(signed_df.columns, weights.tolist())
    )
    sums = (f"coalesce(sum({name}), 0)" for name in signed_df.columns)
    return np.array(
        signed_df.filter(f"{margin} < 1").selectExpr("count(*)", *sums).first(),
        dtype=float,
    )


def _solve_dual(offsets: np.ndarray, gram: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Maximize ``offsets @ alpha - alpha @ gram @ alpha / 2`` over the simplex using pairwise (SMO) updates."""
    for _ in range(_MAX_DUAL_STEPS):
        gradient = offsets - gram @ alpha
        i = gradient.argmax()
        j = np.where(alpha > 0, gradient, np.inf).argmin()
        gradient_gap = gradient[i] - gradient[j]
        if gradient_gap < TOLERANCE**2:
            break
        curvature = gram[i, i] + gram[j, j] - 2 * gram[i, j]
        step = (
            alpha[j]
            if gradient_gap >= curvature * alpha[j]
            else gradient_gap / curvature
        )
        alpha[i] += step
        alpha[j] -= step
    return alpha
