"""Cumulative-link (proportional odds) regression on sparse features. See McCullagh (1980).

A single weight vector scores each row, and the probability of grade k or higher is the sigmoid of the score minus
that grade's threshold. Thresholds are parameterized as a first value plus positive gaps, so they stay ordered.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 8
# Matrix-vector products are computed in chunks so that intermediate arrays fit in the CPU cache.
_CELLS_PER_CHUNK = 8192


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        result = np.zeros(self.n_rows)
        for start in range(0, len(self.values), _CELLS_PER_CHUNK):
            chunk = slice(start, start + _CELLS_PER_CHUNK)
            np.add.at(
                result,
                self.rows[chunk],
                self.values[chunk] * weights.take(self.columns[chunk]),
            )
        return result

    def transposed(self, n_columns: int) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, n_columns)


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """Fitted model. ``grades`` is ascending, and ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return each row's tail probability P(grade >= g) for every grade g, followed by a column of zeros."""
        return _sigmoid(
            features.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
        )

    def expected_grades(self, tail_probs: np.ndarray) -> np.ndarray:
        return -np.diff(tail_probs) @ self.grades


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_columns: int,
    penalty: float,
    max_steps: int,
) -> OrdinalModel:
    """Fit by minimizing the negative log-likelihood plus the L2 regularization term ``penalty * ||weights||^2 / 2``."""
    unique_grades, grade_indices, counts = np.unique(
        grades, return_inverse=True, return_counts=True
    )
    n_thresholds = len(unique_grades) - 1
    if not n_thresholds:
        return OrdinalModel(unique_grades, np.zeros(0), np.zeros(n_columns))

    # Center the features to decouple the weights from the thresholds, which speeds up convergence.
    means = np.bincount(features.columns, features.values, n_columns) / features.n_rows

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum([params[0], *np.exp(params[1:n_thresholds])]),
            params[n_thresholds:],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        loss, grad_scores, grad_thresholds = _nll_and_gradients(
            features.times(weights) - means @ weights, thresholds, grade_indices
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            features.transposed(n_columns).times(grad_scores)
            - means * grad_scores.sum()
            + penalty * weights
        )
        return loss + penalty * weights @ weights / 2, np.concatenate(
            [grad_gaps, grad_weights]
        )

    cdf = np.cumsum(counts)[:-1] / len(grade_indices)
    init_thresholds = np.log(cdf / (1 - cdf))
    best_params = _minimize_lbfgs(
        objective,
        np.concatenate(
            [init_thresholds[:1], np.log(np.diff(init_thresholds)), np.zeros(n_columns)]
        ),
        max_steps,
    )
    thresholds, weights = unpack_params(best_params)
    return OrdinalModel(unique_grades, thresholds + means @ weights, weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _nll_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grade_indices: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and the thresholds."""
    bounds = _pad_thresholds(thresholds)
    logit_below = bounds[grade_indices] - scores
    logit_above = scores - bounds[grade_indices + 1]
    # Factor the difference of two sigmoids into three terms to avoid catastrophic cancellation.
    gap_factor = -np.expm1(logit_below + logit_above)
    loss = np.sum(
        np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above) - np.log(gap_factor)
    )
    grad_lower = _sigmoid(logit_below) + (1 / gap_factor - 1)
    grad_upper = -_sigmoid(logit_above) - (1 / gap_factor - 1)
    grad_bounds = np.bincount(grade_indices, grad_lower, len(bounds)) + np.bincount(
        grade_indices + 1, grad_upper, len(bounds)
    )
    return loss, -grad_lower - grad_upper, grad_bounds[1:-1]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(history, grad)
        if -(grad @ step) <= 1e-9 * max(loss, 1):
            break
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0] <= loss + 1e-4 * grad @ step
            ):
                step /= 2
        if step @ (grad_diff := trial[1] - grad) > 0:
            history.append((step, grad_diff))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(
    history: deque[tuple[np.ndarray, np.ndarray]], grad: np.ndarray
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
