"""Logistic regression on a bounded sample, with Platt scaling for probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fathomark.llm.batches import reduce_segments

_LBFGS_HISTORY_SIZE = 6
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class SparseRows(NamedTuple):
    """Compressed sparse row (CSR) matrix with `width` columns and row boundaries in `offsets`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return reduce_segments(
            np.add, weights.take(self.columns) * self.values, self.offsets
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        weighted_values = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, weighted_values, self.width)


def fit_logistic(
    matrix: SparseRows,
    labels: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression and return (weights, bias).

    Minimises the total log loss, weighted by `sample_weight`, plus `l2_penalty / 2` times the
    squared norm of the weights and bias. The penalty applies after features are scaled to
    downweight very frequent ones. Returns zeros if the matrix has no nonzero entries.
    """
    if not matrix.values.any():
        return np.zeros(matrix.width, np.float32), 0.0
    means = matrix.weighted_sum(np.full(len(labels), 1 / len(labels)))
    scale = (means.sum() * (means + means.sum() / 1000)) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = matrix.times(params[:-1] * scale) + params[-1]
        errors = sample_weight * (sigmoid(margins) - labels)
        loss = np.sum(sample_weight * (np.logaddexp(0, margins) - labels * margins))
        gradient = np.append(matrix.weighted_sum(errors) * scale, errors.sum())
        return (
            loss + l2_penalty / 2 * _dot(params, params),
            gradient + l2_penalty * params,
        )

    solution = minimise(objective, np.zeros(matrix.width + 1))
    return (solution[:-1] * scale).astype(np.float32), float(solution[-1])


class PlattScaling(NamedTuple):
    """Platt scaling: an affine map from margins to calibrated log odds."""

    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> PlattScaling:
        """Fit to (margin, label) pairs weighted by `counts`.

        With few rows, regularisation keeps the scaling close to the identity.
        """

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scaled = np.exp(params[0]) * margins
            logits = scaled + params[1]
            errors = counts * (sigmoid(logits) - labels)
            loss = counts @ (np.logaddexp(0, logits) - labels * logits)
            return (
                loss + params @ params / 2,
                np.array([errors @ scaled, errors.sum()]) + params,
            )

        log_slope, shift = minimise(objective, np.zeros(2))
        return cls(float(np.exp(log_slope)), float(shift))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.shift)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS until the gradient is within tolerance. `objective` returns (loss, gradient)."""
    loss, gradient = objective(params)
    squared_tolerance = _TOLERANCE**2 * max(_dot(gradient, gradient), 1.0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while _dot(gradient, gradient) > squared_tolerance:
        step = -_quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        if not trial[0] < loss:
            break
        if _dot(step, grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product; BLAS would use all cores."""
    return float(np.einsum("i,i", left, right))
