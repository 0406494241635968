"""Mergeable means and covariances of blocks of points, and their principal axes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Spectrum(NamedTuple):
    """Principal components by descending eigenvalue: the variance, explained variance ratio, gap to
    the nearest other ratio, and unit eigenvector with its largest-magnitude entry positive.
    """

    variances: np.ndarray
    ratios: np.ndarray
    gaps: np.ndarray
    axes: np.ndarray


def compute_moments(points: np.ndarray) -> np.ndarray:
    """Return the points' count, mean, min and max as rows, followed by their covariance matrix."""
    mean = points.mean(axis=0)
    centered = points - mean
    count = np.full_like(mean, len(points))
    covariance = centered.T @ centered / len(points)
    return np.vstack([count, mean, points.min(axis=0), points.max(axis=0), covariance])


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which is stable far from zero."""
    weight_b = count(b) / (count(a) + count(b))
    delta = mean(b) - mean(a)
    covariance = (1 - weight_b) * (
        get_covariance(a) + weight_b * np.outer(delta, delta)
    ) + weight_b * get_covariance(b)
    bounds = np.minimum(a[2], b[2]), np.maximum(a[3], b[3])
    return np.vstack([a[0] + b[0], mean(a) + weight_b * delta, *bounds, covariance])


def count(moments: np.ndarray) -> int:
    return int(moments[0, 0])


def mean(moments: np.ndarray) -> np.ndarray:
    return moments[1]


def has_variance(moments: np.ndarray) -> bool:
    """Return True unless all points are identical."""
    return bool((moments[2] != moments[3]).any())


def get_covariance(moments: np.ndarray) -> np.ndarray:
    return moments[4:]


def eigendecompose(covariances: np.ndarray) -> Spectrum:
    """Compute the spectrum of a covariance matrix, or of each matrix in a batch."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(np.isfinite(covariances), covariances, 0)
    )
    variances = np.maximum(eigenvalues[..., ::-1], 0)
    axes = eigenvectors.swapaxes(-1, -2)[..., ::-1, :]
    ratios = variances / np.maximum(
        variances.sum(axis=-1, keepdims=True), np.finfo(float).tiny
    )
    ratio_gaps = -np.diff(ratios, prepend=np.inf, append=-np.inf)
    # Treat entries that differ only by rounding error as tied; the first determines the sign.
    max_abs_idx = (
        np.abs(axes) >= np.abs(axes).max(axis=-1, keepdims=True) - 1e-12
    ).argmax(axis=-1)
    axes = (
        axes * np.sign(np.take_along_axis(axes, max_abs_idx[..., None], axis=-1)) + 0.0
    )
    return Spectrum(
        variances, ratios, np.minimum(ratio_gaps[..., :-1], ratio_gaps[..., 1:]), axes
    )
