"""Classify the geometric shape of clusters.

After outliers are trimmed, a cluster's dimensionality is the number of principal axes before the
first sharp drop in variance. Standardized along those axes, each shape family has characteristic
fourth moments, regardless of size, aspect ratio and orientation. Each cluster is assigned to the
closest family.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fathomark.operators import moments
from fathomark.operators.blocks import point_blocks
from fathomark.operators.points import DIMENSIONS, assign_to_centers
from fathomark.sources.workspace import literal_table

# An axis counts as thickness if the previous axis has over this many times its variance.
_MIN_DROP_RATIO = 9.0
# Outlier thresholds: standard deviations along any one axis, and RMS radii from the mean.
_STRAY_DEVIATIONS, _STRAY_RADII = 4.5, 3.5

_SCHEMA = (
    "cluster_no int, shape string, n_dims int, n_points bigint, n_strays bigint, "
    "centre array<double>, lengths array<double>, orientation array<array<double>>, "
    "thickness double, converged boolean"
)


class _ShapeFamily(NamedTuple):
    """A shape family's names in 1, 2 and 3+ dimensions, and its statistics at unit variance."""

    names: tuple[str, str, str]
    radial_moment: float
    axis_kurtosis: float
    length: float


def _get_shape_families(d: int) -> list[_ShapeFamily]:
    """Return the shape families in `d` dimensions. The radial moment is E[r^4] / E[r^2]^2."""
    ball_factor = (d + 2) / (d + 4)
    return [
        _ShapeFamily(
            ("pair", "ring", "hollow shell"), 1, 3 * d / (d + 2), 2 * math.sqrt(d)
        ),
        _ShapeFamily(
            ("rod", "disc", "ball"),
            ball_factor * (d + 2) / d,
            3 * ball_factor,
            2 * math.sqrt(d + 2),
        ),
        _ShapeFamily(("rod", "sheet", "brick"), 1 + 0.8 / d, 1.8, math.sqrt(12)),
        # A Gaussian blob is unbounded, so its length is the width of its central 95% interval.
        _ShapeFamily(("blob", "blob", "blob"), 1 + 2 / d, 3, 3.92),
    ]


def classify_shapes(
    points: DataFrame,
    centers: Sequence[Sequence[float]],
    cols: Sequence[str] = DIMENSIONS,
    max_trims: int = 20,
) -> DataFrame:
    """Assign valid points to a small set of `centers` and classify each cluster's shape.

    Returns one row per cluster with its `shape`, `n_dims`, `centre`, `lengths` along the unit
    vectors in `orientation`, `thickness` (the largest standard deviation orthogonal to them),
    `n_points` and outlier count `n_strays`. Identical points have the shape 'point'. Outliers are
    trimmed until their count stabilizes; `converged` is false if that doesn't happen within
    `max_trims` iterations.
    """
    labelled = assign_to_centers(points.select(*cols), centers, cols)
    with point_blocks(labelled, cols, group="cluster_no") as blocks:
        total_moments = inlier_moments = blocks.fold(
            lambda _, block: moments.compute_moments(block[1]), moments.merge
        )
        converged = dict.fromkeys(inlier_moments, False)
        for _ in range(max_trims):
            previous, inlier_moments = inlier_moments, inlier_moments | blocks.fold(
                partial(_compute_inlier_moments, inlier_moments), moments.merge
            )
            converged = {
                k: moments.count(inlier_moments[k]) == moments.count(previous[k])
                for k in inlier_moments
            }
            if all(converged.values()):
                break
        fourth_moments = blocks.fold(
            partial(_compute_fourth_moments, inlier_moments), np.add
        )
    rows = [
        (
            k,
            *_describe_shape(total_moments[k], inlier_moments[k], fourth_moments[k]),
            converged[k],
        )
        for k in sorted(inlier_moments)
    ]
    return literal_table(points.sparkSession, rows, _SCHEMA)


def _standardize(
    points: np.ndarray, inlier_moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' squared z-scores along the principal axes, and an inlier mask."""
    if not moments.has_variance(inlier_moments):
        return np.zeros_like(points), np.isclose(
            points, moments.mean(inlier_moments), 1e-12, 0
        ).all(axis=1)
    variances, _, _, axes = moments.eigendecompose(
        moments.get_covariance(inlier_moments)
    )
    squared_offsets = np.square((points - moments.mean(inlier_moments)) @ axes.T)
    z_squared = squared_offsets / (variances + 1e-12 * variances[0])
    in_radius = squared_offsets.sum(axis=1) <= _STRAY_RADII**2 * variances.sum()
    return z_squared, in_radius & (z_squared.max(axis=1) <= _STRAY_DEVIATIONS**2)


def _compute_inlier_moments(
    moments_by_cluster: dict, key: int, block: tuple
) -> np.ndarray | None:
    _, is_inlier = _standardize(block[1], moments_by_cluster[key])
    return moments.compute_moments(block[1][is_inlier]) if is_inlier.any() else None


def _compute_fourth_moments(
    moments_by_cluster: dict, key: int, block: tuple
) -> np.ndarray:
    """Sum the products of the inliers' squared z-scores for each pair of principal axes."""
    z_squared, is_inlier = _standardize(block[1], moments_by_cluster[key])
    return z_squared[is_inlier].T @ z_squared[is_inlier]


def _describe_shape(
    total_moments: np.ndarray, inlier_moments: np.ndarray, fourth_moments: np.ndarray
) -> tuple:
    n_points = moments.count(total_moments)
    n_inliers = moments.count(inlier_moments)
    summary = n_points, n_points - n_inliers, moments.mean(inlier_moments).tolist()
    if not moments.has_variance(inlier_moments):
        return "point", 0, *summary, [], [], 0.0
    variances, ratios, gaps, axes = moments.eigendecompose(
        moments.get_covariance(inlier_moments)
    )
    next_variances = np.append(variances[1:], 0)
    d = int(np.argmax(variances > _MIN_DROP_RATIO * next_variances)) + 1
    fourth_moments = fourth_moments[:d, :d] / n_inliers
    # Axes with similar variance (as in a cube) have arbitrary directions, so ignore their kurtosis.
    axes_are_distinct = (gaps[:d] > 0.2 * ratios[:d]).all()

    def compute_fit_error(family: _ShapeFamily) -> float:
        kurtosis_error = math.log(fourth_moments.trace() / d / family.axis_kurtosis) / 2
        radial_error = math.log(fourth_moments.mean() / family.radial_moment)
        return math.hypot(radial_error, kurtosis_error if axes_are_distinct else 0)

    family = min(_get_shape_families(d), key=compute_fit_error)
    lengths = (np.sqrt(variances[:d]) * family.length).tolist()
    name = family.names[min(d, 3) - 1]
    return (
        name,
        d,
        *summary,
        lengths,
        axes[:d].tolist(),
        math.sqrt(next_variances[d - 1]),
    )
