"""Partition the unit sphere into Voronoi cells using spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_ROWS_PER_BLOCK = 1024
# Allows for floating-point error in the dot products below.
_TOLERANCE = 1e-7


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, scaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def resize(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to `width`. This never increases the distance between two rows."""
    return np.pad(vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))])


@dataclass(frozen=True)
class VoronoiCells:
    """Assigns each vector to the cell whose centroid has the highest cosine similarity to it."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, n_rounds: int) -> VoronoiCells:
        """Fit centroids to a shuffled sample of unit vectors, dropping empty cells.

        The first `n_cells` vectors are used as the initial centroids.
        """
        cells = cls(sample[:n_cells])
        for _ in range(n_rounds):
            sums = np.zeros_like(cells.centres)
            for block in np.split(
                sample, range(_ROWS_PER_BLOCK, len(sample), _ROWS_PER_BLOCK)
            ):
                np.add.at(sums, (block @ cells.centres.T).argmax(axis=1), block)
            if sums.any():
                cells = cls(normalize_rows(sums[sums.any(axis=1)]))
        return cells

    @cached_property
    def _distances(self) -> np.ndarray:
        dot_products = self.centres @ self.centres.T
        squared_norms = dot_products.diagonal()
        return np.sqrt(
            np.maximum(squared_norms[:, None] + squared_norms - 2 * dot_products, 0)
        )

    def locate(
        self, unit_vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cell and a mask of cells whose boundary is within `margin`.

        Vectors in different cells lie on opposite sides of the boundary between those cells. If two
        are at most `2 * margin` apart, at least one has the other's cell set in its mask.
        """
        similarities = resize(unit_vectors, self.centres.shape[1]) @ self.centres.T
        nearest_cells = similarities.argmax(axis=1)
        similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
        return (
            nearest_cells,
            similarity_gaps <= margin * self._distances[nearest_cells] + _TOLERANCE,
        )
