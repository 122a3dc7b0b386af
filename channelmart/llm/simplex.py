"""The n-simplex projection, which bounds pairwise distances using distances to a few pivots.

The pivots span a base simplex. Each point projects to an apex over that base: its coordinates
within the base, and its height above it. Placing two apexes on the same side of the base gives a
lower bound on the true distance, and placing them on opposite sides gives an upper bound.

See Connor, Vadicamo and Rabitti, "High-dimensional simplexes for supermetric search", 2017.
"""

from __future__ import annotations

import numpy as np

# Minimum squared height of a new pivot, as a fraction of the longest squared edge. Anything
# smaller would make the base nearly degenerate and amplify rounding errors.
_DEGENERACY_THRESHOLD = 1e-4
# Bounds are widened by this fraction of their squared-length terms, well above rounding error.
_BOUND_TOLERANCE = 1e-3


def to_exact_dtype(points: np.ndarray) -> np.ndarray:
    """Return integer points in a dtype in which the sum of two squared distances cannot overflow."""
    max_abs = max(int(points.max(initial=0)), -int(points.min(initial=0)))
    fits_int64 = 2 * points.shape[-1] * (2 * max_abs) ** 2 < 2**63
    return points if fits_int64 else points.astype(object)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared distances, row-wise or to one point. Both inputs need ``to_exact_dtype``."""
    differences = points - others
    return (differences * differences).sum(axis=-1)


class Simplex:
    """A base simplex of at most ``size`` integer pivots, chosen greedily by largest residual."""

    def __init__(self, candidates: np.ndarray, size: int):
        edges = (to_exact_dtype(candidates) - to_exact_dtype(candidates)[0]).astype(
            float
        )
        self._longest = (edges**2).sum(axis=1).max()
        pivot_indices = [0]
        basis = []
        residuals = edges.copy()
        while len(pivot_indices) < size:
            squared_heights = (residuals**2).sum(axis=1)
            next_pivot = int(squared_heights.argmax())
            if squared_heights[next_pivot] <= _DEGENERACY_THRESHOLD * self._longest:
                break
            pivot_indices.append(next_pivot)
            basis.append(residuals[next_pivot] / np.sqrt(squared_heights[next_pivot]))
            residuals -= np.outer(residuals @ basis[-1], basis[-1])
        self.pivots = to_exact_dtype(candidates[pivot_indices])
        vertices = edges[pivot_indices[1:]] @ np.reshape(basis, (-1, edges.shape[1])).T
        self._from_products = np.linalg.inv(vertices).T

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's base coordinates and then its height, using only pivot distances."""
        points = to_exact_dtype(points)
        distances = np.column_stack(
            [squared_distances(points, pivot) for pivot in self.pivots]
        )
        squared_edges = squared_distances(self.pivots[1:], self.pivots[0])
        # By the law of cosines, these are the inner products with the edges from the first pivot.
        inner_products = (distances[:, :1] + squared_edges - distances[:, 1:]).astype(
            float
        ) / 2
        base_coords = inner_products @ self._from_products
        squared_heights = distances[:, 0].astype(float) - (base_coords**2).sum(axis=1)
        return np.column_stack([base_coords, np.sqrt(squared_heights.clip(min=0))])

    def bounds(
        self, apexes: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise squared distances between two point sets."""
        squared_norms = (apexes**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
        midpoint = squared_norms - 2 * apexes[:, :-1] @ others[:, :-1].T
        margin = 2 * np.outer(apexes[:, -1], others[:, -1]) + _BOUND_TOLERANCE * (
            squared_norms + self._longest
        )
        return midpoint - margin, midpoint + margin


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, breaking ties by lowest index.

    The centroid with the smallest upper bound is evaluated first. The others are pruned if their
    lower bound exceeds the best distance so far.
    """
    points = to_exact_dtype(points)
    centroids = to_exact_dtype(centroids)
    initial = upper.argmin(axis=1)
    nearest = initial.copy()
    min_dists = squared_distances(points, centroids[initial])
    for index, centroid in enumerate(centroids):
        rows = np.flatnonzero(
            (lower[:, index] <= min_dists.astype(float)) & (initial != index)
        )
        dists = squared_distances(points[rows], centroid)
        is_better = (dists < min_dists[rows]) | (
            (dists == min_dists[rows]) & (index < nearest[rows])
        )
        nearest[rows[is_better]], min_dists[rows[is_better]] = index, dists[is_better]
    return nearest, min_dists
