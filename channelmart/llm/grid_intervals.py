"""Task-local similarity join over intervals of vectors sorted in grid order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from channelmart.llm.vectors import rescale_rows, normalize_rows

_LEAF_VECTORS = 768
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Grid:
    """A grid on orthonormal ``axes``; cell width is the distance at the cosine ``threshold``."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 * (1 - self.threshold + _ROUNDING_TOLERANCE))

    def interval(self, start: int, vectors: np.ndarray) -> Interval:
        """Create an interval for ``vectors``, which begin at offset ``start`` in grid order."""
        unit_vectors = normalize_rows(vectors)
        return Interval(
            self, start, rescale_rows(vectors), unit_vectors, unit_vectors @ self.axes
        )


@dataclass(frozen=True, eq=False)
class Interval:
    """A contiguous range of sorted vectors, with their normalized and projected forms."""

    grid: Grid
    start: int
    vectors: np.ndarray
    units: np.ndarray
    coordinates: np.ndarray

    def __len__(self) -> int:
        return len(self.vectors)

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.coordinates.min(axis=0), self.coordinates.max(axis=0)

    @cached_property
    def halves(self) -> tuple[Interval, ...]:
        """The two child intervals, or an empty tuple for a leaf.

        Splits at a cell boundary on the first axis that has one away from the interval's ends.
        Splitting inside a cluster would extend each child's bounding box to the adjacent cluster.
        """
        if len(self) <= _LEAF_VECTORS:
            return ()
        splits = np.arange(len(self) // 8, len(self) - len(self) // 8)
        cells = np.floor(self.coordinates / self.grid.epsilon)
        shared_axes = np.logical_and.accumulate(
            cells[splits] == cells[splits - 1], axis=1
        ).sum(axis=1)
        split = splits[np.lexsort((np.abs(splits - len(self) // 2), shared_axes))[0]]
        return self._part(slice(0, split)), self._part(slice(split, None))

    @cached_property
    def lifted(self) -> tuple[np.ndarray, np.ndarray]:
        """Augmented matrices whose product gives half the pairwise squared projected distances."""
        points = self.coordinates
        ones = np.ones(len(self))
        half_sq_norms = np.vecdot(points, points) / 2
        rows = np.column_stack([-points, half_sq_norms, ones])
        columns = np.vstack([points.T, ones, half_sq_norms])
        return rows.astype(np.float32), columns.astype(np.float32)

    def _part(self, rows: slice) -> Interval:
        matrices = (self.vectors, self.units, self.coordinates)
        return Interval(
            self.grid, self.start + rows.start, *(matrix[rows] for matrix in matrices)
        )


def find_candidate_leaf_pairs(
    left: Interval, right: Interval
) -> Iterator[tuple[Interval, Interval]]:
    """Yield leaf pairs where a vector in ``left`` may link to a later vector in ``right``."""
    if left.start >= right.start + len(right):
        return
    (left_low, left_high), (right_low, right_high) = left.box, right.box
    gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
    if gaps @ gaps > left.grid.epsilon**2:
        return
    if not (left.halves or right.halves):
        yield left, right
        return
    for child_pair in product(left.halves or [left], right.halves or [right]):
        yield from find_candidate_leaf_pairs(*child_pair)


def find_leaf_links(left: Interval, right: Interval) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of linked pairs, rechecking borderline ones on unnormalized vectors."""
    threshold = left.grid.threshold
    rows, columns = _prefilter_by_distance(left, right)
    cosines = (left.units[rows] @ right.units[columns].T).ravel()
    candidates = np.flatnonzero(cosines >= threshold - _ROUNDING_TOLERANCE)
    left_idx = rows[candidates // len(columns)]
    right_idx = columns[candidates % len(columns)]
    is_linked = left.start + left_idx < right.start + right_idx
    borderline = np.flatnonzero(
        is_linked & (cosines[candidates] < threshold + _ROUNDING_TOLERANCE)
    )
    if len(borderline):
        a = left.vectors[left_idx[borderline]]
        b = right.vectors[right_idx[borderline]]
        norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        is_linked[borderline] = (a * b).sum(axis=1) / norm_products >= threshold
    return left.start + left_idx[is_linked], right.start + right_idx[is_linked]


def _prefilter_by_distance(
    left: Interval, right: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's row indices within projected distance epsilon of a row in the other.

    The projected distance is a lower bound on the true distance. It is computed in single
    precision with a tolerance above the worst-case rounding error, so there are no false negatives.
    """
    left_matrix = left.lifted[0]
    right_matrix = right.lifted[1]
    cutoff = left.grid.epsilon**2 / 2 + 4 * len(right_matrix) * float(
        np.finfo(np.float32).eps
    )
    is_near = left_matrix @ right_matrix <= cutoff
    rows = np.flatnonzero(is_near.any(axis=1))
    return rows, np.flatnonzero(is_near[rows].any(axis=0))
