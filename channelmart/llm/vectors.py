"""Helpers for embedding columns and their Arrow and NumPy representations within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: str = "embedding") -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the length of the longest ``embedding``."""
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dimension or 1


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, fill: float = 0.0
) -> np.ndarray:
    """Convert Arrow lists to matrix rows, padded with ``fill``, which also sets the dtype."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.full((len(lengths), width), fill)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def to_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow lists, keeping only entries selected by ``mask``, if given."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to keep its squares in float range."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
