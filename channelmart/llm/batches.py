"""Working on Arrow batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 * 2**20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows with about ``size`` bytes of text, which bounds the memory of a task."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    firsts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(texts)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut into ``slices`` of their column ``text``."""
    return (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"], size)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit values in which every bit affects many others."""
    product = hashes * _ODD_MULTIPLIER
    return product ^ (product >> np.uint64(32))


class EncodedWords:
    """The whitespace-separated words of some texts, end to end, as codes into their vocabulary."""

    def __init__(self, texts: pa.Array):
        parts = pc.utf8_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
        encoded = pc.dictionary_encode(parts.flatten().filter(is_word))
        self.vocabulary: list[str] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in lower case."""
        lowered = map(str.encode, map(str.lower, self.vocabulary))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, lowered), np.uint64)[
            self.codes
        ]

    def ngram_sets(self, hashes: np.ndarray, n: int) -> list[np.ndarray]:
        """For each text, the sorted distinct hashes of its runs of ``n`` words.

        A text of fewer words is one run, and a text without words has none.
        """
        starts = sizes_to_offsets(self.counts + n - 1)
        padded = np.zeros(starts[-1] + n, np.uint64)
        padded[np.arange(len(hashes)) + self.rows * (n - 1)] = hashes
        grams = np.zeros(starts[-1], np.uint64)
        for place in range(n):
            grams = mix_hashes(grams + padded[place : place + starts[-1]])
        ends = starts[:-1] + np.maximum(self.counts - n + 1, self.counts > 0)
        return [
            _distinct(grams[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]
