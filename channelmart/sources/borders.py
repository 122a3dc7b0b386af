"""Find record boundaries in arbitrary byte ranges of a file.

The parser state at the start of a range is unknown; it may be inside a quoted field, for example.
Each range is scanned once per possible start state, and the preceding ranges determine which
result applies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from channelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)


class RangeScanResult(NamedTuple):
    """The offset just past a range's first record delimiter, if any, and its final parser state.

    For nested formats, the boundary is valid only if the range starts at ``needed_depth``.
    """

    border: int | None
    state: int
    needed_depth: int = 0
    depth_change: int = 0


class RecordSyntax(Protocol):
    """Defines how a file format delimits records. Every file starts in state 0."""

    def scan(self, data: bytes) -> list[RangeScanResult]:
        """Scan a byte range and return one result per possible start state."""

    def header_end(self, file_prefix: bytes) -> int | None:
        """Return the length of the header each split needs, or None if more bytes are required."""
        return 0

    def framed(self, split: bytes, is_first: bool, is_last: bool) -> bytes:
        """Add the framing that a split needs to be parsed as a standalone file."""
        return split


def resolve_record_boundaries(
    ranges: Iterable[tuple[int, Sequence[RangeScanResult]]],
) -> Iterator[int]:
    """Yield boundary offsets by tracking state and depth across ``(start, scan results)`` pairs."""
    state = depth = 0
    for start, scan_results in ranges:
        result = scan_results[state]
        if start and result.border and depth == result.needed_depth:
            yield start + result.border
        state = result.state
        depth = depth + result.depth_change


class LineSyntax(RecordSyntax):
    """Newline-delimited records."""

    def scan(self, data: bytes) -> list[RangeScanResult]:
        return [RangeScanResult(data.find(b"\n") + 1 or None, 0)]


class JsonArraySyntax(RecordSyntax):
    """A JSON array whose records are delimited by commas outside strings and nested values.

    A brace counts as two levels and a bracket as one, so only a top-level array has commas at
    depth 1. Nothing is validated here: a file is valid if and only if all its framed splits are.
    """

    _OUTSIDE, _INSIDE, _ESCAPED = range(3)
    # Prefixes that move the parser from outside a string into each state.
    _LEADS = (b"", b'"', b'"\\')
    _IS_MARK = np.isin(np.arange(256), list(b'",[]{}'))
    _LEVELS = np.bincount(list(b"[]{}"), [1, -1, 2, -2], minlength=256).astype(np.int8)
    _NO_ELEMENT = re.compile(rb"\s*+\[\s*+\]\s*+")

    def scan(self, data: bytes) -> list[RangeScanResult]:
        return [self._outcome(prefix + data, len(prefix)) for prefix in self._LEADS]

    def framed(self, split: bytes, is_first: bool, is_last: bool) -> bytes:
        prefixed = split if is_first else b"[" + split
        json_array = prefixed if is_last else prefixed[:-1] + b"]"
        # A comma needs an element on both sides; framing as an empty array would mask that error.
        return split if self._NO_ELEMENT.fullmatch(json_array) else json_array

    def _outcome(self, data: bytes, prefix_length: int) -> RangeScanResult:
        masked_data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        byte_values = np.frombuffer(masked_data, np.uint8)
        token_offsets = np.flatnonzero(self._IS_MARK[byte_values])
        tokens = byte_values[token_offsets]
        in_string = np.logical_xor.accumulate(tokens == ord('"'))
        depth_deltas = np.where(in_string, 0, self._LEVELS[tokens])
        state = self._OUTSIDE
        if in_string[-1:].any():
            state = self._ESCAPED if masked_data.endswith(b"\\") else self._INSIDE

        comma_indices = np.flatnonzero((tokens == ord(",")) & ~in_string)
        if not len(comma_indices):
            return RangeScanResult(None, state, depth_change=int(depth_deltas.sum()))
        # Only the commas with the lowest nesting depth can belong to the top-level array.
        depths = np.cumsum(depth_deltas, dtype=np.int32)[comma_indices]
        boundary = (
            int(token_offsets[comma_indices[depths.argmin()]]) + 1 - prefix_length
        )
        return RangeScanResult(
            boundary, state, 1 - int(depths.min()), int(depth_deltas.sum())
        )


class CsvSyntax(RecordSyntax):
    """CSV with a header, where a newline inside a quoted field does not end a record.

    A quote opens a quoted section only at the start of a field or directly after a closing quote.
    """

    _MAY_OPEN, _PLAIN, _INSIDE = range(3)
    # Prefixes that move the parser from the start of a field into each state.
    _LEADS = (b"", b"x", b'"')
    _QUOTED = re.compile(rb'(?:"[^"]*+")*+')
    _FIELD = _QUOTED.pattern + rb'(?!")[^,\n]*+'
    _FIELDS = re.compile(rb"(?:%b[,\n])*+" % _FIELD)
    _RECORD = re.compile(rb"(?:%b,)*+%b\n" % (_FIELD, _FIELD))
    _HEADER = re.compile(rb"(?:\r?\n)*+" + _RECORD.pattern)

    def scan(self, data: bytes) -> list[RangeScanResult]:
        return [self._outcome(prefix + data, len(prefix)) for prefix in self._LEADS]

    def header_end(self, file_prefix: bytes) -> int | None:
        header = self._HEADER.match(file_prefix)
        return header and header.end()

    def _outcome(self, data: bytes, prefix_length: int) -> RangeScanResult:
        record = self._RECORD.match(data)
        last_field_start = self._FIELDS.match(data).end()
        quoted_end = self._QUOTED.match(data, last_field_start).end()
        next_byte = data[quoted_end : quoted_end + 1]
        state = {b"": self._MAY_OPEN, b'"': self._INSIDE}.get(next_byte, self._PLAIN)
        return RangeScanResult(record and record.end() - prefix_length, state)
