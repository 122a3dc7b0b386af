"""Split large text files at record boundaries so that tasks can read one file in parallel.

The first pass scans fixed-size byte ranges independently; see ``borders``. A prefix scan over the
results, a few bytes per range, resolves the actual record boundary in each. The second pass reads
from boundary to boundary. No file content is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelmart.session import (
    materialize,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from channelmart.sources.borders import (
    RangeScanResult,
    RecordSyntax,
    resolve_record_boundaries,
)
from channelmart.sources.stores import Store

pickle_module_by_value(__name__)

# A large file's digest is the hash of its range digests, so changing this invalidates stored ones.
_RANGE_BYTES = 8 * 2**20
_USUAL_HEADER_BYTES = 4096

_FILE = {"file_path": pa.utf8(), "modified_at": pa.timestamp("us", "UTC")}
_STORED = {"relative_path": pa.utf8(), "size": pa.int64(), "stamp": pa.binary()}
_STRETCH = {**_FILE, **_STORED, "start": pa.int64(), "end": pa.int64()}
_OUTCOMES = pa.list_(pa.struct(dict.fromkeys(RangeScanResult._fields, pa.int64())))
_RANGES = pa.schema({**_STRETCH, "hash": pa.binary(), "outcomes": _OUTCOMES})
_CUTS = pa.schema({**_STRETCH, "digest": pa.utf8(), "part": pa.int32()})
_PARTS = pa.schema(
    {**_FILE, "digest": pa.utf8(), "part": pa.int32(), "file_text": pa.binary()}
)


def get_split_threshold_bytes() -> int:
    """Return the size in bytes above which a file should be split."""
    return _RANGE_BYTES


def compute_file_splits(
    files: DataFrame, store: Store, syntax: RecordSyntax
) -> DataFrame:
    """Return each split's ``part`` number, ``start`` and ``end`` offsets, and file ``digest``.

    Files are identified by ``file_path`` and read from the store at ``relative_path``.
    """
    step = _RANGE_BYTES
    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(step))
    ranges = files.withColumn("start", F.explode(offsets))
    ranges = ranges.withColumn("end", F.least(F.col("start") + step, "size")).select(
        *_STRETCH
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                data = b""
                with suppress(
                    FileNotFoundError
                ):  # The second pass detects deleted files.
                    data = store.read(row["relative_path"], row["start"], row["end"])
                row |= {"hash": sha256(data).digest(), "outcomes": syntax.scan(data)}
            yield pa.RecordBatch.from_pylist(rows, _RANGES)

    scanned_df = ranges.repartition(get_shuffle_partitions(ranges)).mapInArrow(
        scan_ranges, from_arrow_schema(_RANGES)
    )
    return materialize(
        scanned_df.groupBy("file_path").applyInArrow(
            _split_at_boundaries, from_arrow_schema(_CUTS)
        )
    )


def _split_at_boundaries(ranges: pa.Table) -> pa.Table:
    """Split one file at the first actual record boundary in each of its byte ranges."""
    rows = ranges.sort_by("start").to_pylist()
    scans = (
        (row["start"], [RangeScanResult(**result) for result in row["outcomes"]])
        for row in rows
    )
    boundaries = {0, *resolve_record_boundaries(scans), rows[-1]["end"]}
    metadata = rows[0] | {
        "digest": sha256(b"".join(row["hash"] for row in rows)).hexdigest()
    }
    splits = enumerate(pairwise(sorted(boundaries)))
    return pa.Table.from_pylist(
        [
            metadata | {"part": part, "start": start, "end": end}
            for part, (start, end) in splits
        ],
        _CUTS,
    )


def read_splits(splits: DataFrame, store: Store, syntax: RecordSyntax) -> DataFrame:
    """Read each split into ``file_text``, including the header, so it parses as a standalone file.

    Each split gets its own task. Its ``digest`` is null if the file changed after it was listed.
    A file without a ``stamp`` is an immutable copy and is not checked for changes.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            name, text = row["relative_path"], b""
            with suppress(FileNotFoundError):
                header = _read_header(store, name, syntax, _USUAL_HEADER_BYTES)
                text = header + store.read(
                    name, max(row["start"], len(header)), row["end"]
                )
            if row["stamp"] and [entry.stamp for entry in store.describe(name)] != [
                row["stamp"]
            ]:
                row["digest"] = None
            text = syntax.framed(text, row["start"] == 0, row["end"] == row["size"])
            yield pa.RecordBatch.from_pylist([row | {"file_text": text}], _PARTS)

    partitioned_df = splits.repartitionByRange(
        max(splits.count(), 1), "file_path", "part"
    )
    parts = partitioned_df.mapInArrow(read_partition, from_arrow_schema(_PARTS))
    return parts.withColumn("file_text", F.col("file_text").cast("string"))


def _read_header(store: Store, name: str, syntax: RecordSyntax, size: int) -> bytes:
    prefix = store.read(name, 0, size)
    header_end = syntax.header_end(prefix)
    if header_end is None and len(prefix) == size:
        return _read_header(store, name, syntax, 2 * size)
    return prefix[:header_end]
