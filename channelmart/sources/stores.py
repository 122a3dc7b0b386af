"""File system access for Spark tasks, with a fingerprint (``stamp``) for each file version.

Modification time alone cannot identify a version: copies preserve it and stores round it. The
fingerprint also includes the size and a timestamp that only the store can set: ctime on a mounted
file system, or the upload time on an object store. HDFS has no such timestamp.
"""

from __future__ import annotations

import os
import posixpath
import re
import stat
import time
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

from channelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

ENTRIES = pa.schema(
    {
        "relative_path": pa.utf8(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "stamp": pa.binary(),
    }
)
STAGING = ".staging-"

# Markers, checksums and uncommitted output from Spark's writers and ``write_tree``.
_IGNORED = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|\.(spark-)?staging-[0-9a-f-]+"
)
_MOUNTED = "local"
_SETTING_THEIR_OWN_TIMES = (_MOUNTED, "s3", "gcs", "abfs")
_ENTRIES_PER_PAGE = 10_000
_USUAL_LINE_BYTES = 2**16
# Clock resolution in seconds for stores with whole-second and sub-second timestamps.
_COARSE_TICK, _FINE_TICK = 2.0, 0.02


class Entry(NamedTuple):
    """A folder or file. A file's ``stamp`` is None if its metadata has not been fetched yet."""

    relative_path: str
    is_folder: bool = False
    modified_at: int | None = None
    size: int | None = None
    stamp: bytes | None = None
    settled_at: float = 0.0  # Any write after this time changes the fingerprint.


class Store:
    """A directory tree at an Arrow-supported URI. A single file is listed under its base name.

    If the store cannot reliably identify file versions, fingerprints include ``run``. Each run with
    a different value then treats all files as new and must compare them by digest.
    """

    def __init__(self, uri: str, run: str = ""):
        self.uri, self.run = uri, run
        self.files, root = FileSystem.from_uri(uri)
        is_file = self.files.get_file_info(root).is_file
        self._root, self._only_file = (
            posixpath.split(root) if is_file else (root.rstrip("/"), None)
        )

    @property
    def is_mounted(self) -> bool:
        return self.files.type_name == _MOUNTED

    @property
    def stamps_last(self) -> bool:
        """Whether an unchanged file keeps the same fingerprint across runs."""
        return not self.run or self.files.type_name in _SETTING_THEIR_OWN_TIMES

    def path_of(self, name: str) -> str:
        return f"{self._root}/{name}"

    def has(self, name: str) -> bool:
        return self.files.get_file_info(self.path_of(name)).type != FileType.NotFound

    def children(self, folder: str = "") -> Iterator[Entry]:
        """Yield the entries of a folder, or nothing if it does not exist.

        Mounted folders are listed lazily, and files after the first page are yielded without
        metadata so that other tasks can ``describe`` them. Arrow lists other folders eagerly.
        """
        if self._only_file:
            yield from self.describe(self._only_file)
        elif self.files.type_name != _MOUNTED:
            selector = FileSelector(self.path_of(folder), allow_not_found=True)
            for info in self.files.get_file_info(selector):
                if not _IGNORED.fullmatch(info.base_name):
                    yield from self._from_info(
                        posixpath.join(folder, info.base_name), info
                    )
        elif self.has(folder):
            with os.scandir(self.path_of(folder)) as entries:
                for index, child in enumerate(
                    c for c in entries if not _IGNORED.fullmatch(c.name)
                ):
                    name = posixpath.join(folder, child.name)
                    if child.is_dir() or index >= _ENTRIES_PER_PAGE:
                        yield Entry(name, child.is_dir())
                    else:
                        yield from self.describe(name)

    def describe(self, name: str) -> Iterator[Entry]:
        """Yield a file's current metadata, or nothing if it does not exist."""
        if self.files.type_name != _MOUNTED:
            yield from self._from_info(
                name, self.files.get_file_info(self.path_of(name))
            )
            return
        try:
            status = os.stat(self.path_of(name))
        except FileNotFoundError:
            return
        if stat.S_ISREG(status.st_mode):
            timestamps = status.st_mtime_ns, status.st_ctime_ns
            yield self._version(name, status.st_size, *timestamps, status.st_ino)

    def walk(self, folder: str = "") -> Iterator[Entry]:
        """Recursively yield the current metadata of every file under a folder."""
        for entry in self.children(folder):
            if entry.is_folder:
                yield from self.walk(entry.relative_path)
            else:
                yield from (
                    [entry] if entry.stamp else self.describe(entry.relative_path)
                )

    def read(self, name: str, start: int = 0, end: int | None = None) -> bytes:
        """Read a whole file, or a byte range clamped to the file size."""
        with self.files.open_input_file(self.path_of(name)) as file:
            end = file.size() if end is None else min(end, file.size())
            return file.read_at(end - start, start) if start < end else b""

    def read_lines(self, name: str, start: int, end: int) -> bytes:
        """Read the complete lines that start within a byte range."""
        with self.files.open_input_file(self.path_of(name)) as file:
            start, end = _find_next_line_start(file, start), _find_next_line_start(
                file, end
            )
            return file.read_at(end - start, start) if start < end else b""

    def create(self, name: str) -> pa.NativeFile:
        return self.files.open_output_stream(
            self.path_of(name), None, buffer_size=2**16
        )

    def move(self, name: str, destination: str) -> None:
        self.files.move(self.path_of(name), self.path_of(destination))

    def set_time(self, name: str, mtime_us: int) -> None:
        """Set a file's modification time. Has no effect unless the store is mounted."""
        if self.files.type_name == _MOUNTED:
            os.utime(self.path_of(name), ns=(mtime_us * 1_000,) * 2)

    def _from_info(self, name: str, info: FileInfo) -> Iterator[Entry]:
        if info.type == FileType.Directory:
            yield Entry(name, is_folder=True)
        elif info.is_file:
            yield self._version(name, info.size, info.mtime_ns or 0, info.mtime_ns or 0)

    def _version(
        self, name: str, size: int, mtime_ns: int, ctime_ns: int, inode: int = 0
    ) -> Entry:
        metadata = (
            self.uri,
            name,
            size,
            mtime_ns,
            ctime_ns,
            inode,
            self.stamps_last or self.run,
        )
        fingerprint = blake2b(repr(metadata).encode(), digest_size=16).digest()
        resolution = _FINE_TICK if ctime_ns % 10**9 else _COARSE_TICK
        settled_at = min(ctime_ns / 10**9, time.time()) + resolution
        return Entry(
            name, False, mtime_ns // 10**6 * 1_000, size, fingerprint, settled_at
        )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for start in range(offset - 1, file.size(), _USUAL_LINE_BYTES):
        if line_offset := file.read_at(_USUAL_LINE_BYTES, start).find(b"\n") + 1:
            return start + line_offset
    return file.size()


def batch_by_size(contents: Iterable[bytes], limit: int) -> Iterator[pa.Array]:
    """Group contents into batches, flushing each as soon as it exceeds ``limit`` bytes."""
    batch, size = [], 0
    for content in contents:
        batch.append(content)
        if (size := size + len(content)) > limit:
            yield pa.array(batch, pa.binary())
            batch, size = [], 0
    if batch:
        yield pa.array(batch, pa.binary())


def pages(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    """Yield entries as record batches of bounded size.

    Each batch is delayed until its latest ``settled_at``, so a subsequent read of a file sees every
    write covered by its fingerprint.
    """
    for page in batched(entries, _ENTRIES_PER_PAGE):
        *columns, settled_at = zip(*page, strict=True)
        time.sleep(max(max(settled_at) - time.time(), 0))
        yield pa.record_batch(columns, schema=ENTRIES)
