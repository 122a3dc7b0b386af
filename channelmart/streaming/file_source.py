"""A Spark streaming source of file versions, covering both new and overwritten files.

Spark's built-in file streams never reread a path, and skip empty files and certain names. Here an
offset is a journal entry, and each entry lists file versions in Parquet files (pages), one per
task. Entries are immutable, so a replayed batch consists of the same pages.

Journal directory layout:

``<number>.entry``   the path of the entry's page folder. Written last.
``<number>.done``    marks that Spark has committed everything up to this entry.
``pages/``           each version's ``relative_path``, ``modified_at``, ``size`` and ``stamp``.
``copies/<run>/``    copies of each page's files as first read, retained until their batch completes.
"""

from __future__ import annotations

import json
import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from channelmart.session import pickle_module_by_value
from channelmart.sources.stores import ENTRIES, STAGING, Entry, Store, pages

pickle_module_by_value(__name__)

FILES_PER_PAGE = 1_000

_VERSION_SCHEMA = ENTRIES.remove(ENTRIES.get_field_index("is_folder"))
_READ_FIELDS = {"entry": pa.int64(), "content": pa.binary(), "copy": pa.utf8()}
_FILE_SCHEMA = pa.schema([*_VERSION_SCHEMA, *_READ_FIELDS.items()])
_STAMP_TYPE = "S16"
_BYTES_PER_BATCH = 32 * 2**20


@dataclass(frozen=True)
class SourceSettings:
    """Source configuration, with directories given as Arrow URIs."""

    tree: str
    journal: str
    run: str = ""  # See ``Store``.
    extensions: Sequence[str] = ()
    largest: int | None = (
        None  # Files over this many bytes are copied separately, if copying is on.
    )
    copies: str | None = None  # Journal subfolder for this run's copies, if any.
    looks: bool = (
        True  # Whether the source lists the tree itself to discover new versions.
    )
    seen: Sequence[str] | None = (
        None  # Parquet paths with the stamps the consumer has ingested.
    )


class Journal:
    """A log of consecutively numbered entries. Only one process may append at a time."""

    def __init__(self, uri: str):
        self.store = Store(uri)
        self._last = 0

    def last(self) -> int:
        stride = 1
        while stride:
            if self.store.has(f"{self._last + stride}.entry"):
                self._last, stride = self._last + stride, stride * 2
            else:
                stride //= 2
        return self._last

    def last_done(self) -> int:
        newest_first = range(self.last(), 0, -1)
        return next(
            (entry for entry in newest_first if self.store.has(f"{entry}.done")), 0
        )

    def folders(self, after: int, last: int | None = None) -> dict[int, str]:
        """Return the page folder of each entry in the range ``(after, last]``."""
        entries = range(after + 1, (self.last() if last is None else last) + 1)
        return {entry: self.store.read(f"{entry}.entry").decode() for entry in entries}

    def new_folder(self) -> str:
        return f"pages/{uuid.uuid4().hex}"

    def add(self, folder: str) -> None:
        staging_path = f"{STAGING}{uuid.uuid4().hex}"
        with self.store.create(staging_path) as file:
            file.write(folder.encode())
        self.store.move(staging_path, f"{self.last() + 1}.entry")

    def mark_done(self, entry: int) -> None:
        if entry:
            self.store.create(f"{entry}.done").close()


class FileVersionSource(DataSource):
    """Streams the file versions in a journal, each with its ``entry`` and ``content``.

    Large files have a ``copy`` path, relative to the journal directory, instead of inline content.
    The only option is ``settings``, a JSON object with the fields of ``SourceSettings``.
    """

    @classmethod
    def name(cls) -> str:
        return "channelmart_file_versions"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return VersionReader(SourceSettings(**json.loads(self.options["settings"])))


class VersionReader(DataSourceStreamReader):
    """Plans micro-batches from the journal and reads their files on the executors.

    A version overwritten before its first read is lost, and the newer version is read instead.
    A version overwritten after its first read is replayed from its copy.
    """

    def __init__(self, settings: SourceSettings):
        self._settings = settings
        self._tree = Store(settings.tree, settings.run)
        self._journal = Journal(settings.journal)
        self._known: np.ndarray | None = None

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        if self._settings.looks:
            self._enter_new_versions()
        return {"entry": self._journal.last()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        store = self._journal.store
        copies_folder = self._settings.copies
        copy_paths = (file.relative_path for file in store.walk("copies"))
        existing_copies = {posixpath.basename(path): path for path in copy_paths}
        input_partitions = []
        for entry, folder in self._journal.folders(
            start["entry"], end["entry"]
        ).items():
            for page in sorted(file.relative_path for file in store.walk(folder)):
                page_hash = sha256(page.encode()).hexdigest()
                copy_path = existing_copies.get(
                    page_hash, copies_folder and f"{copies_folder}/{page_hash}"
                )
                input_partitions.append(InputPartition((entry, page, copy_path)))
        return input_partitions

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        entry, page, copy_path = partition.value
        if not copy_path:
            yield from self._files(entry, page)
            return
        store = self._journal.store
        if not store.has(copy_path):
            self._keep(
                self._files(entry, page, posixpath.dirname(copy_path)), copy_path
            )
        with store.files.open_input_stream(store.path_of(copy_path)) as file:
            yield from pa.ipc.open_stream(file)

    def commit(self, end: dict) -> None:
        self._journal.mark_done(end["entry"])

    def _files(
        self, entry: int, page: str, copies_folder: str | None = None
    ) -> Iterator[pa.RecordBatch]:
        max_inline_bytes = self._settings.largest
        rows = []
        batch_bytes = 0
        for version in _read_page(
            self._journal.store, page, "relative_path", "stamp"
        ).to_pylist():
            for file in self._tree.describe(version["relative_path"]):
                row = file._asdict() | version | {"entry": entry}
                if (
                    copies_folder is None
                    or max_inline_bytes is None
                    or file.size <= max_inline_bytes
                ):
                    rows.append(row | {"content": self._tree.read(file.relative_path)})
                    batch_bytes += file.size
                elif copy_path := self._copy_of(file, copies_folder):
                    rows.append(row | {"copy": copy_path})
            if batch_bytes > _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

    def _copy_of(self, file: Entry, folder: str) -> str | None:
        """Copy a file in chunks. If it changes mid-copy, skip it in favor of its next version."""
        tree = self._tree
        copy_path = f"{folder}/{uuid.uuid4().hex}"
        source = tree.files.open_input_stream(
            tree.path_of(file.relative_path), compression=None
        )
        with source, self._journal.store.create(copy_path) as target:
            shutil.copyfileobj(source, target, _BYTES_PER_BATCH)
        is_unchanged = [
            current.stamp for current in tree.describe(file.relative_path)
        ] == [file.stamp]
        return copy_path if is_unchanged else None

    def _keep(self, batches: Iterable[pa.RecordBatch], copy_path: str) -> None:
        store = self._journal.store
        folder = posixpath.dirname(copy_path)
        staging_path = f"{folder}/{STAGING}{uuid.uuid4().hex}"
        store.files.create_dir(store.path_of(folder))
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with store.create(staging_path) as file, pa.ipc.new_stream(
            file, _FILE_SCHEMA, options=options
        ) as writer:
            for batch in batches:
                writer.write_batch(batch)
        if not store.has(copy_path):
            store.move(staging_path, copy_path)

    def _enter_new_versions(self) -> None:
        """List the tree page by page and journal new versions, keeping only stamps in memory."""
        known_stamps = self._stamps_at_start() if self._known is None else self._known
        suffixes = (
            tuple(f".{extension}" for extension in self._settings.extensions) or ""
        )
        matching_files = (
            file for file in self._tree.walk() if file.relative_path.endswith(suffixes)
        )
        current_stamps = []

        def iter_new_versions() -> Iterator[dict]:
            for page in pages(matching_files):
                stamps = _extract_stamps(page)
                current_stamps.append(stamps)
                is_new = known_stamps.searchsorted(stamps) == known_stamps.searchsorted(
                    stamps, side="right"
                )
                yield from page.filter(is_new).to_pylist()

        store = self._journal.store
        folder = self._journal.new_folder()
        for page_number, versions in enumerate(
            batched(iter_new_versions(), FILES_PER_PAGE)
        ):
            store.files.create_dir(store.path_of(folder))
            with store.create(f"{folder}/{page_number}.parquet") as file:
                pq.write_table(pa.Table.from_pylist(versions, _VERSION_SCHEMA), file)
        if store.has(folder):
            self._journal.add(folder)
        self._known = _concat_and_sort_stamps(current_stamps)

    def _stamps_at_start(self) -> np.ndarray:
        journal = self._journal
        seen_uris = self._settings.seen
        page_folders = journal.folders(
            after=0 if seen_uris is None else journal.last_done()
        ).values()
        locations = chain(
            ((journal.store, f) for f in page_folders),
            ((Store(uri), "") for uri in seen_uris or ()),
        )
        return _concat_and_sort_stamps(
            _extract_stamps(_read_page(store, file.relative_path, "stamp"))
            for store, folder in locations
            for file in store.walk(folder)
        )


def _read_page(store: Store, path: str, *columns: str) -> pa.Table:
    with store.files.open_input_file(store.path_of(path)) as file:
        return pq.ParquetFile(file).read(columns)


def _extract_stamps(versions: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array(versions["stamp"].to_pylist(), _STAMP_TYPE)


def _concat_and_sort_stamps(stamps: Iterable[np.ndarray]) -> np.ndarray:
    return np.sort(np.concatenate([np.empty(0, _STAMP_TYPE), *stamps]))
