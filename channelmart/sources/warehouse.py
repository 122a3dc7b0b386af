"""Warehouse tables: Parquet folders that become visible when committed to a manifest.

A job step writes each output to a new folder and then commits one small manifest. A failed step
therefore changes nothing, writes to multiple tables are atomic, and a completed step is recorded
by its label and need not run again. Nothing is overwritten or deleted, so readers of an earlier
snapshot are unaffected.

Only one application may write to a warehouse at a time: a rename rejects a concurrent writer on
HDFS, but not on a local disk or an object store.
"""

from __future__ import annotations

import json
import logging
import posixpath
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.times import as_utc, utc_day
from channelmart.session import configure, short_lived_scratch
from channelmart.sources.folders import Folder
from channelmart.tables import STORED_TABLES, Table

log = logging.getLogger(__name__)

# Concurrent streams and stages commit from their own threads.
_PUBLISH_LOCK = threading.Lock()
# Cached version per warehouse, used as the starting point when searching for the latest manifest.
_LAST_SEEN_VERSIONS: dict[str, int] = {}

# Compact after this many appends below this size, so the folder count grows only with data volume.
_SMALL_FOLDERS, _SMALL_BYTES = 16, 64 * 2**20
_NON_EMPTY_THRESHOLD_BYTES = 8 * 2**10


class Warehouse:
    """The tables under one root folder. Only one step may write to a given table at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/manifests")

    def read(self, table: Table, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table's latest snapshot, or only ``folders``. An unwritten table is empty."""
        paths = list(
            map(self.path_of, self.folders(table) if folders is None else folders)
        )
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def read_together(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read several tables from the same snapshot, keyed by table name."""
        snapshot = self._manifest()["tables"]
        return {
            table.name: self.read(table, snapshot.get(table.name, []))
            for table in tables
        }

    def folders(self, table: Table) -> list[str]:
        """Return the folders that make up a table. Their contents are immutable."""
        return self._manifest()["tables"].get(table.name, [])

    def folders_holding(self, table: Table, files: Iterable[str]) -> list[str]:
        """The folders of a table to which values of Spark's ``_metadata.file_path`` belong."""
        paths = {
            path
            for file in map(unquote, files)
            for path in (file, posixpath.dirname(file))
        }
        return [
            f
            for f in self.folders(table)
            if Folder(self.spark, self.path_of(f)).uri in paths
        ]

    def path_of(self, folder: str) -> str:
        # External data is referenced by URI; other paths are relative so a warehouse can be moved.
        return folder if ":" in folder else f"{self.root}/{folder}"

    def is_done(self, label: str) -> bool:
        return label in self._manifest()["steps"]

    def output(self, label: str, table: Table) -> DataFrame:
        """Return the rows that a completed step appended to a table."""
        folder = self._manifest()["steps"][label].get(table.name)
        return self.read(table, [folder] if folder else [])

    def adopt(self, table: Table, *paths: str) -> None:
        """Idempotently register external Parquet data with a table, without copying it."""
        uris = [Folder(self.spark, path).uri for path in paths]
        label = f"adopt {' '.join(uris)} as {table.name}"
        if not self.is_done(label):
            with self.step(label) as step:
                step.link(table, uris)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete while no job runs."""

        def find_unreferenced(parent: str, referenced: list[str]) -> Iterator[str]:
            for name in Folder(self.spark, self.path_of(parent)).names():
                folder = f"{parent}/{name}"
                if any(path.startswith(f"{folder}/") for path in referenced):
                    yield from find_unreferenced(folder, referenced)
                elif folder not in referenced and name != "_SUCCESS":
                    yield self.path_of(folder)

        return [
            path
            for entry in self._manifest()["tables"].items()
            for path in find_unreferenced(*entry)
        ]

    @contextmanager
    def step(self, label: str, *, forget: str | None = None) -> Iterator[Step]:
        """Commit all writes in the block atomically, unless the block raises.

        Scratch tables created in the block are dropped on exit. Earlier steps whose labels start
        with ``forget`` are pruned to keep a stream's manifest small, and cannot be looked up again.
        """
        base_manifest = self._manifest()
        step = Step(self, base_manifest)
        with short_lived_scratch():
            yield step
        with _PUBLISH_LOCK:
            manifest = self._manifest()
            for name, change in step.changes.items():
                if manifest["tables"].get(name) != base_manifest["tables"].get(name):
                    raise RuntimeError(
                        f"{name} was changed while '{label}' ran; run it again"
                    )
                for section, value in change.items():
                    manifest[section][name] = value
            steps = manifest["steps"].items()
            retained_steps = {
                name: outputs
                for name, outputs in steps
                if not (forget and name.startswith(forget))
            }
            manifest |= {
                "steps": retained_steps | {label: step.appended},
                "version": manifest["version"] + 1,
            }
            self._manifests.publish_text(
                _version_file_name(manifest["version"]), json.dumps(manifest)
            )
        log.info("published: %s", label)

    def _manifest(self) -> dict:
        version = _LAST_SEEN_VERSIONS[self.root] = self._latest_version()
        manifest = (
            json.loads(self._manifests.read_text(_version_file_name(version)))
            if version
            else {}
        )
        return {
            "version": 0,
            "tables": {},
            "small": {},
            "last_ids": {},
            "steps": {},
        } | manifest

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Contiguous versions need no listing."""
        version = _LAST_SEEN_VERSIONS.get(self.root, 0)
        stride = 1
        if version and not self._manifests.has(_version_file_name(version)):
            version = 0
        while stride:
            if self._manifests.has(_version_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class Step:
    """Staged writes that have not been committed yet.

    Each write returns its rows as read back from storage. Columns outside the table schema are
    included in that result, but are not visible to readers of the table.
    """

    def __init__(self, warehouse: Warehouse, before: dict):
        self._warehouse, self._before = warehouse, before
        self._last_ids: dict[str, int | None] = dict(before["last_ids"])
        self.changes: dict[str, dict] = {}
        self.appended: dict[str, str] = {}

    def last_id(self, table: Table) -> int:
        """Return the highest assigned ID, or 0. Only external data needs a one-time scan."""
        if self._last_ids.get(table.name) is None:
            existing_df = self._warehouse.read(table, self._folders(table))
            self._last_ids[table.name] = _get_max_id(table, existing_df) or 0
        return self._last_ids[table.name]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table. An empty DataFrame leaves the table unchanged."""
        folder, written_df = self._write(table, df)
        size = self._size(folder)
        if size < _NON_EMPTY_THRESHOLD_BYTES and written_df.isEmpty():
            return written_df
        self.appended[table.name] = folder
        folders = [*self._folders(table), folder]
        small_folders = self._before["small"].get(table.name, []) + [folder] * (
            size < _SMALL_BYTES
        )
        if len(small_folders) >= _SMALL_FOLDERS:
            compacted_folder, _ = self._write(
                table, self._warehouse.read(table, small_folders).hint("rebalance")
            )
            folders = [
                *(name for name in folders if name not in small_folders),
                compacted_folder,
            ]
            small_folders = [compacted_folder] * (
                self._size(compacted_folder) < _SMALL_BYTES
            )
        self._change(
            table,
            tables=folders,
            small=small_folders,
            last_ids=self._raised_id(table, written_df),
        )
        return written_df

    def replace(
        self, table: Table, df: DataFrame, *, only: Collection[str] | None = None
    ) -> DataFrame:
        """Replace the contents of a table, or just the folders listed in ``only``.

        A table with a ``month_column`` is partitioned by month, so the next rewrite can be
        limited to the affected partitions.
        """
        folder, written_df = self._write(table, df, by_month=bool(table.month_column))
        new_folders = [folder]
        if table.month_column:
            months = Folder(df.sparkSession, self._warehouse.path_of(folder)).names(
                "month=*"
            )
            new_folders = [f"{folder}/{month}" for month in months]
        retained_folders = (
            []
            if only is None
            else [name for name in self._folders(table) if name not in only]
        )
        small_folders = [
            name
            for name in self._before["small"].get(table.name, [])
            if name in retained_folders
        ]
        self._change(
            table,
            tables=retained_folders + new_folders,
            small=small_folders,
            last_ids=self._raised_id(table, written_df),
        )
        return written_df

    def link(self, table: Table, uris: list[str]) -> None:
        """Register existing Parquet data with a table in place."""
        self._change(table, tables=self._folders(table) + uris, last_ids=None)

    def _write(
        self, table: Table, df: DataFrame, by_month: bool = False
    ) -> tuple[str, DataFrame]:
        column_types = dict(df.dtypes) | table.columns
        typed_df = df.select(
            *(F.col(name).cast(column_types[name]) for name in df.columns)
        )
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = self._warehouse.path_of(folder)
        if by_month:
            day = utc_day(table.month_column)
            with_month_df = typed_df.withColumn(
                "month", F.year(day) * 100 + F.month(day)
            )
            with_month_df.hint("rebalance", "month").write.partitionBy("month").parquet(
                path
            )
        else:
            typed_df.write.parquet(path)
        reader = df.sparkSession.read.schema(typed_df.schema)
        return folder, reader.parquet(path, recursiveFileLookup=True)

    def _change(self, table: Table, **sections: object) -> None:
        if table.name in self.changes:
            raise ValueError(f"{table.name} was already written in this step")
        self.changes[table.name] = sections

    def _folders(self, table: Table) -> list[str]:
        return self._before["tables"].get(table.name, [])

    def _size(self, folder: str) -> int:
        return Folder(self._warehouse.spark, self._warehouse.path_of(folder)).size()

    def _raised_id(self, table: Table, written_df: DataFrame) -> int | None:
        last_id = self._last_ids.get(table.name)
        return (
            None
            if last_id is None
            else max(last_id, _get_max_id(table, written_df) or 0)
        )


def run_label(job: str, run_time: datetime) -> str:
    """Build the step label for a job run, which is identified by its run time."""
    return f"{job} at {as_utc(run_time).isoformat()}"


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table, mart or log by name from the warehouse at ``root``."""
    if name not in STORED_TABLES:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(STORED_TABLES)}"
        )
    return Warehouse(spark, root).read(STORED_TABLES[name])


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_max_id(table: Table, df: DataFrame) -> int | None:
    return df.agg(F.max(table.id_column)).first()[0]
