"""A Spark writer for directory trees in which each row specifies its output path.

Each task attempt writes to its own hidden staging folder. Only after all tasks succeed are the
files of the committed attempts moved to their final paths, using one task per attempt.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from channelmart.functions.paths import parent_folder
from channelmart.operators.skew import HotKeys
from channelmart.session import (
    register_data_source,
    pickle_module_by_value,
    get_shuffle_partitions,
)
from channelmart.sources.stores import STAGING, Store
from channelmart.sources.walk import open_store

pickle_module_by_value(__name__)

_ACCEPTED = "accepted"
_MAX_DELETE_ATTEMPTS = 5


def write_tree(parts: DataFrame, root: str, *, whole_folders: bool = False) -> None:
    """Write (relative path, content) rows as files, concatenating rows that share a path.

    An optional third column sets modification times where the file system supports it. Existing
    files at the same paths are fully replaced; other files are untouched. If the write tasks fail,
    no output is left behind. With ``whole_folders``, each non-skewed folder is written by one task,
    so a new folder is committed with a single rename. This costs an extra scan of the paths in
    ``parts``.
    """
    timestamped_df = (
        parts
        if len(parts.columns) > 2
        else parts.select("*", F.lit(None).cast("timestamp"))
    )
    df = timestamped_df.toDF("name", "content", "time").select(
        "name", F.unix_micros("time").alias("time"), F.col("content").cast("binary")
    )
    keyed_df = (
        _add_partition_key(df) if whole_folders else df.withColumn("key", F.col("name"))
    )
    partitioned_df = keyed_df.repartition(get_shuffle_partitions(df), "key").drop("key")
    spark = parts.sparkSession
    store = open_store(spark, root)
    staging = f"{STAGING}{uuid.uuid4().hex}"
    writer = partitioned_df.sortWithinPartitions("name", "content").write.mode("append")
    writer.options(tree=store.uri, staging=staging).format(
        register_data_source(spark, TreeSink)
    ).save()
    try:
        _commit_attempts(
            spark, store, store.read(f"{staging}/{_ACCEPTED}").decode().split()
        )
    finally:
        _remove_staged_files(store, staging)


def _add_partition_key(df: DataFrame) -> DataFrame:
    """Add a partition ``key``: the parent folder, or the file path if the folder is a hot key."""
    keyed_df = df.withColumn("key", parent_folder(F.col("name")))
    non_skewed_df, skewed_df = HotKeys(keyed_df, ["key"]).split(keyed_df)
    return non_skewed_df.unionByName(skewed_df.withColumn("key", F.col("name")))


def _commit_attempts(
    spark: SparkSession, store: Store, attempt_folders: list[str]
) -> None:
    """Move staged files to their final paths. A retried task moves only the remaining files."""

    def commit_attempt(attempt_folder: str) -> None:
        _move_staged_files(store, attempt_folder, "")
        _remove_staged_files(store, attempt_folder)

    if attempt_folders:
        spark.sparkContext.parallelize(attempt_folders, len(attempt_folders)).foreach(
            commit_attempt
        )


def _move_staged_files(store: Store, staging: str, destination: str) -> None:
    entries = store.files.get_file_info(
        FileSelector(store.path_of(staging), allow_not_found=True)
    )
    for info in entries:
        staged_path = f"{staging}/{info.base_name}"
        final_path = posixpath.join(destination, info.base_name)
        if not _try_move(store, info, staged_path, final_path):
            store.files.create_dir(store.path_of(final_path))
            _move_staged_files(store, staged_path, final_path)


def _try_move(store: Store, info: FileInfo, staged_path: str, final_path: str) -> bool:
    """Try to move a file, or a new folder on a mounted store. Return whether it was moved.

    If another task has just created the same folder, a mounted file system rejects the rename.
    HDFS would nest one folder inside the other, and object stores cannot rename folders at all.
    """
    if info.is_file or store.is_mounted and not store.has(final_path):
        try:
            store.move(staged_path, final_path)
            return True
        except OSError:
            # A speculative attempt of this task may have already moved it.
            if not store.has(staged_path) and store.has(final_path):
                return True
            if info.is_file:
                raise
    return False


def _remove_staged_files(
    store: Store, staging: str, attempts_left: int = _MAX_DELETE_ATTEMPTS
) -> None:
    """Delete a staging folder, retrying because tasks being cancelled may still add files."""
    try:
        if store.has(staging):
            store.files.delete_dir(store.path_of(staging))
    except OSError:
        if attempts_left == 1:
            raise
        _remove_staged_files(store, staging, attempts_left - 1)


class TreeSink(DataSource):
    """A sink for rows of ``name``, ``time`` and ``content``, which must be sorted by ``name``."""

    @classmethod
    def name(cls) -> str:
        return "channelmart_tree"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _TreeWriter(Store(self.options["tree"]), self.options["staging"])


@dataclass
class _TaskAttempt(WriterCommitMessage):
    folder: str
    has_files: bool


class _TreeWriter(DataSourceArrowWriter):
    def __init__(self, store: Store, staging: str):
        self._store, self._staging = store, staging
        store.files.create_dir(store.path_of(staging))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store = self._store
        attempt_folder = f"{self._staging}/{uuid.uuid4().hex}"

        # Create one level at a time, so a task still running after an abort cannot recreate the
        # staging folder.
        @lru_cache
        def create_folder(folder: str) -> None:
            if folder != attempt_folder:
                create_folder(posixpath.dirname(folder))
            store.files.create_dir(store.path_of(folder), recursive=False)

        create_folder(attempt_folder)
        rows = (
            row
            for batch in iterator
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        name = None
        for name, file_rows in groupby(rows, itemgetter(0)):
            if {"", ".", ".."} & set((name or "").split("/")):
                raise ValueError(f"{name!r} is no path within a tree")
            staged_path = f"{attempt_folder}/{name}"
            mtime_us = None
            create_folder(posixpath.dirname(staged_path))
            with store.create(staged_path) as file:
                for _, mtime_us, content in file_rows:
                    file.write(content or b"")
            if mtime_us is not None:
                store.set_time(staged_path, mtime_us)
        return _TaskAttempt(attempt_folder, has_files=name is not None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Write a manifest of the committed task attempts.

        This runs in a single process, so the files are moved later, in parallel.
        """
        with self._store.create(f"{self._staging}/{_ACCEPTED}") as file:
            file.write(
                "\n".join(
                    attempt.folder for attempt in messages if attempt.has_files
                ).encode()
            )

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        _remove_staged_files(self._store, self._staging)
