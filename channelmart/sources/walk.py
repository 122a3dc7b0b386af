"""Distributed listing and reading of a directory tree on the executors.

Spark's built-in file sources hold the whole listing in one process, skip zero-byte files and names
that start with an underscore or a dot, and read every file before a join can filter it out. None
of that suits a store of a billion photos, or a lake with a file per channel and day.

File systems that Arrow cannot access raise an error. Trees on those systems can be packed instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelmart.operators.unions import union_all
from channelmart.session import configure, materialize, get_shuffle_partitions
from channelmart.sources.folders import Folder
from channelmart.sources.splits import get_split_threshold_bytes
from channelmart.sources.stores import ENTRIES, Store, batch_by_size, pages

TRUST_FILE_TIMES = "spark.channelmart.trustFileTimes"

_BYTES_PER_BATCH = 32 * 2**20


def open_store(spark: SparkSession, root: str) -> Store:
    """Resolve a path as Spark does and return a ``Store`` that can be serialized to tasks."""
    trust_file_times = (
        configure(spark).conf.get(TRUST_FILE_TIMES, "false").lower() == "true"
    )
    return Store(
        to_arrow_uri(Folder(spark, root).uri),
        "" if trust_file_times else uuid.uuid4().hex,
    )


def list_tree(spark: SparkSession, store: Store) -> DataFrame:
    """List each file's ``relative_path``, ``modified_at``, ``size`` and ``stamp``, breadth-first.

    A task holds one page of a folder listing at a time. The files of a large folder are
    repartitioned with the next level, so the task that lists it only has to read their names.
    """
    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS relative_path", "true AS is_folder"
    )
    levels = [_expand_entries(root, store)]
    while not (pending := levels[-1].where(F.isnull("stamp"))).isEmpty():
        levels.append(
            _expand_entries(pending.repartition(get_shuffle_partitions(pending)), store)
        )
    return _filter_files(union_all(levels))


def describe_files(paths: DataFrame, store: Store) -> DataFrame:
    """Return ``list_tree`` metadata for a column of relative paths, skipping non-files."""
    partitioned_paths = paths.toDF("relative_path").repartition(
        get_shuffle_partitions(paths), "relative_path"
    )
    files = partitioned_paths.dropna().distinct().withColumn("is_folder", F.lit(False))
    return _filter_files(_expand_entries(files, store))


def _expand_entries(entries: DataFrame, store: Store) -> DataFrame:
    """List the children of each folder entry and fetch the version metadata of each file entry."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pages(
            entry
            for batch in batches
            for path, is_folder in zip(*batch.to_pydict().values(), strict=True)
            for entry in (store.children(path) if is_folder else store.describe(path))
        )

    paths = entries.select("relative_path", "is_folder")
    return materialize(paths.mapInArrow(expand_partition, from_arrow_schema(ENTRIES)))


def _filter_files(entries: DataFrame) -> DataFrame:
    return entries.where(F.isnotnull("stamp")).drop("is_folder")


def with_content(files: DataFrame, store: Store) -> DataFrame:
    """Add a ``content`` column to a file listing. No file is opened if the column is pruned."""

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            yield from batch_by_size(
                map(store.read, paths.to_pylist()), _BYTES_PER_BATCH
            )

    partitioned_files = files.repartition(
        get_shuffle_partitions(files), "relative_path"
    )
    return partitioned_files.withColumn("content", read_files("relative_path"))


def read_lines(files: DataFrame, store: Store) -> DataFrame:
    """Return each non-empty ``line`` of the listed files with its ``relative_path``.

    Large files are split across tasks. Path filters are applied before any file is opened.
    """
    split_bytes = get_split_threshold_bytes()

    @F.arrow_udf("binary")
    def read_ranges(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, offsets in batches:
            ranges = zip(paths.to_pylist(), offsets.to_pylist(), strict=True)
            chunks = (
                store.read_lines(path, start, start + split_bytes)
                for path, start in ranges
            )
            yield from batch_by_size(chunks, _BYTES_PER_BATCH)

    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("size"), F.lit(split_bytes))
    ranges = files.select("relative_path", F.explode(offsets).alias("start"))
    partitioned_ranges = ranges.repartition(
        get_shuffle_partitions(files), *ranges.columns
    )
    lines = F.explode(F.split(read_ranges(*ranges.columns).cast("string"), "\n"))
    return partitioned_ranges.select("relative_path", lines.alias("line")).where(
        F.col("line") != ""
    )


def to_arrow_uri(uri: str) -> str:
    """Percent-encode a URI and normalize ``s3a`` and ``s3n`` to ``s3``, as Arrow requires."""
    return quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
