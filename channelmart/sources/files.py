"""Read folder trees as DataFrames with one row per file: path, modification time and content.

A location is either a folder tree or, if its name ends in ``.parquet``, the same tree packed
into a table. Packing avoids the cost of listing and opening millions of small files.
Given the keys of previously ``seen`` files, a reader skips those files without opening them.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.defaults import IMAGE_EXTENSIONS, IMAGE_ROOT, LAKE_EXTENSIONS
from channelmart.functions.paths import has_extension
from channelmart.functions.times import timestamp_literal
from channelmart.session import configure, materialize
from channelmart.sources.folders import Folder
from channelmart.sources.stores import Store
from channelmart.sources.walk import list_tree, open_store, with_content
from channelmart.tables import IMAGE_FILES, LAKE_FILES, Table

log = logging.getLogger(__name__)

_SMALL_FILE, _ROW_GROUP = 8 * 2**20, 128 * 2**20
_PARSING_TASKS_PER_CORE = 4


def read_parquet(
    spark: SparkSession, path: str, table: Table, *, streaming: bool = False
) -> DataFrame:
    """Read Parquet with a table's declared schema, in batch or streaming mode."""
    configure(spark)
    return (
        (spark.readStream if streaming else spark.read).schema(table.ddl).parquet(path)
    )


def is_packed(root: str) -> bool:
    return root.rstrip("/").endswith(".parquet")


def repartition_for_parallelism(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by a unique key if the input file would leave most cores idle during heavy work.

    Parquet is split by row group, and a single mid-sized file often has just one. Small files are
    not worth the shuffle, and large tables already have enough splits.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_mid_sized = (
        _SMALL_FILE < Folder(spark, path).size_as_file() < _ROW_GROUP * cores / 2
    )
    return df.repartition(cores, key) if is_mid_sized else df


def repartition_for_parsing(files: DataFrame, root: str) -> DataFrame:
    """Repartition text files packed into a Parquet folder to balance parsing across all cores.

    A row group takes minutes to parse but only seconds to shuffle. Small tables are not worth the
    shuffle, large ones already have several splits per core, and ``repartition_for_parallelism``
    has already handled single files.
    """
    spark = files.sparkSession
    num_partitions = _PARSING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    folder = Folder(spark, root)
    is_mid_sized = (
        folder.is_folder() and _SMALL_FILE < folder.size() < _ROW_GROUP * num_partitions
    )
    return files.repartition(num_partitions, "file_path") if is_mid_sized else files


def read_text_files(
    spark: SparkSession,
    root: str,
    extensions: Sequence[str] = (),
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read whole text files with the given extensions. Paths are relative to ``root``."""
    return _read_tree(spark, root, LAKE_FILES, None, extensions, streaming=streaming)


def lake_files(spark: SparkSession, root: str, *, streaming: bool = False) -> DataFrame:
    """Read the ``.json`` files under ``root``."""
    return read_text_files(spark, root, LAKE_EXTENSIONS, streaming=streaming)


def read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in a folder of detection CSVs, regardless of extension."""
    return read_text_files(spark, root)


def image_scan(
    spark: SparkSession,
    root: str,
    image_root: str = IMAGE_ROOT,
    *,
    seen: DataFrame | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read the images under ``root``, keyed by the paths that posts use to reference them.

    Paths have the form ``<image_root>/<channel>/<file>``, so keys parsed from a path do not depend
    on where the store is mounted.
    """
    prefix = posixpath.join(image_root, "")
    return _read_tree(
        spark, root, IMAGE_FILES, seen, IMAGE_EXTENSIONS, prefix, streaming
    )


def list_files(
    spark: SparkSession, store: Store, extensions: Sequence[str]
) -> DataFrame:
    """Return ``list_tree`` rows filtered by extension. A missing root gives an empty result."""
    if not store.has(""):
        log.warning("%s does not exist, so there are no files to read", store.uri)
    return list_tree(spark, store).filter(
        has_extension(F.col("relative_path"), extensions)
    )


def filter_landed_by(files: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the files modified at or before ``cutoff``, or all files if it is None."""
    return (
        files
        if cutoff is None
        else files.filter(F.col("modified_at") <= timestamp_literal(cutoff))
    )


def unseen(files: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Return the files with no match in ``seen``, using all of its columns as join keys.

    The anti join runs on the keys alone, so the content of known files is not shuffled just to
    be dropped.
    """
    if seen is None or seen.isEmpty():
        return files
    new_keys = files.select(*seen.columns).join(seen.distinct(), seen.columns, "anti")
    return files.join(materialize(new_keys), seen.columns, "semi")


def _read_tree(
    spark: SparkSession,
    root: str,
    table: Table,
    seen: DataFrame | None,
    extensions: Sequence[str] = (),
    prefix: str = "",
    streaming: bool = False,
) -> DataFrame:
    path_col, modified_at_col, content_col = table.columns
    if is_packed(root):
        packed_files = read_parquet(spark, root, table, streaming=streaming)
        matching_files = packed_files.filter(has_extension(F.col(path_col), extensions))
        return repartition_for_parallelism(unseen(matching_files, seen), root, path_col)
    if streaming:
        raise ValueError(
            "only a packed tree is a stream of rows; use WatchedFolder for folders"
        )

    store = open_store(spark, root)
    listing = list_files(spark, store, extensions)
    files = listing.withColumn(path_col, F.concat(F.lit(prefix), "relative_path"))
    typed_content = F.col("content").cast(table.columns[content_col]).alias(content_col)
    return with_content(unseen(files, seen), store).select(
        path_col, modified_at_col, typed_content
    )
