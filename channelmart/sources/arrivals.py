"""Discover text files that have not been loaded yet, regardless of their modification times.

Files with a previously seen stamp are skipped without being opened. Other files whose metadata
matches a loaded file are compared by digest. A packed tree has no stamps, so all of its files are
compared by digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.sources.borders import RecordSyntax
from channelmart.sources.files import (
    is_packed,
    filter_landed_by,
    list_files,
    repartition_for_parsing,
    read_text_files,
    unseen,
)
from channelmart.sources.splits import (
    compute_file_splits,
    get_split_threshold_bytes,
    read_splits,
)
from channelmart.sources.stores import Store
from channelmart.sources.verdicts import file_digest
from channelmart.sources.walk import open_store, with_content


class TextFileSource(NamedTuple):
    """A root path, the file extensions to include, and the record syntax for splitting files."""

    root: str
    extensions: Sequence[str]
    syntax: RecordSyntax


class NewFiles(NamedTuple):
    """File contents to parse, and the ``file_path`` and ``stamp`` to store for each opened file."""

    texts: DataFrame
    stamps: DataFrame | None = None


def find_new_files(
    spark: SparkSession,
    tree: TextFileSource,
    *,
    seen: DataFrame | None = None,
    loaded: DataFrame | None = None,
    landed_by: datetime | None = None,
) -> NewFiles:
    """Return the files that match neither a stamp in ``seen`` nor a row in ``loaded``.

    All columns of ``loaded`` are join keys: ``file_path``, ``digest`` and optionally
    ``modified_at``.
    """
    if is_packed(tree.root):
        files = filter_landed_by(
            read_text_files(spark, tree.root, tree.extensions), landed_by
        )
        new_files = unseen(files.withColumn("digest", file_digest()), loaded)
        return NewFiles(repartition_for_parsing(new_files, tree.root))
    store = open_store(spark, tree.root)
    listing = filter_landed_by(list_files(spark, store, tree.extensions), landed_by)
    return read_new_files(
        unseen(listing, seen and seen.select("stamp")), store, tree.syntax, loaded
    )


def read_new_files(
    listing: DataFrame, store: Store, syntax: RecordSyntax, loaded: DataFrame | None
) -> NewFiles:
    """Read the listed files that are not in ``loaded``. Large files are read as numbered splits.

    A streaming source has already read its files, so its listing includes the ``content`` of each
    small file and the name of each large file's ``copy`` in the store.
    """
    files = listing.withColumn("file_path", F.col("relative_path"))
    if loaded is not None:
        loaded = loaded.join(files, loaded.drop("digest").columns, "semi")
    is_large = F.col("size") > get_split_threshold_bytes()
    small_files = files.filter(~is_large)
    large_files = files.filter(is_large)
    small_files = (
        small_files
        if "content" in small_files.columns
        else with_content(small_files, store)
    )
    text = F.col("content").cast("string").alias("file_text")
    texts = small_files.select("file_path", "modified_at", text).withColumn(
        "digest", file_digest()
    )
    texts = unseen(texts, loaded)
    if "copy" in large_files.columns:
        null_stamp = F.lit(None).cast("binary")
        large_files = large_files.withColumns(
            {"relative_path": F.col("copy"), "stamp": null_stamp}
        )
    if not large_files.isEmpty():
        splits = read_splits(
            unseen(compute_file_splits(large_files, store, syntax), loaded),
            store,
            syntax,
        )
        texts = texts.unionByName(splits, allowMissingColumns=True)
    return NewFiles(
        texts, files.select("file_path", "stamp") if store.stamps_last else None
    )
