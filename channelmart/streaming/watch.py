"""Streaming ingestion of a directory tree into a warehouse, with three file discovery modes.

An ``availableNow`` stream lists the tree on the executors before it starts. A long-running stream
lists the tree at every trigger, in a single process, as Spark's built-in file source does. For
trees too large for that, ``announced`` enables notification mode: the stream does no listing, and
reads only the files that writers register with ``announce`` or that an on-demand ``survey`` finds.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.functions.paths import has_extension
from channelmart.operators.ordering import top_per_group
from channelmart.session import materialize, register_data_source, short_lived_scratch
from channelmart.sources.files import list_files, unseen
from channelmart.sources.walk import describe_files, open_store
from channelmart.sources.warehouse import Step, Warehouse
from channelmart.streaming.file_source import (
    FILES_PER_PAGE,
    FileVersionSource,
    Journal,
    SourceSettings,
)
from channelmart.streaming.sinks import BatchHandler, start_stream
from channelmart.tables import Table

_BYTES_PER_PAGE = 128 * 2**20
_MIN_FILES_PER_TASK = 32


class WatchedFolder:
    """A directory tree whose ingestion progress is stored in a warehouse under ``name``.

    ``seen`` is the table in which the consumer records the ``stamp`` of each ingested file, so
    that the stream skips files already loaded by a batch job.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        root: str,
        extensions: Sequence[str],
        seen: Table,
    ):
        self._warehouse = warehouse
        self._name = f"{name}-versions"
        self._seen = seen
        self._extensions = list(extensions)
        self._folder = f"{warehouse.root}/journals/{name}"
        self.store = open_store(warehouse.spark, root)
        self._journal = Journal(open_store(warehouse.spark, self._folder).uri)

    @property
    def copies(self) -> Store:
        """The store that holds a large file's staged ``copy`` while its batch is processed."""
        return self._journal.store

    def announce(self, paths: DataFrame) -> None:
        """Add the current versions of only the files at the given relative paths to the journal."""
        with short_lived_scratch():
            files = describe_files(paths, self.store)
            self._enter(
                files.filter(has_extension(F.col("relative_path"), self._extensions))
            )

    def survey(self, leave_out: DataFrame | None = None) -> None:
        """List the tree on the executors and journal new versions, skipping ``leave_out`` paths."""
        spark = self._warehouse.spark
        known_stamps = self._warehouse.read(self._seen).select("stamp")
        for folder in self._journal.folders(after=self._journal.last_done()).values():
            known_stamps = known_stamps.union(
                spark.read.schema(known_stamps.schema).parquet(
                    f"{self._folder}/{folder}"
                )
            )
        with short_lived_scratch():
            new_files = unseen(
                list_files(spark, self.store, self._extensions), known_stamps
            )
            self._enter(
                unseen(new_files, leave_out and leave_out.toDF("relative_path"))
            )

    def start(
        self,
        handler: BatchHandler,
        *,
        every: str | None = None,
        announced: bool = False,
        largest: int | None = None,
        keep_copies: bool = True,
    ) -> StreamingQuery:
        """Pass each batch to ``handler``: a row per file with ``list_tree`` columns and ``content``.

        With ``keep_copies``, a batch replayed after a restart has the same contents, even if its
        files have since been overwritten. A file larger than ``largest`` bytes then carries the
        name of its staged ``copy`` instead of content, so tasks can read it in parallel splits.
        """
        warehouse = self._warehouse
        journal_store = self._journal.store
        if not (every or announced):
            self.survey()
        copies_dir = f"copies/{uuid.uuid4().hex}"
        seen_paths = map(warehouse.path_of, warehouse.folders(self._seen))
        settings = SourceSettings(
            tree=self.store.uri,
            journal=journal_store.uri,
            run=self.store.run,
            extensions=self._extensions,
            largest=largest,
            copies=copies_dir if keep_copies else None,
            looks=bool(every) and not announced,
            seen=[open_store(warehouse.spark, path).uri for path in seen_paths],
        )

        def process_batch(
            warehouse: Warehouse, step: Step, batch_df: DataFrame, batch_id: int
        ) -> None:
            files = materialize(batch_df)
            min_entry, max_entry = files.agg(F.min("entry"), F.max("entry")).first()
            if min_entry != max_entry:
                files = materialize(
                    top_per_group(files, ["relative_path"], [F.desc("entry")], 1)
                )
            if max_entry:
                handler(warehouse, step, files.drop("entry"), batch_id)

        def delete_copies() -> None:
            if journal_store.has(copies_dir):
                journal_store.files.delete_dir(journal_store.path_of(copies_dir))

        reader = warehouse.spark.readStream.format(
            register_data_source(warehouse.spark, FileVersionSource)
        )
        files = reader.load(settings=json.dumps(asdict(settings)))
        return start_stream(
            files,
            warehouse.root,
            self._name,
            process_batch,
            every=every,
            after=delete_copies,
        )

    def _enter(self, file_versions: DataFrame) -> None:
        capped_size = F.least("size", F.lit(_BYTES_PER_PAGE))
        num_files, total_bytes = file_versions.agg(
            F.count("*"), F.sum(capped_size)
        ).first()
        if not num_files:
            return
        parallelism = file_versions.sparkSession.sparkContext.defaultParallelism
        min_pages = min(num_files / _MIN_FILES_PER_TASK, parallelism)
        num_pages = math.ceil(
            max(num_files / FILES_PER_PAGE, total_bytes / _BYTES_PER_PAGE, min_pages)
        )
        folder = self._journal.new_folder()
        file_versions.repartition(num_pages).write.parquet(f"{self._folder}/{folder}")
        self._journal.add(folder)
