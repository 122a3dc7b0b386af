"""Look up keys in a large stored table without a full scan or shuffle.

The table's distinct keys are stored separately in sorted buckets with recorded min/max ranges. A
lookup opens only the buckets whose range could contain an incoming key, and Parquet statistics
skip most of their data. The index consists of segments, each covering some of the table's folders.
Unindexed folders are scanned, so a job can write to the table without updating the index.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from channelmart.sources.folders import Folder
from channelmart.sources.warehouse import Warehouse
from channelmart.tables import Table

INDEX_FROM_BYTES = "spark.channelmart.indexFromBytes"

# Below this size, scanning is faster than indexing.
_DEFAULT_INDEX_FROM_BYTES = 16 * 2**20
_KEYS_PER_BUCKET, _FEWEST_BUCKETS = 2**22, 16
# A batch with more groups than this overlaps nearly every bucket, so pruning would not help.
_MAX_RANGES = 10_000
_MAX_PUSHDOWN_RANGES = 32


@dataclass(frozen=True)
class KeyIndex:
    """An index of a table's keys, stored in a binary ``key`` column. Null keys are excluded.

    Rows in the same ``group`` should have adjacent keys and tend to arrive together, like the
    posts of a channel. Grouping affects only how much data a lookup reads.
    """

    table: Table
    key: Callable[[], Column]
    group: Callable[[], Column]

    @property
    def _keys(self) -> Table:
        return Table(f"{self.table.name}_keys", {"key": "binary", "folder": "string"})

    @property
    def _segments(self) -> Table:
        buckets_type = "array<struct<file: string, low: binary, high: binary>>"
        columns = {"name": "string", "folders": "array<string>", "size": "bigint"}
        return Table(
            f"{self.table.name}_key_segments", {**columns, "buckets": buckets_type}
        )

    def stored_keys(
        self, warehouse: Warehouse, near: DataFrame | None = None
    ) -> DataFrame:
        """Return all stored keys, or at least those matching ``near``. May contain duplicates."""
        segments = self.catch_up(warehouse)
        live_folders = warehouse.folders(self.table)
        unindexed_keys = self._keys_in(
            warehouse, _find_unindexed_folders(live_folders, segments)
        )
        if not segments:
            return unindexed_keys
        buckets = [bucket for segment in segments for bucket in segment.buckets]
        ranges = None if near is None else self._ranges(near)
        if ranges is not None:
            buckets = _find_overlapping_buckets(buckets, ranges)
        indexed_keys = self._live_keys(
            warehouse, (bucket.file for bucket in buckets), live_folders
        )
        if ranges and len(ranges) <= _MAX_PUSHDOWN_RANGES:
            indexed_keys = indexed_keys.filter(
                reduce(or_, (F.col("key").between(*bounds) for bounds in ranges))
            )
        return unindexed_keys.union(indexed_keys.select("key"))

    def catch_up(self, warehouse: Warehouse) -> list[Row]:
        """Index new folders once their total size exceeds the threshold, and return all segments.

        Segments up to about the new segment's size are compacted into it. This keeps both the
        segment count and the number of rewrites per key logarithmic in the table size.
        """
        segments = self._read_segments(warehouse)
        live_folders = warehouse.folders(self.table)
        unindexed_folders = _find_unindexed_folders(live_folders, segments)
        spark = warehouse.spark
        threshold = int(
            spark.conf.get(INDEX_FROM_BYTES, str(_DEFAULT_INDEX_FROM_BYTES))
        )
        if (
            sum(
                Folder(spark, warehouse.path_of(folder)).size()
                for folder in unindexed_folders
            )
            <= threshold
        ):
            return segments

        num_keys = warehouse.read(self.table, unindexed_folders).count()
        to_merge = []
        for segment in sorted(segments, key=lambda segment: segment.size):
            is_live = not set(live_folders).isdisjoint(segment.folders)
            if segment.size <= 2 * num_keys or not is_live:
                num_keys += segment.size * is_live
                to_merge.append(segment)
        self._write_segment(warehouse, unindexed_folders, to_merge, num_keys)
        return self._read_segments(warehouse)

    def _write_segment(
        self,
        warehouse: Warehouse,
        unindexed_folders: list[str],
        to_merge: list[Row],
        num_keys: int,
    ) -> None:
        live_folders = warehouse.folders(self.table)
        replaced = [segment.name for segment in to_merge]
        keys = self._live_keys(warehouse, replaced, live_folders)
        for folder in unindexed_folders:
            keys = keys.union(
                self._keys_in(warehouse, [folder]).select("key", F.lit(folder))
            )
        num_buckets = max(math.ceil(num_keys / _KEYS_PER_BUCKET), _FEWEST_BUCKETS)
        sorted_keys = (
            keys.distinct()
            .repartitionByRange(num_buckets, "key")
            .sortWithinPartitions("key")
        )
        indexed_folders = unindexed_folders + [
            name for old in to_merge for name in old.folders if name in live_folders
        ]

        with warehouse.step(f"index {self.table.name}") as step:
            written_keys = step.replace(self._keys, sorted_keys, only=replaced)
            name = step.changes[self._keys.name]["tables"][-1]
            file = F.concat(F.lit(f"{name}/"), "_metadata.file_name").alias("file")
            buckets = written_keys.groupBy(file).agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.count("*").alias("size"),
            )
            segment = buckets.agg(
                F.lit(name),
                F.lit(indexed_folders),
                F.zeroifnull(F.sum("size")),
                F.collect_list(F.struct("file", "low", "high")),
            )
            other_segments = warehouse.read(self._segments).filter(
                ~F.col("name").isin(replaced)
            )
            step.replace(self._segments, other_segments.union(segment).repartition(1))

    def _read_segments(self, warehouse: Warehouse) -> list[Row]:
        """Collect segment metadata to the driver.

        It holds one range per file, which is no more than Spark collects to plan a scan.
        """
        return (
            warehouse.read(self._segments).collect()
            if warehouse.folders(self._segments)
            else []
        )

    def _keys_in(self, warehouse: Warehouse, folders: Sequence[str]) -> DataFrame:
        return (
            warehouse.read(self.table, folders).select(self.key().alias("key")).dropna()
        )

    def _live_keys(
        self, warehouse: Warehouse, paths: Iterable[str], live_folders: list[str]
    ) -> DataFrame:
        return warehouse.read(self._keys, paths).filter(
            F.col("folder").isin(live_folders)
        )

    def _ranges(self, df: DataFrame) -> list[tuple[bytes, bytes]] | None:
        """Return each group's (min, max) key range, sorted, or None if there are too many."""
        keys = df.select(self.group().alias("group"), self.key().alias("key"))
        ranges = (
            keys.dropna(subset="key").groupBy("group").agg(F.min("key"), F.max("key"))
        )
        rows = ranges.drop("group").take(_MAX_RANGES + 1)
        return sorted(map(tuple, rows)) if len(rows) <= _MAX_RANGES else None


def _find_unindexed_folders(
    folders: Sequence[str], segments: Sequence[Row]
) -> list[str]:
    indexed_folders = {folder for segment in segments for folder in segment.folders}
    return [folder for folder in folders if folder not in indexed_folders]


def _find_overlapping_buckets(
    buckets: Sequence[Row], ranges: Sequence[tuple[bytes, bytes]]
) -> list[Row]:
    """Return the buckets that overlap at least one of the sorted key ranges."""
    lows = [low for low, _ in ranges]
    max_highs = list(accumulate((high for _, high in ranges), max))
    return [
        bucket
        for bucket in buckets
        if (index := bisect_right(lows, bucket.high))
        and max_highs[index - 1] >= bucket.low
    ]
