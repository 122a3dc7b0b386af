"""Helpers for joins and aggregations on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.session import configure, materialize

HOT_GROUP_ROWS = "spark.channelmart.hotGroupRows"

_DEFAULT_HOT_GROUP_ROWS = 100_000
_SIGHTINGS_OF_HOT_KEY = 100
_BROADCAST_HASHES = 1_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(_DEFAULT_HOT_GROUP_ROWS)))


class HotKeys:
    """The non-null keys of a table whose groups are too large for one task.

    Group sizes are estimated from a small sample of the key columns, which almost always detects
    a group of twice the threshold. The estimate only selects each group's execution path. Both
    paths process all of their rows and produce the same results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        threshold = get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, _SIGHTINGS_OF_HOT_KEY / threshold)
        counts = (
            df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
        )
        hot_keys = materialize(
            counts.filter(F.col("count") >= threshold * fraction).select(*keys)
        )
        self._hot = None if hot_keys.isEmpty() else hot_keys

    def __bool__(self) -> bool:
        return self._hot is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        return df.join(self._hot, self.keys, "anti"), df.join(
            self._hot, self.keys, "semi"
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with one row per key, typically its own aggregate.

    The lookup is materialized first. If it is small, Spark broadcasts it and ``df`` is not
    shuffled. Otherwise, adaptive query execution (AQE) splits the skewed partitions of ``df``,
    which it cannot do when the other side comes directly from an aggregation.
    """
    configure(df.sparkSession)
    return df.join(materialize(lookup), list(keys), how)


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skew_candidates: DataFrame | None = None,
) -> DataFrame:
    """Left join two DataFrames, either of which may have hot keys.

    AQE can split only the left side of a left join. Keys that are hot in ``right`` always match,
    so they use an inner join, where both sides can be split. If only a subset of ``right`` can
    contain hot keys, pass it as ``skew_candidates`` to limit detection to those rows.
    """
    keys = list(keys)
    hot_keys = HotKeys(right if skew_candidates is None else skew_candidates, keys)
    if not hot_keys:
        return left.join(right, keys, "left")
    regular_left, hot_left = hot_keys.split(left)
    regular_right, hot_right = hot_keys.split(right)
    regular_joined = regular_left.join(regular_right, keys, "left")
    return regular_joined.unionByName(hot_left.join(hot_right, keys))


def prefilter_by_keys(
    history: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose key appears in ``incoming``.

    If ``incoming`` is small, its key hashes are broadcast so that a small load does not shuffle
    the keys of a large table. Otherwise, ``history`` is returned unfiltered.
    """
    if incoming.count() > _BROADCAST_HASHES:
        return history
    key_hashes = F.broadcast(incoming.select(F.xxhash64(*keys).alias("_arrived")))
    return history.join(key_hashes, F.xxhash64(*keys) == F.col("_arrived"), "semi")
