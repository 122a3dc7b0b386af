"""Tests for hot key detection and the splitting of skewed join partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from channelmart.operators import skew
from tests.helpers import plan_of, settings, values

# Adaptive query execution (AQE) size thresholds, scaled down for the test data.
SMALL_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
    skew.HOT_GROUP_ROWS: "10000",
}


def make_skewed_df(spark, num_rows=300_000):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("noise")
    )


def test_default_threshold_detects_only_the_hot_key(spark):
    df = make_skewed_df(spark, 900_000)
    regular_df, hot_df = skew.HotKeys(df, ["key"]).split(df)
    assert values(hot_df.select("key").distinct()) == [0]
    assert regular_df.count() + hot_df.count() == 900_000
    assert not skew.HotKeys(df.filter("key != 0"), ["key"])


def test_join_to_own_aggregate_splits_skewed_partitions(spark):
    with settings(spark, SMALL_CLUSTER_CONFIG):
        df = make_skewed_df(spark)
        joined_df = skew.join_lookup(df, df.groupBy("key").count(), ["key"])
        regrouped_df = joined_df.groupBy("key").agg(
            F.max("noise"), F.max("count") == F.count("*")
        )
        assert all(row[2] for row in regrouped_df.collect())
        assert "skew=true" in plan_of(regrouped_df)


def test_left_join_splits_skewed_right_side(spark):
    with settings(spark, SMALL_CLUSTER_CONFIG):
        left_df = spark.range(-10, 5_000).toDF("key")
        totals_df = skew.skew_left_join(left_df, make_skewed_df(spark), ["key"]).agg(
            F.count("*"), F.count("noise")
        )
        assert tuple(totals_df.collect()[0]) == (300_010, 300_000)
        assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(("limit", "kept"), [(5, [3, 4]), (1, list(range(9)))])
def test_prefilter_applies_only_when_keys_fit_broadcast_limit(
    spark, monkeypatch, limit, kept
):
    monkeypatch.setattr(skew, "_BROADCAST_HASHES", limit)
    assert (
        values(skew.prefilter_by_keys(spark.range(9), spark.range(3, 5), ["id"]))
        == kept
    )
