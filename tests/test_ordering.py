"""Ordered operations return the same results whether or not a group is split across tasks."""

from __future__ import annotations

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmart.operators import ordering
from tests.helpers import values

pytestmark = pytest.mark.usefixtures("group_route")

RANDOM = Random(1)
SIZES = {"huge": 120, "large": 31, "pair": 2, "single": 1, "": 8}
GROUPS = {
    key: [RANDOM.randint(0, 25) for _ in range(size)] for key, size in SIZES.items()
}


@pytest.fixture
def rows(spark):
    data = [
        (key, n, value)
        for key, group in GROUPS.items()
        for n, value in enumerate(group)
    ]
    return spark.createDataFrame(
        Random(2).sample(data, len(data)), "key string, n int, value int"
    )


def test_positions_are_consecutive_in_sort_order(rows):
    indexed_df = ordering.with_position(rows, ["key", "n"], "place")
    assert [pos for _, _, pos in values(indexed_df, "key", "n", "place")] == list(
        range(162)
    )


@pytest.mark.parametrize("reach", [1, 3, 20])
def test_window_frames_include_adjacent_rows_from_same_group_only(rows, reach):
    annotated_df = ordering.OrderedGroups(rows, ["key"], ["n"]).annotate(
        rows,
        lambda window: {
            "near": F.collect_list("value").over(window.rowsBetween(-reach, reach))
        },
        reach=reach,
        numbered=True,
    )
    assert values(annotated_df, "key", "n", "group_index", "group_size", "near") == [
        (key, n, n, len(group), group[max(0, n - reach) : n + reach + 1])
        for key, group in sorted(GROUPS.items())
        for n in range(len(group))
    ]


def test_medians_are_exact(rows):
    result_df = ordering.agg_with_median(
        rows, ["key"], "value", "median", F.max("value")
    )
    expected = [
        (key, statistics.median(group), max(group)) for key, group in GROUPS.items()
    ]
    assert values(result_df) == sorted(expected)


def test_median_interpolates_between_two_repeated_values(spark):
    df = spark.createDataFrame(
        [("a", 1)] * 50 + [("a", 4)] * 50, "key string, value int"
    )
    assert values(ordering.agg_with_median(df, ["key"], "value", "median")) == [
        ("a", 2.5)
    ]


def test_new_ids_are_unique_and_greater_than_existing_ids(spark, rows):
    ids = values(ordering.with_new_ids(rows.repartition(5), 999, "id"), "id")
    assert len(set(ids)) == 162
    assert min(ids) >= 1000
