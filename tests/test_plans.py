"""Tests for the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from channelmart.analytics import search
from channelmart.queries.catalog import all_queries
from channelmart.session import materialize
from tests.helpers import plan_of, settings


@pytest.fixture
def plan(spark, data_dir):
    """Return a function that gets the plans of a query's intermediate writes and final result."""

    def get_plans(name):
        write_patch = mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        )
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), write_patch as spy:
            result_df = all_queries()[name](spark, f"{data_dir}/sf0.001")
            intermediate_dfs = [call.args[0]._df for call in spy.call_args_list]
            return "\n".join(map(plan_of, [*intermediate_dfs, result_df]))

    return get_plans


def test_channel_report_pushes_filter_down_to_every_scan(plan):
    scans = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema: (\S*)", plan("channel_activity")
    )
    assert scans
    for pushed_filters, read_schema in scans:
        assert "EqualTo(channel_name,ZelvoraPharmaHub)" in pushed_filters
        assert "message_text" not in read_schema


@pytest.mark.parametrize("name", ["stg_messages", "detection_rows", "search_messages"])
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


def test_saved_searches_do_not_shuffle_message_text(spark, data_dir):
    materialize_patch = mock.patch.object(
        search, "materialize", side_effect=materialize
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), materialize_patch as spy:
        all_queries()["saved_search_results"](spark, f"{data_dir}/sf0.001")
        assert not re.search(r"\bExchange|Python|Arrow", plan_of(spy.call_args.args[0]))


def test_profiling_parses_lake_files_once(plan):
    assert plan("lake_schema_drift").count("from_json") == 1


def test_small_lake_files_are_split_and_parsed_once_without_shuffle(plan):
    plan_text = plan("lake_records")
    assert "Exchange" not in plan_text
    assert plan_text.count("from_json") == 3


@pytest.mark.parametrize(
    "name", ["top_terms", "term_counts", "trending_terms", "approx_frequent_terms"]
)
def test_text_is_tokenized_once_and_partially_aggregated_before_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("regexp_extract_all") == 1
    assert "partial_" in plan_text.rsplit("Exchange", 1)[1]
    assert "raw_json" not in plan_text


@pytest.mark.parametrize(
    "name", ["top_posts", "latest_per_channel", "raw_insert_if_absent", "deleted_posts"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["dim_channels", "fct_messages", "viral_posts", "visual_content"]
)
def test_queries_avoid_single_partition_exchanges(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "saved_search_results",
        "term_spelling_variants",
        "similar_channels",
        "deleted_posts",
    ],
)
def test_matching_uses_equi_joins(plan, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))
