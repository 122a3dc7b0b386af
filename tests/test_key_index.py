"""Test that loads use the key index to look up existing keys without a full table scan."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from channelmart.operators.ingest import record_key
from channelmart.plans.enrichment import SCORED_PATHS, detections_append, scored_images
from channelmart.plans.lake_load import MESSAGE_KEYS, Lake, load_lake
from channelmart.sources.key_index import INDEX_FROM_BYTES
from channelmart.sources.warehouse import Warehouse
from channelmart.tables import DETECTION_FIELDS, RAW_DETECTIONS, RAW_MESSAGES
from tests.helpers import (
    NOW,
    at,
    make_df,
    plan_of,
    overwrite_keeping_mtime,
    settings,
    values,
    write_tree,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    with settings(spark, {INDEX_FROM_BYTES: "0"}):
        yield Warehouse(spark, str(tmp_path / "warehouse"))


def append(warehouse, table, ids, *exprs):
    with warehouse.step(f"append {ids}") as step:
        step.append(
            table, warehouse.spark.range(ids.start, ids.stop, 1, 1).selectExpr(*exprs)
        )


def files_read_by(job, *tables):
    """Run a job and return, for each table, the input files of the job's Parquet writes."""
    write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as spy:
        job()
    input_files = {
        file for call in spy.call_args_list for file in call.args[0]._df.inputFiles()
    }
    return [[file for file in input_files if f"/{table}/" in file] for table in tables]


def test_single_file_load_prunes_index_buckets(spark, tmp_path, warehouse):
    exprs = [
        "id AS raw_id",
        "concat('shop', id % 100) AS channel_name",
        "id AS message_id",
    ]
    append(warehouse, RAW_MESSAGES, range(100_000), *exprs)
    old_files = warehouse.read(RAW_MESSAGES).inputFiles()
    [segment] = MESSAGE_KEYS.catch_up(warehouse)

    posts = [{"channel_name": "shop7", "message_id": n} for n in (7, 8, 99_907, -1)]
    lake = Lake(
        write_tree(tmp_path / "lake", {"a.json": json.dumps([*posts, {"views": 1}])})
    )
    data_files, key_files = files_read_by(
        lambda: load_lake(spark, [lake], warehouse.root, NOW),
        "raw_messages",
        "raw_messages_keys",
    )
    assert (
        set(data_files).isdisjoint(old_files)
        and 0 < len(key_files) <= len(segment.buckets) / 8
    )

    overwrite_keeping_mtime(
        tmp_path / "lake/a.json", json.dumps([*posts, {"views": 1}, {}], indent=1)
    )
    load_lake(spark, [lake], warehouse.root, at("2025-07-02"))
    assert values(warehouse.read(RAW_MESSAGES).select("record_pos").dropna()) == [
        1,
        3,
        4,
        5,
    ]
    keys_df = MESSAGE_KEYS.stored_keys(
        warehouse, near=make_df(spark, RAW_MESSAGES, posts[:1])
    )
    assert values(keys_df) == values(
        make_df(spark, RAW_MESSAGES, posts[:1]).select(record_key())
    )


def test_small_append_does_not_scan_or_shuffle_existing_detections(spark, warehouse):
    path_expr = "format_string('images/%d/%d.jpg', id % 50, id div 150) AS image_path"
    append(warehouse, RAW_DETECTIONS, range(60_000), "id AS detection_id", path_expr)
    old_files = warehouse.read(RAW_DETECTIONS).inputFiles()
    [segment] = SCORED_PATHS.catch_up(warehouse)
    assert segment.size == 20_000

    paths = ["images/7/1.jpg", "images/7/1000.jpg", "images/7/1000.jpg", None]
    incoming_df = make_df(
        spark, RAW_DETECTIONS, ({"image_path": path} for path in paths)
    )

    def job():
        with warehouse.step("small") as step:
            detections_append(
                warehouse, step, incoming_df.select(*DETECTION_FIELDS), NOW
            )

    data_files, key_files = files_read_by(job, "raw_detections", "raw_detections_keys")
    assert (
        set(data_files).isdisjoint(old_files)
        and 0 < len(key_files) <= len(segment.buckets) / 8
    )
    assert " Exchange" not in plan_of(scored_images(warehouse, among=incoming_df))
    assert (
        values(warehouse.output("small", RAW_DETECTIONS), "image_path") == paths[:0:-1]
    )


def test_index_catches_up_after_unindexed_appends_and_rewrites(spark, warehouse):
    def get_stored_ids():
        return set(map(int, values(scored_images(warehouse))))

    segment_sizes = []
    for ids in (range(100), range(100, 110), range(110, 120)):
        append(warehouse, RAW_DETECTIONS, ids, "id AS image_path")
        segment_sizes.append(
            sorted(segment.size for segment in SCORED_PATHS.catch_up(warehouse))
        )
    assert segment_sizes == [[100], [10, 100], [20, 100]]

    target_folders = warehouse.folders(RAW_DETECTIONS)[1:2]
    with warehouse.step("drop most of one append") as step:
        filtered_df = warehouse.read(RAW_DETECTIONS, target_folders).filter(
            "image_path = '105'"
        )
        step.replace(RAW_DETECTIONS, filtered_df, only=target_folders)
    with settings(spark, {INDEX_FROM_BYTES: "1000000"}):
        assert get_stored_ids() == {*range(100), 105, *range(110, 120)}
    assert get_stored_ids() == {*range(100), 105, *range(110, 120)}
