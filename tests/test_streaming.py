"""Streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import os
from datetime import date, timedelta
from functools import partial
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from channelmart.operators.inference import model_detector
from channelmart.operators.staging import stg_messages
from channelmart.plans.lake_load import Lake, load_lake
from channelmart.sources.files import read_parquet
from channelmart.sources.warehouse import Warehouse
from channelmart.streaming import ingest, matches, sinks, totals
from channelmart.streaming.fetches import relay_fetches
from channelmart.tables import (
    CHANNEL_LISTS,
    FAILED_IMAGES,
    LAKE_FILES,
    LOAD_AUDIT,
    POST_EXPORTS,
    QUARANTINE,
    RAW_DETECTIONS,
    RAW_MESSAGES,
)
from tests.helpers import (
    at,
    make_raw_rows,
    stop_at_publication,
    values,
    write_table,
    write_tree,
)


class Inbox:
    """A streaming file source backed by a directory that tests write batches of rows to."""

    def __init__(self, spark, folder, table):
        self._folder = folder / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = read_parquet(spark, str(self._folder), table, streaming=True)

    def drop(self, rows):
        write_table(self._folder / f"{uuid4().hex}.parquet", self._table, rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def messages(spark, tmp_path):
    return Inbox(spark, tmp_path, RAW_MESSAGES)


def run_with_restarts(start_query):
    """Fail a query just before it commits, again just after, then run it to completion."""
    for after_commit in (False, True):
        with stop_at_publication(after=after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_lake_files_are_ingested_exactly_once(spark, tmp_path, warehouse):
    lake = Lake(str(tmp_path / "lake"))
    for name, text in (("z", "first to land"), ("a", "second to land")):
        records = [{"message_id": 1, "channel_name": "shop", "message_text": text}, {}]
        write_tree(
            tmp_path / "lake",
            {f"{name}/1.json": json.dumps(records), f"{name}/2.json": "["},
        )
        os.utime(tmp_path / "lake" / name / "2.json", (10**9, 10**9))
        run_with_restarts(
            lambda: ingest.incremental_ingest(spark, lake, warehouse.root)
        )
    assert values(warehouse.read(RAW_MESSAGES), "message_text") == [
        None,
        None,
        "first to land",
    ]
    assert values(warehouse.read(QUARANTINE), "file_path") == ["a/2.json", "z/2.json"]


def test_batch_streaming_and_packed_loads_read_the_same_files(
    spark, tmp_path, warehouse
):
    files = {
        "_x.json": "{}",
        ".x.json": "{}",
        "_retry/x.json": "[{}, {}]",
        "empty.json": "",
    }
    unpacked = Lake(write_tree(tmp_path / "lake", files))
    rows = ({"file_path": path, "file_text": text} for path, text in files.items())
    packed = Lake(write_table(tmp_path / "lake.parquet", LAKE_FILES, rows))
    ingest.incremental_ingest(spark, unpacked, warehouse.root).awaitTermination()
    audit_dfs = [
        load_lake(spark, [lake], f"{lake.root}-out", at("2025-07-01"))
        for lake in (unpacked, packed)
    ]
    for audit_df in (warehouse.read(LOAD_AUDIT), *audit_dfs):
        assert values(audit_df, "source_file", "status", "inserted") == [
            (".x.json", "loaded", 1),
            ("_retry/x.json", "loaded", 2),
            ("_x.json", "loaded", 1),
            ("empty.json", "rejected", 0),
        ]


def test_all_same_day_fetches_are_loaded_across_restart(spark, tmp_path, warehouse):
    fetches = {
        "2025-06-23 08:00": [1, 2],
        "2025-06-23 20:00": [2, 3],
        "2025-06-24": [3, 4],
    }
    rows = [
        {
            "channel_name": "a/b",
            "scraped_at": at(scraped_at),
            "message_id": n,
            "views": 10**n,
        }
        for scraped_at, message_ids in fetches.items()
        for n in message_ids
    ]
    exports = write_table(tmp_path / "exports.parquet", POST_EXPORTS, rows)
    lists = write_table(
        tmp_path / "lists.parquet", CHANNEL_LISTS, [{"channels": "a/b"}]
    )
    relay = partial(
        relay_fetches, spark, exports, lists, str(tmp_path / "lake"), warehouse.root
    )
    with stop_at_publication(2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        relay()
    real_start = DataStreamWriter.start
    with mock.patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=real_start
    ) as spy:
        counts = [row[2:] for row in values(relay())]
    assert spy.call_count == 1
    assert counts == [(2, 2, 0, 110), (2, 1, 1, 1_000), (2, 1, 1, 10_000)]
    assert len(list(tmp_path.glob("lake/*/*"))) == 2


def test_images_are_enriched_exactly_once(spark, tmp_path, warehouse):
    detector = model_detector(lambda: json.loads, {1: "cup"})
    for files in (
        {"a/1.jpg": "[[1, 0.5], [1, 0.5]]", "a/2.jpg": "?"},
        {"b/3.png": "[]"},
    ):
        image_root = write_tree(tmp_path / "store", files)
        run_with_restarts(
            partial(ingest.watch_images, spark, image_root, warehouse.root, detector)
        )
    assert values(warehouse.read(RAW_DETECTIONS), "detected_class") == [
        "cup",
        "cup",
        "none",
    ]
    assert values(warehouse.read(FAILED_IMAGES), "image_path") == [
        "data/raw/images/a/2.jpg"
    ]


def test_daily_activity_counts_late_posts_once_and_excludes_future_posts(
    messages, warehouse
):
    for days in (["2025-01-01", "2025-06-01", "2999-01-01"], ["2025-01-01"]):
        messages.drop(
            make_raw_rows({"message_date": at(day), "views": 5} for day in days)
        )
        run_with_restarts(
            lambda: totals.stream_daily_activity(
                stg_messages(messages.stream), warehouse.root
            )
        )
    activity_df = totals.DAILY_ACTIVITY.read(warehouse)
    assert values(activity_df, "activity_date", "total_views") == [
        (date(2025, 1, 1), 10),
        (date(2025, 6, 1), 5),
    ]


def test_late_post_merges_two_bursts(messages, warehouse):
    query = totals.stream_posting_slots(
        stg_messages(messages.stream), warehouse.root, every="0 seconds"
    )
    sizes = []
    for minutes in ([0, 0, 10, 70, 80, 110, 140.001], [40]):
        messages.drop(
            make_raw_rows(
                {"message_date": at("2025-01-01") + timedelta(minutes=m)}
                for m in minutes
            )
        )
        query.processAllAvailable()
        sizes.append(
            values(totals.posting_bursts(totals.POSTING_SLOTS.read(warehouse)), "posts")
        )
    query.stop()
    assert sizes == [[3, 3], [7]]


def test_top_terms_include_late_posts_across_compactions(
    messages, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "_BATCHES_PER_FOLD", 2)
    posts_df = stg_messages(messages.stream)
    for day, text in (
        (1, "zinc zinc"),
        (9, "balm"),
        (2, "iron zinc"),
        (1, "iron iron iron"),
    ):
        messages.drop(
            make_raw_rows(
                [{"message_date": at(f"2025-01-0{day}"), "message_text": text}]
            )
        )
        totals.stream_top_terms(
            posts_df, warehouse.root, window_days=2, limit=1
        ).awaitTermination()
    assert values(
        totals.TOP_TERMS.read(warehouse), "window_start", "term", "mention_count"
    ) == [
        (date(2024, 12, 31), "iron", 3),
        (date(2025, 1, 1), "iron", 4),
        (date(2025, 1, 2), "iron", 1),
        (date(2025, 1, 8), "balm", 1),
        (date(2025, 1, 9), "balm", 1),
    ]


def test_view_gains_handle_out_of_order_and_duplicate_fetches(
    spark, tmp_path, warehouse
):
    exports = Inbox(spark, tmp_path, POST_EXPORTS)
    post = {"channel_name": "shop", "message_id": 1}
    for views_by_day in ({3: 20, 4: -1}, {3: 20, 1: 30, 2: 50}):
        exports.drop(
            post | {"scraped_at": at(f"2025-06-0{d}"), "views": v}
            for d, v in views_by_day.items()
        )
        run_with_restarts(
            lambda: totals.stream_view_gains(exports.stream, warehouse.root)
        )
    columns = ["readings", "latest_views", "peak_views", "views_gained"]
    assert values(totals.VIEW_GAINS.read(warehouse), *columns) == [(3, 20, 50, -10)]


def test_stream_join_time_bound_is_one_week(
    spark, tmp_path, messages, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "_BATCHES_PER_FOLD", 3)
    detections = Inbox(spark, tmp_path, RAW_DETECTIONS)
    base = {"channel_name": "shop", "message_id": 1, "detected_class": "cup"}

    def start_query():
        posts_df = stg_messages(messages.stream)
        return matches.stream_post_detections(
            posts_df, detections.stream, warehouse.root
        )

    def write_batch(post_id, post_time, *detection_times):
        messages.drop(
            make_raw_rows([{"message_id": post_id, "loaded_at": at(post_time)}])
        )
        detections.drop(
            base | {"detection_id": n, "loaded_at": at(t)} for n, t in detection_times
        )

    write_batch(1, "2025-01-10", (1, "2025-01-02 23:59:59.999999"), (2, "2025-01-03"))
    start_query().awaitTermination()
    write_batch(8, "2025-03-01", (3, "2025-01-17"), (4, "2025-01-17 00:00:00.000001"))
    run_with_restarts(start_query)
    write_batch(9, "2025-06-01", (5, "2025-06-01"))
    start_query().awaitTermination()
    assert values(warehouse.read(matches.POST_DETECTIONS), "detection_id") == [2, 3]
    join_state_df = warehouse.read(matches.JOIN_STATE)
    assert values(join_state_df, "message_id", "detection_id") == [(1, 5), (9, None)]
