"""Tests for offset tracking and replay in the file-version streaming source."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from channelmart.cli import main
from channelmart.plans.lake_load import Lake, load_lake
from channelmart.sources import splits
from channelmart.sources.lake import Layout
from channelmart.sources.warehouse import Warehouse
from channelmart.streaming.file_source import SourceSettings, VersionReader
from channelmart.streaming.ingest import incremental_ingest
from channelmart.tables import LOAD_AUDIT, RAW_MESSAGES
from tests.helpers import (
    NOW,
    overwrite_keeping_mtime,
    stop_at_publication,
    values,
    write_tree,
)


def post(message_id):
    return json.dumps({"channel_name": "shop", "message_id": message_id})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_offsets_advance_only_on_new_versions_and_replay_deterministically(tmp_path):
    def read_offset_range(reader, start, end):
        batches = (
            batch
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        )
        return {
            row["relative_path"]: row["content"]
            for b in batches
            for row in b.to_pylist()
        }

    root = write_tree(
        tmp_path / "tree", {"a/1.json": "one", "_2.json": "", "3.tmp": "three"}
    )
    make_settings = partial(
        SourceSettings, root, str(tmp_path / "journal"), extensions=["json"]
    )
    reader = VersionReader(make_settings(copies="copies/first"))
    initial_offset = reader.initialOffset()
    first_offset = reader.latestOffset()
    assert reader.latestOffset() == first_offset
    assert read_offset_range(reader, initial_offset, first_offset) == {
        "a/1.json": b"one",
        "_2.json": b"",
    }

    overwrite_keeping_mtime(tmp_path / "tree/a/1.json", "ONE")
    restarted = VersionReader(make_settings(copies="copies/second"))
    assert read_offset_range(restarted, initial_offset, first_offset) == {
        "a/1.json": b"one",
        "_2.json": b"",
    }
    assert read_offset_range(restarted, first_offset, restarted.latestOffset()) == {
        "a/1.json": b"ONE"
    }


def test_loads_both_versions_of_a_file_overwritten_before_restart(
    spark, tmp_path, warehouse
):
    lake = Lake(write_tree(tmp_path / "lake", {"shop.json": post(1)}))
    with stop_at_publication(), pytest.raises(StreamingQueryException, match="Stopped"):
        incremental_ingest(spark, lake, warehouse.root).awaitTermination()
    copies_before_restart = set(tmp_path.glob("warehouse/journals/lake/copies/*"))

    overwrite_keeping_mtime(tmp_path / "lake/shop.json", post(2))
    query = incremental_ingest(spark, lake, warehouse.root)
    query.awaitTermination()
    assert values(warehouse.read(RAW_MESSAGES), "message_id") == [1, 2]
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert (
        set(tmp_path.glob("warehouse/journals/lake/copies/*")) == copies_before_restart
    )


def test_large_file_is_replayed_in_splits_from_its_copy(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_posts_json(first_id):
        return f"[{', '.join(map(post, range(first_id, first_id + 5)))}]"

    monkeypatch.setattr(splits, "_RANGE_BYTES", 100)
    lake = Lake(write_tree(tmp_path / "lake", {"shop.json": make_posts_json(0)}))
    with stop_at_publication(), pytest.raises(StreamingQueryException, match="Stopped"):
        incremental_ingest(spark, lake, warehouse.root).awaitTermination()

    overwrite_keeping_mtime(tmp_path / "lake/shop.json", make_posts_json(5))
    incremental_ingest(spark, lake, warehouse.root).awaitTermination()
    stored = values(
        warehouse.read(RAW_MESSAGES), "message_id", "source_file", "record_pos"
    )
    assert stored == [(n, "shop.json", n % 5) for n in range(10)]


def test_running_stream_detects_overwrites_and_skips_loaded_files(
    spark, tmp_path, warehouse
):
    lake = Lake(write_tree(tmp_path / "lake", {"a.json": post(1), "b.json": post(2)}))
    load_lake(spark, [lake], warehouse.root, NOW)
    query = incremental_ingest(spark, lake, warehouse.root, every="1 second")
    try:
        query.processAllAvailable()
        overwrite_keeping_mtime(tmp_path / "lake/a.json", post(3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(RAW_MESSAGES), "message_id") == [1, 2, 3]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_notification_mode_reads_only_announced_files(tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(splits, "_RANGE_BYTES", 100)
    files = {
        "large.json": "\n".join(map(post, range(6))),
        "small.json": post(6),
        "z.json": post(7),
    }
    path_args = [
        f"--lake={write_tree(tmp_path / 'lake', files)}",
        f"--warehouse={warehouse.root}",
    ]
    for announced_files in (
        ["large.json", "missing.json"],
        ["large.json", "small.json"],
    ):
        main(["announce", *path_args, *announced_files])
    main(["stream-lake", *path_args, "--announced", f"--layout={Layout.LINES}"])
    audit = values(warehouse.read(LOAD_AUDIT), "source_file", "records", "inserted")
    assert audit == [("large.json", 6, 6), ("small.json", 1, 1)]
