"""Test reading a lake partitioned by scrape date and channel."""

from __future__ import annotations

import json
from datetime import date

import pytest

from channelmart.queries.lake import lake_json_write
from channelmart.sources import files, lake, splits, stores
from channelmart.tables import LAKE_FILES, MESSAGE_FIELDS, RAW_MESSAGES
from tests.helpers import NOW, make_df, values, write_table, write_tree


def write_to_lake(spark, root, records):
    """Write records to June 2025 date partitions, using ``views`` as the day of the month."""
    df = make_df(spark, RAW_MESSAGES, records)
    lake.lake_json_write(
        df.selectExpr("*", "make_date(2025, 6, views) scrape_date"), str(root)
    )
    return df


def test_read_landed_avoids_centralized_file_listing(spark, tmp_path):
    expected_df = write_to_lake(
        spark, tmp_path, ({"channel_name": f"c{n}", "views": 1} for n in range(300))
    )
    landed_df = lake.read_landed(spark, str(tmp_path))
    assert values(landed_df, *MESSAGE_FIELDS) == values(expected_df, *MESSAGE_FIELDS)
    assert not [name for name in landed_df.inputFiles() if name.endswith(".json")]


def test_read_landed_skips_hidden_files_and_prunes_partitions(spark, tmp_path):
    write_to_lake(
        spark, tmp_path, ({"channel_name": "a", "views": day} for day in (1, 2, None))
    )
    write_tree(
        tmp_path / "scrape_date=2025-06-01", {"_a.json": "{}", ".b/c.json": "{}"}
    )
    landed_df = lake.read_landed(spark, str(tmp_path))
    (tmp_path / "scrape_date=2025-06-02/channel_slug=a/messages.json").unlink()
    assert values(landed_df.filter("scrape_date = DATE '2025-06-01'"), "views") == [1]
    assert values(landed_df.filter("scrape_date IS NULL"), "views") == [None]


@pytest.mark.parametrize("range_bytes", [1, 100, 1_000])
def test_reads_each_record_once_across_file_splits(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(splits, "_RANGE_BYTES", range_bytes)
    monkeypatch.setattr(stores, "_USUAL_LINE_BYTES", 64)
    records = [{"message_text": "ሰላም\r\n\u2028" * n, "views": 1} for n in range(20)]
    expected_df = write_to_lake(spark, tmp_path, records * 2)
    landed_df = lake.read_landed(spark, str(tmp_path))
    assert values(landed_df, *MESSAGE_FIELDS) == values(expected_df, *MESSAGE_FIELDS)


def test_rewritten_lake_read_task_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_read_tasks(num_channels):
        records = [
            {"message_id": n, "channel_name": f"c{n}"} for n in range(num_channels)
        ]
        file_row = {
            "file_path": "2025-06-16/all.json",
            "file_text": json.dumps(records),
        }
        write_table(
            tmp_path / "lake_files.parquet",
            LAKE_FILES,
            [file_row | {"modified_at": NOW}],
        )
        rewritten_df = lake_json_write(spark, str(tmp_path))
        expected = [(date(2025, 6, 16), n, f"c{n}") for n in range(num_channels)]
        assert (
            values(rewritten_df, "scrape_date", "message_id", "channel_name")
            == expected
        )
        return rewritten_df.rdd.getNumPartitions()

    parallelism = spark.sparkContext.defaultParallelism
    assert count_read_tasks(200 * parallelism) == count_read_tasks(20 * parallelism)


@pytest.fixture
def packed(tmp_path):
    """Return a Parquet directory with 100 synthetic single-post lake files in one row group."""
    posts = (json.dumps({"message_id": n, "channel_name": f"c{n}"}) for n in range(100))
    rows = (
        {"file_path": f"2025-06-16/{n}.json", "file_text": post, "modified_at": NOW}
        for n, post in enumerate(posts)
    )
    write_table(tmp_path / "lake_files.parquet/part-0.parquet", LAKE_FILES, rows)
    return str(tmp_path / "lake_files.parquet")


def test_parses_single_large_row_group_in_parallel(
    spark, tmp_path, monkeypatch, packed
):
    monkeypatch.setattr(files, "_SMALL_FILE", 10)
    # Each parsing task writes one temporary file, so the file count equals the task count.
    assert len(lake.lake_json_scan(spark, packed).inputFiles()) > 1
    rewritten_df = lake_json_write(spark, str(tmp_path))
    expected = [(date(2025, 6, 16), n, f"c{n}") for n in range(100)]
    assert values(rewritten_df, "scrape_date", "message_id", "channel_name") == expected


@pytest.mark.parametrize(
    ("small_file", "row_group", "pattern"),
    [(2**20, 2**20, ""), (0, 1, ""), (0, 2**20, "/*.parquet")],
)
def test_skips_repartition_for_small_or_huge_directories_and_globs(
    spark, monkeypatch, packed, small_file, row_group, pattern
):
    monkeypatch.setattr(files, "_SMALL_FILE", small_file)
    monkeypatch.setattr(files, "_ROW_GROUP", row_group)
    files_df = files.lake_files(spark, packed + pattern)
    assert files.repartition_for_parsing(files_df, packed + pattern) is files_df
