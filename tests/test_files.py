"""Tests for reading directory trees into DataFrames."""

from __future__ import annotations

import pytest

from channelmart.sources import files, walk
from channelmart.sources.stores import Store
from tests.helpers import plan_of, values, write_tree

IMAGES = {"a b/1.jpg": b"1", 'ሰላም/x%20 "y", [z].png': b"2", "a/old/3.webp": b"3"}
IGNORED_FILES = {"a/4.JPG": b"4", "a/5.gif": b"5", "a/6.jpg.tmp": b"6"}


def test_image_paths_are_independent_of_mount_point(spark, tmp_path):
    expected = IMAGES | {"a/empty.jpeg": b"", "a/.7.jpg": b"7", "_shop/_8.jpg": b"8"}
    root = write_tree(tmp_path / "images" / "my ሰ%20 mount", expected | IGNORED_FILES)
    actual = values(files.image_scan(spark, root), "image_path", "file_bytes")
    assert actual == sorted(
        (f"data/raw/images/{name}", data) for name, data in expected.items()
    )


def test_unrecognized_filesystem_raises():
    with pytest.raises(ValueError, match="Unrecognized filesystem"):
        Store("unheardof://bucket/images")


def test_skips_only_writer_metadata_and_staging_files(spark, tmp_path):
    writer_files = [
        "_SUCCESS",
        ".a.csv.crc",
        "_temporary/0/b.csv",
        ".spark-staging-1f/c.csv",
        ".staging-2e",
    ]
    data_files = [".hidden/d.csv", "_e.csv"]
    root = write_tree(tmp_path, dict.fromkeys(writer_files + data_files, ""))
    assert values(files.read_csv_files(spark, root), "file_path") == data_files


def test_scan_reads_all_files_across_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(walk, "_BYTES_PER_BATCH", 2)
    contents = {f"{number}.jpg": str(number).encode() for number in range(100)}
    images = files.image_scan(spark, write_tree(tmp_path, contents), "")
    assert values(images, "image_path", "file_bytes") == sorted(contents.items())


def test_already_seen_files_are_not_opened(spark, tmp_path):
    seen_paths = spark.createDataFrame([("1.jpg",)], "image_path string")
    root = write_tree(tmp_path, {"1.jpg": b"1", "2.jpg": b"2"})
    images = files.image_scan(spark, root, "", seen=seen_paths)
    (tmp_path / "1.jpg").unlink()
    assert values(images, "file_bytes") == [b"2"]


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_directory_returns_no_files(spark, tmp_path, name):
    assert files.lake_files(spark, str(tmp_path / name)).isEmpty()


def test_accepts_a_single_file_path(spark, tmp_path):
    csv_files = files.read_csv_files(
        spark, write_tree(tmp_path, {"run.csv": "a,b"}) + "/run.csv"
    )
    assert values(csv_files, "file_path", "file_text") == [("run.csv", "a,b")]


@pytest.mark.parametrize(("small_file", "is_dealt_out"), [(10, True), (2**20, False)])
def test_only_mid_sized_parquet_input_is_repartitioned(
    spark, data_dir, monkeypatch, small_file, is_dealt_out
):
    path = f"{data_dir}/sf0.001/detection_csv_files.parquet"
    monkeypatch.setattr(files, "_SMALL_FILE", small_file)
    csv_files = files.read_csv_files(spark, path)
    assert ("Exchange" in plan_of(csv_files)) == is_dealt_out
    assert values(csv_files) == values(spark.read.parquet(path))
