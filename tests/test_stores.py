"""Tests for paginated listings, file version stamps and the directory tree writer."""

from __future__ import annotations

import os
import tracemalloc

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException

from channelmart.sources import lake, stores, tree_writer
from channelmart.sources.files import image_scan
from channelmart.sources.stores import Store, pages
from channelmart.sources.tree_writer import write_tree
from channelmart.sources.walk import describe_files, open_store
from channelmart.tables import RAW_MESSAGES
from tests import helpers
from tests.helpers import at, make_df, overwrite_keeping_mtime, values


def read_tree_contents(root):
    """Map each file's relative path to its text, and each empty directory's to None."""
    leaves = (
        path for path in root.rglob("*") if path.is_file() or not any(path.iterdir())
    )
    return {
        str(p.relative_to(root)): p.read_text() if p.is_file() else None for p in leaves
    }


def stamps(store):
    return {file.relative_path: file.stamp for file in store.walk()}


def test_version_stamp_detects_content_change_with_same_mtime_and_size(tmp_path):
    root = helpers.write_tree(tmp_path, {"a/1.json": "one", "2.json": "two"})
    list(pages(Store(root).walk()))
    before = stamps(Store(root, "first run"))
    overwrite_keeping_mtime(tmp_path / "a/1.json", "ONE")
    after = stamps(Store(root, "second run"))
    assert [name for name in before if before[name] != after[name]] == ["a/1.json"]


def test_store_without_reliable_versions_generates_new_stamps_per_run(tmp_path):
    root = helpers.write_tree(tmp_path, {"a/1.json": "one", "a/_SUCCESS": ""})

    def make_generic_store(run_id):
        store = Store(root, run_id)
        store.files = SubTreeFileSystem("/", LocalFileSystem())
        return store

    assert stamps(make_generic_store("first")).keys() == {"a/1.json"}
    assert stamps(make_generic_store("first")) == stamps(make_generic_store("first"))
    assert stamps(make_generic_store("first")) != stamps(make_generic_store("second"))
    assert (
        make_generic_store("").stamps_last
        and not make_generic_store("first").stamps_last
    )


def test_listing_memory_does_not_grow_with_file_count(tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "_ENTRIES_PER_PAGE", 200)

    def measure_peak_memory(count):
        root = helpers.write_tree(
            tmp_path / str(count), {f"{n}.jpg": "" for n in range(count)}
        )
        tracemalloc.start()
        assert sum(map(len, pages(Store(root).children()))) == count
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    measure_peak_memory(1)
    assert measure_peak_memory(8_000) < 1.5 * measure_peak_memory(800)


def test_reads_all_files_across_listing_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "_ENTRIES_PER_PAGE", 7)
    images = {
        f"shop/{'old/' * (n % 9 == 0)}{n}.jpg": str(n).encode() for n in range(100)
    }
    images_df = image_scan(spark, helpers.write_tree(tmp_path, images), "")
    assert values(images_df.dropna(), "image_path", "file_bytes") == sorted(
        images.items()
    )


def test_write_overwrites_only_target_files_and_can_set_mtime(spark, tmp_path):
    root = helpers.write_tree(tmp_path, {"a/kept": "kept", "a/1": "old"})
    rows = [
        ("a/1", "y", None),
        ("a/1", "x", None),
        ("b ሰ%20/c/2", "", at("2025-06-19 10:00")),
    ]
    write_tree(
        spark.createDataFrame(rows, "path string, text string, time timestamp"), root
    )
    assert read_tree_contents(tmp_path) == {
        "a/kept": "kept",
        "a/1": "xy",
        "b ሰ%20/c/2": "",
    }
    paths_df = spark.createDataFrame(
        [(rows[2][0],), (rows[2][0],), ("gone",), ("a",), (None,)]
    )
    metadata_df = describe_files(paths_df, open_store(spark, root))
    assert values(metadata_df, "modified_at", "size") == [(rows[2][2], 0)]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    root = helpers.write_tree(tmp_path / "tree", {"a/1": "old"})
    df = spark.range(40).selectExpr(
        "if(id = 7, 'z/../../out', concat('a/', id))", "'new'"
    )
    with pytest.raises(PythonException, match="no path within a tree"):
        write_tree(df, root)
    assert read_tree_contents(tmp_path) == {"tree/a/1": "old"}


def test_successful_task_retry_leaves_no_partial_output(spark, tmp_path, monkeypatch):
    def fail_first_attempt(store, name, _time):
        if TaskContext.get().attemptNumber() == 0:
            store.create(f"{name}.half-written").close()
            raise OSError("a made-up loss of the task")

    monkeypatch.setattr(Store, "set_time", fail_first_attempt)
    df = spark.newSession().range(3).selectExpr("concat('a/', id)", "'whole'", "now()")
    write_tree(df, str(tmp_path))
    assert read_tree_contents(tmp_path) == {f"a/{n}": "whole" for n in range(3)}


def test_lake_round_trips_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.madeup.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    root = "viewfs://madeup/data/lake"
    for posts in ({"A/b": 1, "other": 2, None: 3, "ሰ" * 99: 4}, {"a/b": 5}):
        records = (
            {"channel_name": name, "views": views} for name, views in posts.items()
        )
        df = make_df(spark, RAW_MESSAGES, records)
        lake.lake_json_write(
            df.selectExpr("*", "DATE '2025-06-23' AS scrape_date"), root
        )
    assert values(lake.read_landed(spark, root), "views") == [2, 3, 4, 5]
    [file] = tmp_path.glob("lake/scrape_date=2025-06-23/channel_slug=a%2Fb/*.json")
    assert '"message_id":null' in file.read_text()


@pytest.fixture
def renames(monkeypatch, tmp_path):
    """Return a function listing the task attempt ID of each rename ("None" outside a task)."""
    log_path = tmp_path / "renames"
    original_move = Store.move

    def move_and_log(store, name, to):
        original_move(store, name, to)
        task_context = TaskContext.get()
        with log_path.open("a") as file:
            file.write(f"{task_context and task_context.taskAttemptId()}\n")

    monkeypatch.setattr(Store, "move", move_and_log)
    return lambda: log_path.read_text().split()


@pytest.mark.usefixtures("group_route")
@pytest.mark.parametrize("whole_folders", [False, True])
def test_staged_files_are_committed_by_multiple_tasks(
    spark, tmp_path, renames, whole_folders
):
    df = spark.range(300).selectExpr("concat('a/', id % 10, '/', id)", "string(id)")
    write_tree(df, str(tmp_path / "tree"), whole_folders=whole_folders)
    assert read_tree_contents(tmp_path / "tree") == {
        f"a/{n % 10}/{n}": str(n) for n in range(300)
    }
    assert "None" not in renames() and len(set(renames())) > 1


def test_commit_resumes_after_task_failure(spark, tmp_path, monkeypatch):
    original_move = Store.move

    def move_then_fail_first_attempt(store, name, to):
        original_move(store, name, to)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of the task")

    monkeypatch.setattr(Store, "move", move_then_fail_first_attempt)
    root = helpers.write_tree(tmp_path, {"a/0": "old", "a/kept": "kept"})
    write_tree(
        spark.newSession().range(40).selectExpr("concat('a/', id)", "'new'"), root
    )
    assert read_tree_contents(tmp_path) == {"a/kept": "kept"} | {
        f"a/{n}": "new" for n in range(40)
    }


def test_commit_merges_into_directory_created_by_concurrent_task(tmp_path):
    class ConcurrentWriteStore(Store):
        def move(self, name, to):
            helpers.write_tree(tmp_path, {"a/theirs": "theirs"})
            super().move(name, to)

    root = helpers.write_tree(tmp_path, {"drafts/a/ours": "ours"})
    tree_writer._move_staged_files(ConcurrentWriteStore(root), "drafts", "")
    assert read_tree_contents(tmp_path / "a") == {"ours": "ours", "theirs": "theirs"}
