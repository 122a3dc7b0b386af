"""Tests for atomic commits of warehouse steps and for shared scratch storage."""

from __future__ import annotations

import json
from unittest import mock

import pytest

from channelmart.session import (
    CHECKPOINT_DIR,
    configure,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from channelmart.sources.folders import Folder
from channelmart.sources.warehouse import Warehouse, table_scan
from channelmart.tables import Table
from tests.helpers import Stopped, settings, values, write_table, write_tree

ONE = Table("one", {"id": "bigint"})
OTHER = Table("other", {"id": "bigint"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_appends_accumulate_until_table_is_replaced(spark, warehouse):
    assert warehouse.read(ONE).dtypes == [("id", "bigint")]
    for index in range(12):
        with warehouse.step(f"append {index}") as step:
            step.append(ONE, spark.range(index, index + 1))
    snapshot_df = warehouse.read(ONE)
    with warehouse.step("replace") as step:
        step.replace(ONE, snapshot_df.filter("id > 9"))
    assert values(warehouse.read(ONE)) == [10, 11]
    assert values(snapshot_df) == list(range(12))
    assert values(warehouse.output("append 3", ONE)) == [3]


def test_small_appends_are_compacted_and_empty_appends_skipped(spark, warehouse):
    for batch_id in range(20):
        with warehouse.step(f"batch {batch_id}", forget="batch") as step:
            step.append(
                ONE, spark.range(batch_id, batch_id + (batch_id < 18), numPartitions=1)
            )
    assert values(warehouse.read(ONE)) == list(range(18))
    assert len(warehouse.folders(ONE)) == 3
    assert warehouse.is_done("batch 19") and not warehouse.is_done("batch 3")


def test_latest_manifest_is_found_without_directory_listing(warehouse, tmp_path):
    manifests = {
        f"{n:010d}.json": json.dumps({"steps": {str(n): {}}}) for n in range(1, 20_001)
    }
    write_tree(tmp_path / "warehouse" / "manifests", manifests)
    for max_probes in (80, 2):
        with mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as spy:
            assert warehouse.is_done("20000")
        assert spy.call_count <= max_probes


def test_last_id_is_tracked_without_rescanning_table(spark, warehouse, tmp_path):
    table = Table("numbered", {"id": "bigint"}, id_column="id")
    warehouse.adopt(table, write_table(tmp_path / "old.parquet", table, [{"id": 4}]))
    with warehouse.step("first") as step:
        step.append(table, spark.range(step.last_id(table) + 1, 8))
    (tmp_path / "old.parquet").write_text("no longer Parquet")
    with warehouse.step("second") as step:
        assert step.last_id(table) == 7


def test_aborted_step_leaves_tables_unchanged(spark, warehouse):
    with pytest.raises(Stopped), warehouse.step("both") as step:
        step.append(ONE, spark.range(3))
        step.replace(OTHER, spark.range(3))
        raise Stopped
    assert not warehouse.is_done("both")
    assert warehouse.read(ONE).isEmpty()
    assert warehouse.read(OTHER).isEmpty()


def test_concurrent_writers_conflict_only_on_the_same_table(spark, warehouse):
    with warehouse.step("a") as outer, warehouse.step("b") as inner:
        outer.append(ONE, spark.range(1))
        inner.append(OTHER, spark.range(1))
    with pytest.raises(RuntimeError), warehouse.step("c") as outer, warehouse.step(
        "d"
    ) as inner:
        outer.replace(ONE, spark.range(5, 6))
        inner.append(ONE, spark.range(1, 2))
    assert values(warehouse.read(ONE)) == [0, 1]


def test_registering_existing_parquet_is_idempotent(warehouse, tmp_path):
    path = write_table(tmp_path / "elsewhere.parquet", ONE, [{"id": 4}])
    warehouse.adopt(ONE, path)
    warehouse.adopt(ONE, path)
    assert values(warehouse.read(ONE)) == [4]


def test_rejects_unknown_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="unknown table"):
        table_scan(spark, warehouse.root, "dim_typo")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_short_lived_scratch_deletes_only_folders_created_in_scope(spark):
    before = create_scratch_folder(spark, "rows")
    with short_lived_scratch():
        within = create_scratch_folder(spark, "rows")
    after = create_scratch_folder(spark, "rows")
    assert [Folder(spark, path).exists() for path in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(session, "rows")


def test_configure_preserves_caller_settings(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        assert configure(spark).conf.get(key) == "false"
