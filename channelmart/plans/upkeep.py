"""Maintenance jobs that rewrite a stored table.

Each job writes the new version alongside the old one and swaps it in at the end, so an interrupted
job loses no data. Jobs that modify rows return the new table with an extra column describing the
change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.analytics.sketches import MONTHLY_SUMMARIES, monthly_summaries
from channelmart.functions.paths import parent_folder
from channelmart.operators.detections import keep_latest_load
from channelmart.operators.ingest import (
    apply_edits,
    find_missing_posts,
    get_latest_versions,
    backfill_timestamp,
)
from channelmart.operators.skew import prefilter_by_keys
from channelmart.operators.staging import stg_messages
from channelmart.session import materialize
from channelmart.sources.files import read_parquet
from channelmart.sources.warehouse import Warehouse, run_label
from channelmart.tables import (
    POST_EXPORTS,
    POST_KEY,
    RAW_DETECTIONS,
    RAW_MESSAGES,
    Table,
)


def upsert_messages(
    spark: SparkSession, exports_path: str, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Upsert the latest fetched text and counters into the raw messages table.

    Regular loads keep only the first version of a post. Only folders that contain updated rows
    are rewritten.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("upsert messages", run_time)) as step:
        latest = materialize(
            get_latest_versions(read_parquet(spark, exports_path, POST_EXPORTS))
        )
        folders = warehouse.folders(RAW_MESSAGES)
        existing = warehouse.read(RAW_MESSAGES, folders)
        edited_folders = (
            _find_edited_folders(warehouse, existing, latest) if folders else []
        )
        updated = apply_edits(warehouse.read(RAW_MESSAGES, edited_folders), latest)
        inserted = find_missing_posts(
            existing, latest, step.last_id(RAW_MESSAGES), run_time
        )
        merged = updated.unionByName(inserted, allowMissingColumns=True)
        written = step.replace(RAW_MESSAGES, merged, only=edited_folders)
    unchanged = warehouse.read(
        RAW_MESSAGES, (folder for folder in folders if folder not in edited_folders)
    )
    return written.unionByName(unchanged.withColumn("merge_action", F.lit("unchanged")))


def _find_edited_folders(
    warehouse: Warehouse, existing: DataFrame, latest: DataFrame
) -> list[str]:
    candidates = prefilter_by_keys(
        existing.select("*", "_metadata.file_path"), latest, POST_KEY
    )
    updated = apply_edits(candidates, latest).filter("merge_action = 'updated'")
    # An external file registered in place has its own entry in the table's folder list.
    file_path = F.col("file_path")
    external_files = [f for f in warehouse.folders(RAW_MESSAGES) if ":" in f]
    is_external = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))).isin(
        external_files
    )
    paths = updated.select(
        F.when(is_external, file_path).otherwise(parent_folder(file_path))
    ).distinct()
    return warehouse.folders_holding(
        RAW_MESSAGES, (path for (path,) in paths.collect())
    )


def backfill_edit_dates(
    spark: SparkSession, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Backfill ``edit_date`` for every stored message from its raw JSON payload."""
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("backfill edit dates", run_time)) as step:
        return step.replace(
            RAW_MESSAGES, backfill_timestamp(warehouse.read(RAW_MESSAGES))
        )


def prune_detections(
    spark: SparkSession, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Delete superseded detections, keeping only the latest load of each image."""
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("prune detections", run_time)) as step:
        return step.replace(
            RAW_DETECTIONS, keep_latest_load(warehouse.read(RAW_DETECTIONS))
        )


def compact_table(
    spark: SparkSession, warehouse_root: str, table: Table, run_time: datetime
) -> None:
    """Compact the small files left by repeated appends into a few large files."""
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label(f"compact {table.name}", run_time)) as step:
        step.replace(table, warehouse.read(table).hint("rebalance"))


def summarize_months(
    spark: SparkSession, warehouse_root: str, as_of: datetime
) -> DataFrame:
    """Store monthly sketches so that longer periods can be queried without rescanning posts."""
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("summarize months", as_of)) as step:
        posts = stg_messages(warehouse.read(RAW_MESSAGES), as_of)
        return step.replace(MONTHLY_SUMMARIES, monthly_summaries(posts))
