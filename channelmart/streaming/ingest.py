"""Incrementally ingest lake files and photos into the raw tables.

Records are deduplicated against the warehouse itself. That state never expires, also covers batch
loads, and needs no watermark, which would drop late-arriving posts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.defaults import IMAGE_EXTENSIONS, IMAGE_ROOT
from channelmart.functions.times import utc_now
from channelmart.operators.inference import Detector
from channelmart.plans.enrichment import score_images, scored_images
from channelmart.plans.lake_load import (
    Lake,
    loaded_versions,
    record_file_stamps,
    store_files,
)
from channelmart.sources.arrivals import read_new_files
from channelmart.sources.files import image_scan, is_packed, lake_files, unseen
from channelmart.sources.lake import Layout, build_lake_source, parse_files
from channelmart.sources.splits import get_split_threshold_bytes
from channelmart.sources.warehouse import Step, Warehouse
from channelmart.streaming.sinks import BatchHandler, start_stream
from channelmart.streaming.watch import WatchedFolder
from channelmart.tables import FILE_STAMPS, Table

Clock = Callable[[], datetime]

# Failed images have no detection rows, so without this table they would be retried on every poll.
IMAGE_STAMPS = Table("image_stamps", {"image_path": "string", "stamp": "binary"})


def stream_lake_files(
    files: DataFrame,
    warehouse_root: str,
    *,
    name: str = "lake",
    layout: Layout = Layout.DOCUMENTS,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of lake files, keeping the earliest-arriving version of each message."""
    load_batch = _make_load_handler(layout, "modified_at", clock)
    return start_stream(files, warehouse_root, name, load_batch, every=every)


def get_watched_lake(
    warehouse: Warehouse, lake: Lake, name: str = "lake"
) -> WatchedFolder:
    """Return the folder the named ``incremental_ingest`` stream watches, for file notifications."""
    return WatchedFolder(
        warehouse, name, lake.root, build_lake_source(*lake).extensions, FILE_STAMPS
    )


def incremental_ingest(
    spark: SparkSession,
    lake: Lake,
    warehouse_root: str,
    *,
    name: str = "lake",
    first_by: str = "modified_at",
    clock: Clock = utc_now,
    every: str | None = None,
    announced: bool = False,
) -> StreamingQuery:
    """Load new and overwritten lake files, even if their modification time is unchanged.

    Within a batch, the ``first_by`` column determines file precedence. Each lake that feeds a
    warehouse needs a unique ``name``, which identifies its checkpoint. An ``announced`` stream
    never lists the lake, and only loads files announced through ``get_watched_lake``.
    """
    load_batch = _make_load_handler(lake.layout, first_by, clock)
    if is_packed(lake.root):
        files = lake_files(spark, lake.root, streaming=True)
        return start_stream(files, warehouse_root, name, load_batch, every=every)

    watched_folder = get_watched_lake(Warehouse(spark, warehouse_root), lake, name)
    syntax = build_lake_source(*lake).syntax

    def load_new_files(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, batch_id: int
    ) -> None:
        new_files = read_new_files(
            batch_df, watched_folder.copies, syntax, loaded_versions(warehouse)
        )
        load_batch(warehouse, step, new_files.texts, batch_id)
        record_file_stamps(step, new_files.stamps)

    return watched_folder.start(
        load_new_files,
        every=every,
        announced=announced,
        largest=get_split_threshold_bytes(),
    )


def stream_images(
    images: DataFrame,
    warehouse_root: str,
    detector: Detector,
    *,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of images, writing each image's detections once and recording failures."""
    return start_stream(
        images,
        warehouse_root,
        "images",
        _make_enrich_handler(detector, clock),
        every=every,
    )


def get_watched_images(warehouse: Warehouse, image_store: str) -> WatchedFolder:
    """Return the folder that ``watch_images`` watches, for file notifications."""
    return WatchedFolder(
        warehouse, "images", image_store, IMAGE_EXTENSIONS, IMAGE_STAMPS
    )


def watch_images(
    spark: SparkSession,
    image_store: str,
    warehouse_root: str,
    detector: Detector,
    *,
    clock: Clock = utc_now,
    every: str | None = None,
    announced: bool = False,
) -> StreamingQuery:
    """Score images as they arrive in a store. A failed image is retried if it is rewritten."""
    if is_packed(image_store):
        images = image_scan(spark, image_store, streaming=True)
        return stream_images(images, warehouse_root, detector, clock=clock, every=every)

    target_warehouse = Warehouse(spark, warehouse_root)
    prefix = f"{IMAGE_ROOT}/"
    watched_folder = get_watched_images(target_warehouse, image_store)
    if not (every or announced):
        scored = scored_images(target_warehouse).filter(
            F.col("image_path").startswith(prefix)
        )
        watched_folder.survey(
            leave_out=scored.select(F.substr("image_path", F.lit(len(prefix) + 1)))
        )

    def enrich_batch(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, batch_id: int
    ) -> None:
        path = F.concat(F.lit(prefix), "relative_path").alias("image_path")
        images = batch_df.select(path, "stamp", F.col("content").alias("file_bytes"))
        step.append(IMAGE_STAMPS, images.select(*IMAGE_STAMPS.columns))
        _make_enrich_handler(detector, clock)(warehouse, step, images, batch_id)

    # Only the first scored version of a photo is stored, so a replay can safely score a newer one.
    return watched_folder.start(
        enrich_batch, every=every, announced=announced or not every, keep_copies=False
    )


def _make_load_handler(layout: Layout, first_by: str, clock: Clock) -> BatchHandler:
    def load_batch(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, _batch_id: int
    ) -> None:
        parsed_files = parse_files(batch_df, layout).withColumn(
            "precedence", F.col(first_by)
        )
        store_files(warehouse, step, parsed_files, clock())

    return load_batch


def _make_enrich_handler(detector: Detector, clock: Clock) -> BatchHandler:
    def enrich_batch(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, _batch_id: int
    ) -> None:
        new_images = unseen(batch_df, scored_images(warehouse, among=batch_df))
        score_images(warehouse, step, new_images, detector, clock())

    return enrich_batch
