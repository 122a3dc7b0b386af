"""Run object detection on the image store, and load or export the raw detection table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.paths import parent_folder
from channelmart.functions.times import timestamp_literal
from channelmart.operators.detections import failed_images, rows_from_replies
from channelmart.operators.inference import Detector, detect_objects
from channelmart.operators.ordering import with_new_ids
from channelmart.operators.reports import detection_summary
from channelmart.operators.skew import join_lookup, prefilter_by_keys
from channelmart.plans.figures import report_metrics
from channelmart.plans.lake_load import record_load, record_file_stamps
from channelmart.session import materialize
from channelmart.sources.arrivals import NewFiles, find_new_files
from channelmart.sources.detections_csv import (
    get_accepted_rows,
    build_csv_source,
    detections_csv_write,
    parse_files,
)
from channelmart.sources.files import image_scan, filter_landed_by
from channelmart.sources.key_index import KeyIndex
from channelmart.sources.verdicts import get_rejected_files
from channelmart.sources.warehouse import Step, Warehouse, run_label
from channelmart.tables import FAILED_IMAGES, FILE_STAMPS, LOAD_AUDIT, RAW_DETECTIONS

SCORED_PATHS = KeyIndex(
    RAW_DETECTIONS,
    key=lambda: F.col("image_path").cast("binary"),
    group=lambda: parent_folder(F.col("image_path")),
)


def scored_images(warehouse: Warehouse, among: DataFrame | None = None) -> DataFrame:
    """Return the ``image_path`` of images that already have detection rows.

    With ``among``, the result is prefiltered to those images but may still include others. If
    ``among`` is small, only the index buckets near its paths are read and nothing is shuffled.
    """
    keys = SCORED_PATHS.stored_keys(warehouse, near=among)
    paths = keys.select(F.col("key").cast("string").alias("image_path"))
    return paths if among is None else prefilter_by_keys(paths, among, ["image_path"])


def enrich_images(
    spark: SparkSession,
    image_store: str,
    warehouse_root: str,
    detector: Detector,
    run_time: datetime,
    *,
    csv_folder: str | None = None,
    skip_known: bool = True,
    landed_by: datetime | None = None,
) -> DataFrame:
    """Score images, store the detections, failures and summary, and return this run's detections.

    With ``skip_known``, images that have detection rows are skipped; failed images have none and
    are retried on the next run. With ``csv_folder``, this run's detections also overwrite the
    export there. Images that landed after ``landed_by`` are deferred to a later run. Idempotent
    per ``run_time``.
    """
    warehouse = Warehouse(spark, warehouse_root)
    label = run_label("enrich images", run_time)
    if not warehouse.is_done(label):
        scored_paths = scored_images(warehouse) if skip_known else None
        with warehouse.step(label) as step:
            images = filter_landed_by(
                image_scan(spark, image_store, seen=scored_paths), landed_by
            )
            detections = score_images(warehouse, step, images, detector, run_time)
            if csv_folder:
                detections_csv_write(detections, csv_folder)
            report_metrics(step, "detected", detection_summary(detections), run_time)
    return warehouse.output(label, RAW_DETECTIONS)


def score_images(
    warehouse: Warehouse,
    step: Step,
    images: DataFrame,
    detector: Detector,
    run_time: datetime,
) -> DataFrame:
    """Run the detector once on the images, and append the detections and failures in ``step``."""
    responses = materialize(detector(images))
    step.append(FAILED_IMAGES, failed_images(responses, run_time))
    detections = rows_from_replies(responses, run_time)
    return detections_append(warehouse, step, detections, run_time, skip_known=False)


def detections_append(
    warehouse: Warehouse,
    step: Step,
    detections: DataFrame,
    loaded_at: datetime,
    *,
    skip_known: bool = True,
) -> DataFrame:
    """Append detections with ids and a load time. ``skip_known`` skips already scored images."""
    if skip_known:
        scored_paths = scored_images(warehouse, among=detections).distinct()
        detections = join_lookup(detections, scored_paths, ["image_path"], "anti")
    timestamped = detections.withColumn("loaded_at", timestamp_literal(loaded_at))
    with_ids = with_new_ids(timestamped, step.last_id(RAW_DETECTIONS), "detection_id")
    return step.append(RAW_DETECTIONS, with_ids)


def list_objects(
    images: DataFrame,
    warehouse_root: str,
    detector: Detector,
    classes: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Run a detector on the images and return all bounding boxes, storing only the failures."""
    responses = materialize(detector(images))
    warehouse = Warehouse(images.sparkSession, warehouse_root)
    with warehouse.step(run_label("list objects", run_time)) as step:
        step.append(FAILED_IMAGES, failed_images(responses, run_time))
    return detect_objects(responses, classes)


def load_detection_csvs(
    spark: SparkSession, csv_root: str, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Append detections from CSV files, atomically per file, and return the per-file audit.

    Files are identified by their content and their path relative to ``csv_root``, so modified
    files are reloaded and unchanged files are skipped. Rejected files are quarantined and retried
    on later runs.
    """
    warehouse = Warehouse(spark, warehouse_root)
    label = run_label("load detection files", run_time)
    if not warehouse.is_done(label):
        with warehouse.step(label) as step:
            new_files = _find_unloaded_csvs(warehouse, csv_root)
            parsed = parse_files(new_files.texts)
            detections = get_accepted_rows(parsed)
            inserted = detections_append(
                warehouse, step, detections, run_time, skip_known=False
            )
            record_load(warehouse, step, parsed, inserted, run_time)
            if new_files.stamps is not None:
                rejected = get_rejected_files(parsed)
                record_file_stamps(
                    step, new_files.stamps.join(rejected, "file_path", "anti")
                )
    return warehouse.output(label, LOAD_AUDIT)


def _find_unloaded_csvs(warehouse: Warehouse, csv_root: str) -> NewFiles:
    accepted = warehouse.read(LOAD_AUDIT).filter(F.col("status") == "loaded")
    loaded = accepted.select(F.col("source_file").alias("file_path"), "digest")
    seen = warehouse.read(FILE_STAMPS)
    return find_new_files(
        warehouse.spark, build_csv_source(csv_root), seen=seen, loaded=loaded
    )


def export_detections(
    spark: SparkSession, warehouse_root: str, csv_folder: str
) -> None:
    """Export the full raw detection table to ``csv_folder``, overwriting the previous export."""
    detections_csv_write(
        Warehouse(spark, warehouse_root).read(RAW_DETECTIONS), csv_folder
    )
