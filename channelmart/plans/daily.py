"""Recurring jobs: load landed data, enrich images, rebuild the marts and run quality checks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from channelmart.functions.times import utc_now
from channelmart.operators.inference import Detector
from channelmart.plans.enrichment import enrich_images, load_detection_csvs
from channelmart.plans.lake_load import Lake, load_lake
from channelmart.plans.landing import land_new_posts
from channelmart.plans.marts import build_marts, check_marts
from channelmart.sources.lake import Layout
from channelmart.sources.warehouse import Warehouse, run_label
from channelmart.tables import RUN_STATUS


@dataclass(frozen=True)
class JobPaths:
    """Input and output paths for the daily job."""

    exports: str  # Fetched posts, as Parquet.
    channel_lists: str  # Channel allowlists, as Parquet.
    lake: str  # JSON documents written directly by collectors; read-only.
    images: str  # The image store; read-only.
    landing: str  # The part of the lake that this job writes, as JSON Lines.
    csv: str  # Output folder for the run's detections, as CSV.
    warehouse: str


@dataclass(frozen=True)
class LandingPaths:
    """Read-only input paths where upstream producers land files for a scheduled run."""

    lake: str
    images: str
    csv: str


def run_daily(
    spark: SparkSession,
    paths: JobPaths,
    detector: Detector,
    run_time: datetime,
    *,
    rescore_images: bool = False,
) -> bool:
    """Land and load posts in parallel with image enrichment, then build and check the marts.

    Returns whether the checks passed; failed checks do not roll back the marts. Rerunning with
    the same ``run_time`` skips completed stages.
    """
    root = paths.warehouse

    def ingest_posts() -> None:
        # Collector files take precedence, so they can be loaded before landing finishes.
        landing_args = (paths.exports, paths.channel_lists, paths.landing)
        _run_concurrently(
            spark,
            lambda: land_new_posts(spark, *landing_args, root, run_time),
            lambda: load_lake(spark, [Lake(paths.lake)], root, run_time),
        )
        load_lake(
            spark,
            [Lake(paths.landing, Layout.LINES)],
            root,
            run_time,
            job="load landing",
        )

    def ingest_images() -> None:
        options = {"csv_folder": paths.csv, "skip_known": not rescore_images}
        enrich_images(spark, paths.images, root, detector, run_time, **options)

    _run_concurrently(spark, ingest_posts, ingest_images)
    return _build_and_check(spark, root, run_time)


def run_scheduled(
    spark: SparkSession,
    paths: LandingPaths,
    warehouse_root: str,
    detector: Detector,
    run_time: datetime | None = None,
) -> bool:
    """Ingest files from upstream producers, then build and check the marts like ``run_daily``.

    Lake files and images that landed after ``run_time`` (default: now) are deferred to a later
    run. Detection CSVs are loaded last, with no cutoff; each version of a file is loaded once.
    """
    root, now = warehouse_root, run_time or utc_now()
    _run_concurrently(
        spark,
        lambda: load_lake(spark, [Lake(paths.lake)], root, now, landed_by=now),
        lambda: enrich_images(spark, paths.images, root, detector, now, landed_by=now),
    )
    load_detection_csvs(spark, paths.csv, root, now)
    return _build_and_check(spark, root, now)


def _run_concurrently(spark: SparkSession, *stages: Callable[[], object]) -> None:
    """Run stages concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(len(stages)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage)) for stage in stages
        ]
    for future in futures:
        future.result()


def _build_and_check(
    spark: SparkSession, warehouse_root: str, run_time: datetime
) -> bool:
    warehouse = Warehouse(spark, warehouse_root)
    build_label, check_label = (
        run_label(f"daily {stage}", run_time) for stage in ("build", "check")
    )
    if not warehouse.is_done(build_label):
        build_marts(spark, warehouse.root, run_time, label=build_label)
    if not warehouse.is_done(check_label):
        check_marts(spark, warehouse.root, run_time, label=check_label)
    return warehouse.output(check_label, RUN_STATUS).first()["status"] == "passed"
