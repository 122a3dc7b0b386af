"""Build, refresh and validate the warehouse's star schema, and register it as SQL views."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.times import timestamp_literal
from channelmart.operators import marts
from channelmart.operators.quality import Check, quality_report, warehouse_checks
from channelmart.operators.skew import prefilter_by_keys
from channelmart.operators.staging import stg_messages
from channelmart.session import materialize
from channelmart.sources.warehouse import Warehouse, run_label
from channelmart.tables import (
    CHECK_RESULTS,
    DIM_CHANNELS,
    DIM_DATES,
    FCT_IMAGE_DETECTIONS,
    FCT_MESSAGES,
    MART_PROGRESS,
    POST_KEY,
    RAW_DETECTIONS,
    RAW_MESSAGES,
    RUN_STATUS,
    STORED_TABLES,
)

log = logging.getLogger(__name__)

_FACT_KEY = ["raw_id", *POST_KEY]


def build_marts(
    spark: SparkSession,
    warehouse_root: str,
    as_of: datetime,
    *,
    label: str | None = None,
) -> None:
    """Rebuild the four marts from the raw tables.

    A rebuild reassigns the channel surrogate keys, so the marts are published atomically: readers
    see either all the old tables or all the new ones, even if the job fails partway through.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(label or run_label("build marts", as_of)) as step:
        folders = warehouse.folders(RAW_MESSAGES)
        posts = stg_messages(warehouse.read(RAW_MESSAGES, folders), as_of)
        channels = step.replace(DIM_CHANNELS, marts.dim_channels(posts))
        step.replace(DIM_DATES, marts.dim_dates_of_channels(channels))
        messages = step.replace(
            FCT_MESSAGES, _cluster_facts(marts.fct_messages(posts, channels))
        )
        detections = marts.fct_image_detections(
            warehouse.read(RAW_DETECTIONS), messages, channels
        )
        step.replace(FCT_IMAGE_DETECTIONS, detections)
        step.replace(MART_PROGRESS, _build_progress_row(spark, folders, as_of))


def refresh_marts(
    spark: SparkSession,
    warehouse_root: str,
    as_of: datetime,
    *,
    loaded_before: datetime | None = None,
) -> None:
    """Load new posts incrementally, without rewriting facts or reassigning channel keys.

    The previous run recorded its watermarks and the raw folders it read. Only posts it did not
    process are anti-joined against the fact table, including late arrivals with old load times.
    Updated raw rows and new detections are only picked up by ``build_marts``.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("refresh marts", as_of)) as step:
        folders = warehouse.folders(RAW_MESSAGES)
        raw = _read_incremental_rows(warehouse, folders)
        if loaded_before:
            raw = raw.filter(F.col("loaded_at") < timestamp_literal(loaded_before))
        posts = stg_messages(raw, as_of)
        facts = prefilter_by_keys(
            warehouse.read(FCT_MESSAGES).select(*_FACT_KEY), posts, _FACT_KEY
        )
        existing_keys = facts.select(F.struct(*_FACT_KEY).alias("known"))
        new_posts = materialize(
            posts.join(
                existing_keys, F.struct(*_FACT_KEY) == existing_keys["known"], "anti"
            )
        )
        updated_channels = marts.extend_dim_channels(
            warehouse.read(DIM_CHANNELS), new_posts
        )
        channels = step.replace(DIM_CHANNELS, updated_channels)
        step.replace(DIM_DATES, marts.dim_dates_of_channels(channels))
        step.append(
            FCT_MESSAGES, _cluster_facts(marts.fct_messages(new_posts, channels))
        )
        step.replace(
            MART_PROGRESS, _build_progress_row(spark, folders, as_of, loaded_before)
        )


def _read_incremental_rows(warehouse: Warehouse, folders: list[str]) -> DataFrame:
    """Read unprocessed raw rows, using simple range predicates to allow Parquet file skipping."""
    watermark_cols = [
        F.unix_micros(name).alias(name) for name in ("as_of", "loaded_before")
    ]
    progress = (
        warehouse.read(MART_PROGRESS).select("raw_folders", *watermark_cols).first()
    )
    processed_folders = set(folders) & set(progress and progress.raw_folders or [])
    new_rows = warehouse.read(
        RAW_MESSAGES, (folder for folder in folders if folder not in processed_folders)
    )
    if not processed_folders:
        return new_rows
    is_unprocessed = F.col("message_date") > F.timestamp_micros(F.lit(progress.as_of))
    if progress.loaded_before is not None:
        is_unprocessed |= F.col("loaded_at") >= F.timestamp_micros(
            F.lit(progress.loaded_before)
        )
    return new_rows.union(
        warehouse.read(RAW_MESSAGES, sorted(processed_folders)).filter(is_unprocessed)
    )


def _cluster_facts(facts: DataFrame) -> DataFrame:
    """Range-partition and sort facts so that single-channel reads can skip most Parquet files."""
    sort_cols = ["channel_name", "message_date", "raw_id"]
    return facts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _build_progress_row(
    spark: SparkSession,
    folders: list[str],
    as_of: datetime,
    loaded_before: datetime | None = None,
) -> DataFrame:
    load_cutoff = timestamp_literal(loaded_before) if loaded_before else F.lit(None)
    raw_folders = F.from_json(F.lit(json.dumps(folders)), "array<string>")
    row = spark.range(1, numPartitions=1).select(
        timestamp_literal(as_of), load_cutoff, raw_folders
    )
    return row.toDF(*MART_PROGRESS.columns)


def check_marts(
    spark: SparkSession,
    warehouse_root: str,
    run_time: datetime,
    checks: Sequence[Check] | None = None,
    *,
    label: str | None = None,
) -> tuple[bool, DataFrame]:
    """Run the data quality checks and store their results and the run status.

    Returns whether all checks passed, and a DataFrame of per-check results.
    """
    warehouse = Warehouse(spark, warehouse_root)
    report = quality_report(
        _load_tables(warehouse, run_time), checks or warehouse_checks(run_time)
    )
    with warehouse.step(label or run_label("check marts", run_time)) as step:
        results = step.append(
            CHECK_RESULTS, report.withColumn("run_time", timestamp_literal(run_time))
        )
        failed_checks = results.filter("NOT passed").collect()
        status = spark.range(1, numPartitions=1).select(
            timestamp_literal(run_time).alias("run_time"),
            F.lit(len(failed_checks)).alias("failed_checks"),
            F.lit("failed" if failed_checks else "passed").alias("status"),
        )
        step.append(RUN_STATUS, status)
    for table, column, check, failure_count, *_ in failed_checks:
        log.warning(
            "check %s on %s.%s has %d failures", check, table, column, failure_count
        )
    return not failed_checks, results.drop("run_time")


def register_views(spark: SparkSession, warehouse_root: str, as_of: datetime) -> None:
    """Register every stored table, plus ``stg_messages``, as a temporary view for ``spark.sql``."""
    for name, df in _load_tables(Warehouse(spark, warehouse_root), as_of).items():
        df.createOrReplaceTempView(name)


def _load_tables(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    tables = warehouse.read_together(STORED_TABLES.values())
    return tables | {"stg_messages": stg_messages(tables[RAW_MESSAGES.name], as_of)}
