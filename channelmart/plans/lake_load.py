"""Load the JSON lake into the raw message table, or compact it to Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.paths import path_date
from channelmart.functions.times import timestamp_literal
from channelmart.operators.ingest import (
    SOURCE_POSITION_COLUMNS,
    audit_total,
    deduplicate_against_keys,
    build_load_audit,
    record_group,
    record_key,
)
from channelmart.operators.ordering import with_new_ids
from channelmart.operators.unions import union_all
from channelmart.plans.figures import log_metrics
from channelmart.sources.arrivals import find_new_files
from channelmart.sources.key_index import KeyIndex
from channelmart.sources.lake import (
    Layout,
    lake_json_scan,
    build_lake_source,
    parse_files,
    raw_project,
)
from channelmart.sources.verdicts import get_validation_results, get_rejected_files
from channelmart.sources.warehouse import Step, Warehouse, run_label
from channelmart.tables import FILE_STAMPS, LOAD_AUDIT, QUARANTINE, RAW_MESSAGES

MESSAGE_KEYS = KeyIndex(RAW_MESSAGES, record_key, record_group)

_FILE_VERSION = ["file_path", "modified_at", "digest"]


class Lake(NamedTuple):
    """A lake's root path and file layout."""

    root: str
    layout: Layout = Layout.DOCUMENTS


def load_lake(
    spark: SparkSession,
    lakes: Sequence[Lake],
    warehouse_root: str,
    run_time: datetime,
    *,
    landed_by: datetime | None = None,
    job: str = "load lake",
) -> DataFrame:
    """Insert the first version of each new message, and return the per-file audit.

    Duplicates are resolved by lake order, then by path. An invalid file is quarantined in full
    without affecting other files. The load is idempotent per ``job`` and ``run_time``. Later runs
    load only new or rewritten files, even if a rewrite kept the same modification time and size.
    Files that landed after ``landed_by`` are deferred to a later run.
    """
    warehouse = Warehouse(spark, warehouse_root)
    label = run_label(job, run_time)
    if not warehouse.is_done(label):
        with warehouse.step(label) as step:
            history = {
                "seen": warehouse.read(FILE_STAMPS),
                "loaded": loaded_versions(warehouse),
            }
            parsed, stamps = [], []
            for precedence, lake in enumerate(lakes):
                new_files = find_new_files(
                    spark, build_lake_source(*lake), landed_by=landed_by, **history
                )
                files = parse_files(new_files.texts, lake.layout)
                parsed.append(files.withColumn("precedence", F.lit(precedence)))
                stamps.append(new_files.stamps)
            store_files(warehouse, step, union_all(parsed), run_time)
            record_file_stamps(step, *stamps)
    return warehouse.output(label, LOAD_AUDIT)


def loaded_versions(warehouse: Warehouse) -> DataFrame:
    """Return the path, modification time and digest of every accepted or rejected file."""
    audit = warehouse.read(LOAD_AUDIT).withColumnRenamed("source_file", "file_path")
    return audit.select(*_FILE_VERSION)


def record_file_stamps(step: Step, *stamps: DataFrame | None) -> None:
    """Record the files this load has read so that later loads can skip opening them."""
    if stamp_dfs := [df for df in stamps if df is not None]:
        step.append(FILE_STAMPS, union_all(stamp_dfs))


def store_files(
    warehouse: Warehouse, step: Step, parsed: DataFrame, loaded_at: datetime
) -> None:
    """Append the new messages from parsed files, the rejected files and the audit in ``step``.

    Deduplication orders files by their ``precedence`` column, then by path.
    """
    records = raw_project(parsed, "precedence")
    existing_keys = MESSAGE_KEYS.stored_keys(warehouse, near=records)
    new_records = deduplicate_against_keys(
        existing_keys, records, ["precedence", *SOURCE_POSITION_COLUMNS]
    )
    timestamped = new_records.drop("precedence").withColumn(
        "loaded_at", timestamp_literal(loaded_at)
    )
    with_ids = with_new_ids(timestamped, step.last_id(RAW_MESSAGES), "raw_id")
    record_load(warehouse, step, parsed, step.append(RAW_MESSAGES, with_ids), loaded_at)


def record_load(
    warehouse: Warehouse,
    step: Step,
    parsed: DataFrame,
    inserted: DataFrame,
    loaded_at: datetime,
) -> None:
    """Append the load audit and quarantine rejected files in ``step``, and log the totals."""
    audit = build_load_audit(parsed, inserted).withColumn(
        "loaded_at", timestamp_literal(loaded_at)
    )
    log_metrics("loaded", audit_total(step.append(LOAD_AUDIT, audit)).first().asDict())
    _quarantine_rejected_files(warehouse, step, parsed)


def _quarantine_rejected_files(
    warehouse: Warehouse, step: Step, parsed: DataFrame
) -> None:
    """Quarantine rejected files, skipping file versions that are already quarantined."""
    quarantined = warehouse.read(QUARANTINE)
    step.append(
        QUARANTINE, get_rejected_files(parsed).join(quarantined, _FILE_VERSION, "anti")
    )


def quarantine_lake(
    spark: SparkSession, lake: Lake, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Quarantine invalid lake files without loading valid ones, and return the quarantine table."""
    warehouse = Warehouse(spark, warehouse_root)
    with warehouse.step(run_label("quarantine lake", run_time)) as step:
        _quarantine_rejected_files(warehouse, step, lake_json_scan(spark, *lake))
    return warehouse.read(QUARANTINE)


def compact_lake(spark: SparkSession, lake: Lake, folder: str) -> DataFrame:
    """Compact a lake to Parquet in ``<folder>/records``, and return that table.

    ``<folder>/files`` lists every file with its record count or rejection reason. Both tables use
    dynamic partition overwrite on ``scrape_date``. The source lake is not modified.
    """
    parsed = lake_json_scan(spark, *lake)
    records = raw_project(parsed).withColumn(
        "scrape_date", path_date(F.col("source_file"))
    )
    files = get_validation_results(parsed).withColumn(
        "scrape_date", path_date(F.col("file_path"))
    )
    for name, df in {"records": records, "files": files}.items():
        # Rebalance so small date partitions get one file and large ones are split into several.
        writer = df.hint("rebalance", "scrape_date").write.partitionBy("scrape_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{folder}/{name}", "overwrite"
        )
    return spark.read.schema(records.schema).parquet(f"{folder}/records")
