"""Run the daily pipeline end to end on a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.functions.times import timestamp_literal
from channelmart.plans.daily import JobPaths, run_daily
from channelmart.queries.activity import top_posts
from channelmart.queries.images import IMAGE_ENRICHMENT_SQL, snapshot_detector
from channelmart.queries.lake import (
    SCRAPE_TO_LAKE_SQL,
    TYPED_RECORDS_SQL,
    first_versions_sql,
)
from channelmart.queries.marts import FCT_IMAGE_DETECTIONS_SQL, TABLE_SCAN_SQL
from channelmart.queries.snapshot import (
    Inputs,
    Source,
    as_of,
    path_of,
    create_scratch_warehouse,
)
from channelmart.session import create_scratch_folder
from channelmart.sources.warehouse import Warehouse
from channelmart.tables import (
    CHANNEL_LISTS,
    DIM_CHANNELS,
    FCT_IMAGE_DETECTIONS,
    FCT_MESSAGES,
    IMAGE_FILES,
    LAKE_FILES,
    POST_EXPORTS,
    RAW_DETECTIONS,
    RAW_MESSAGES,
)


def channel_standings(
    spark: SparkSession, warehouse_root: str, run_time: datetime
) -> DataFrame:
    """Summarize each channel after a run, with its detection count and top post's view share.

    Reuses the view totals that the run already aggregated into the channel dimension.
    """
    warehouse = Warehouse(spark, warehouse_root)
    most_viewed = top_posts(
        spark, Inputs(warehouse=warehouse_root, as_of=run_time), limit=1
    )
    detection_counts = (
        warehouse.read(FCT_IMAGE_DETECTIONS).groupBy("channel_key").count()
    )
    channels = warehouse.read(DIM_CHANNELS).join(
        detection_counts, "channel_key", "left"
    )
    return channels.join(most_viewed, "channel_name", "left").select(
        timestamp_literal(run_time).alias("run_time"),
        "channel_name",
        "channel_key",
        "last_post_date",
        "total_posts",
        "avg_views",
        F.zeroifnull("count").alias("detection_rows"),
        F.try_divide("views", "total_views").alias("top_view_share"),
    )


def daily_warehouse_run(spark: SparkSession, source: Source) -> DataFrame:
    """Run every pipeline stage and return each channel with totals from both fact tables."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES, RAW_DETECTIONS)
    paths = JobPaths(
        exports=path_of(source, POST_EXPORTS),
        channel_lists=path_of(source, CHANNEL_LISTS),
        lake=path_of(source, LAKE_FILES),
        images=path_of(source, IMAGE_FILES),
        landing=create_scratch_folder(spark, "lake"),
        csv=create_scratch_folder(spark, "export"),
        warehouse=warehouse.root,
    )
    run_daily(
        spark,
        paths,
        snapshot_detector(spark, source),
        as_of(source),
        rescore_images=True,
    )

    messages = warehouse.read(FCT_MESSAGES)
    view_totals = messages.groupBy("channel_key").agg(
        F.sum("views").alias("total_views")
    )
    detection_counts = (
        warehouse.read(FCT_IMAGE_DETECTIONS).groupBy("channel_key").count()
    )
    channels = (
        warehouse.read(DIM_CHANNELS)
        .drop("total_views")
        .join(view_totals, "channel_key")
    )
    channel_totals = channels.join(detection_counts, "channel_key", "left")
    return channel_totals.select(
        *channels.columns, F.zeroifnull("count").alias("detection_rows")
    )


_INCOMING = f"({TYPED_RECORDS_SQL}) UNION ALL BY NAME ({SCRAPE_TO_LAKE_SQL})"
_INSERTED = first_versions_sql(
    _INCOMING, "scrape_date NULLS FIRST, source_file, record_pos"
)
DAILY_WAREHOUSE_RUN_SQL = f"""
WITH all_messages AS (FROM raw_messages UNION ALL BY NAME ({_INSERTED})),
     all_detections AS (FROM raw_detections UNION ALL BY NAME ({IMAGE_ENRICHMENT_SQL}))
SELECT * FROM (
    WITH raw_messages AS (FROM all_messages), raw_detections AS (FROM all_detections)
    SELECT channels.*, count(detected_class) AS detection_rows
    FROM ({TABLE_SCAN_SQL}) channels LEFT JOIN ({FCT_IMAGE_DETECTIONS_SQL}) USING (channel_key)
    GROUP BY ALL
)
"""
