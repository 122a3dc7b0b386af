"""Queries for staging, the star schema, and its build and refresh jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.operators import marts, staging
from channelmart.plans.marts import build_marts, refresh_marts
from channelmart.queries.snapshot import (
    AS_OF_SQL,
    POSTS_SQL,
    TYPE_SQL,
    Source,
    as_of,
    read,
    read_posts,
    create_scratch_warehouse,
)
from channelmart.sources import warehouse as stored
from channelmart.tables import (
    DIM_CHANNELS,
    DIM_DATES,
    FCT_IMAGE_DETECTIONS,
    FCT_MESSAGES,
    MESSAGE_FIELDS,
    RAW_DETECTIONS,
    RAW_MESSAGES,
)


def valid_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw messages that pass staging validation, before cleaning."""
    valid = staging.valid_messages(read(spark, source, RAW_MESSAGES), as_of(source))
    return valid.select("raw_id", *MESSAGE_FIELDS)


VALID_MESSAGES_SQL = f"""
SELECT raw_id, {", ".join(MESSAGE_FIELDS)} FROM raw_messages
WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date <= {AS_OF_SQL}
"""


def stg_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validated, cleaned posts."""
    return read_posts(spark, source).drop("raw_id")


STG_MESSAGES_SQL = f"SELECT * EXCLUDE (raw_id) FROM ({POSTS_SQL})"


def channel_type(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each channel's type from its name."""
    return marts.channel_type(
        read_posts(spark, source).select("channel_name").distinct()
    )


CHANNEL_TYPE_SQL = (
    f"SELECT DISTINCT channel_name, {TYPE_SQL} AS channel_type FROM ({POSTS_SQL})"
)


def channel_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate first and last post dates, post counts and views per channel."""
    return marts.channel_stats(read_posts(spark, source))


CHANNEL_STATS_SQL = f"""
SELECT channel_name, min(message_date) AS first_post_date, max(message_date) AS last_post_date,
       count(*) AS total_posts, sum(views)::BIGINT AS total_views,
       (((200 * sum(views) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12, 2)
           AS avg_views
FROM ({POSTS_SQL}) GROUP BY channel_name
"""


def dim_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the channel dimension."""
    return marts.dim_channels(read_posts(spark, source)).drop("total_views")


DIM_CHANNELS_SQL = f"""
SELECT count(*) OVER (ORDER BY channel_name) AS channel_key, channel_name,
       {TYPE_SQL} AS channel_type, * EXCLUDE (channel_name, total_views)
FROM ({CHANNEL_STATS_SQL})
"""


def date_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest post dates."""
    return marts.date_bounds(read_posts(spark, source))


DATE_BOUNDS_SQL = f"""
SELECT min(message_date)::DATE AS min_date, max(message_date)::DATE AS max_date FROM ({POSTS_SQL})
"""


def date_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Generate one row per date from the earliest post to the latest."""
    return marts.date_spine(read_posts(spark, source))


DATE_SPINE_SQL = f"""
SELECT min_date + unnest(range(max_date - min_date + 1))::INT AS full_date FROM ({DATE_BOUNDS_SQL})
"""


def dim_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension."""
    return marts.dim_dates(read_posts(spark, source))


DIM_DATES_SQL = f"""
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, day(d)::INT AS day_of_month,
       week(d)::INT AS week_of_year, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year, isodow(d) > 5 AS is_weekend
FROM ({DATE_SPINE_SQL}) spine(d)
"""


def attach_channel_key(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the channel surrogate key for each post."""
    posts = read_posts(spark, source)
    keyed_posts = marts.attach_channel_key(posts, marts.dim_channels(posts))
    return keyed_posts.select("raw_id", "message_id", "channel_name", "channel_key")


ATTACH_CHANNEL_KEY_SQL = f"""
SELECT raw_id, message_id, channel_name, dense_rank() OVER (ORDER BY channel_name) AS channel_key
FROM ({POSTS_SQL})
"""


def fct_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Build the message fact table."""
    posts = read_posts(spark, source)
    return marts.fct_messages(posts, marts.dim_channels(posts)).drop("raw_id")


FCT_MESSAGES_SQL = f"""
SELECT message_id, dense_rank() OVER (ORDER BY channel_name) AS channel_key,
       strftime(message_date, '%Y%m%d')::INT AS date_key, channel_name, message_text,
       message_length, views, forwards, has_media, has_image, message_date, loaded_at
FROM ({POSTS_SQL})
"""


def fct_image_detections(spark: SparkSession, source: Source) -> DataFrame:
    """Build the image detection fact table."""
    detections = read(spark, source, RAW_DETECTIONS)
    return marts.fct_image_detections(detections, fct_messages(spark, source))


FCT_IMAGE_DETECTIONS_SQL = f"""
SELECT {", ".join(FCT_IMAGE_DETECTIONS.columns)}
FROM raw_detections LEFT JOIN ({FCT_MESSAGES_SQL}) USING (message_id, channel_name)
WHERE detected_class IS NOT NULL
"""


def table_scan(
    spark: SparkSession, source: Source, name: str = DIM_CHANNELS.name
) -> DataFrame:
    """Build the marts, then read a warehouse table by name."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES, RAW_DETECTIONS)
    build_marts(spark, warehouse.root, as_of(source))
    return stored.table_scan(spark, warehouse.root, name)


TABLE_SCAN_SQL = f"""
SELECT channels.*, total_views
FROM ({DIM_CHANNELS_SQL}) channels JOIN ({CHANNEL_STATS_SQL}) USING (channel_name)
"""


def warehouse_build(spark: SparkSession, source: Source) -> DataFrame:
    """Write the marts, aggregate both fact tables by channel and date, and join the dimensions."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES, RAW_DETECTIONS)
    build_marts(spark, warehouse.root, as_of(source))

    keys = ["channel_key", "date_key"]
    daily_totals = (
        warehouse.read(FCT_MESSAGES)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_if("has_image").alias("messages_with_images"),
            F.sum("views").alias("total_views"),
            F.sum("forwards").alias("total_forwards"),
            F.sum("message_length").alias("total_length"),
        )
    )
    return (
        daily_totals.join(
            warehouse.read(FCT_IMAGE_DETECTIONS).groupBy(*keys).count(), keys, "left"
        )
        .join(warehouse.read(DIM_CHANNELS).drop("total_views"), "channel_key")
        .join(warehouse.read(DIM_DATES), "date_key")
        .select(
            *keys,
            "channel_name",
            "channel_type",
            "full_date",
            "is_weekend",
            *daily_totals.drop(*keys).columns,
            F.zeroifnull("count").alias("detection_rows"),
        )
    )


WAREHOUSE_BUILD_SQL = f"""
WITH days AS (
    SELECT channel_key, date_key, channel_name, {TYPE_SQL} AS channel_type,
           message_date::DATE AS full_date, isodow(message_date) > 5 AS is_weekend,
           count(*) AS messages, count(*) FILTER (has_image) AS messages_with_images,
           sum(views)::BIGINT AS total_views, sum(forwards)::BIGINT AS total_forwards,
           sum(message_length)::BIGINT AS total_length
    FROM ({FCT_MESSAGES_SQL}) GROUP BY ALL
), detected AS (
    SELECT channel_key, date_key, count(*) AS n FROM ({FCT_IMAGE_DETECTIONS_SQL}) GROUP BY ALL
)
SELECT days.*, coalesce(n, 0) AS detection_rows
FROM days LEFT JOIN detected USING (channel_key, date_key)
"""

FIRST_BUILD = datetime(2025, 4, 1, tzinfo=UTC)


def marts_incremental_refresh(
    spark: SparkSession, source: Source, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build from loads before ``first_build``, refresh the rest, and count facts per channel."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    refresh_marts(spark, warehouse.root, as_of(source), loaded_before=first_build)
    refresh_marts(spark, warehouse.root, as_of(source))

    matched_facts = warehouse.read(FCT_MESSAGES).join(
        warehouse.read(DIM_DATES), "date_key", "semi"
    )
    channels = warehouse.read(DIM_CHANNELS).drop("total_views")
    fact_counts = channels.join(
        matched_facts.groupBy("channel_key").count(), "channel_key", "left"
    )
    return fact_counts.select(
        *channels.columns, F.zeroifnull("count").alias("fact_rows")
    )


MARTS_INCREMENTAL_REFRESH_SQL = f"""
SELECT row_number() OVER (ORDER BY is_new, channel_name) AS channel_key,
       * EXCLUDE (channel_key, is_new), total_posts AS fact_rows
FROM ({DIM_CHANNELS_SQL}) JOIN (
    SELECT channel_name, min(loaded_at) >= TIMESTAMPTZ '{FIRST_BUILD}' AS is_new
    FROM ({POSTS_SQL}) GROUP BY ALL
) USING (channel_name)
"""
