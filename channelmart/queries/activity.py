"""Posting activity and engagement queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import activity, engagement
from channelmart.queries.snapshot import POSTS_SQL, TYPE_SQL, Source, read, read_posts
from channelmart.tables import RAW_DETECTIONS


def channel_daily_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return a gap-filled daily time series per channel, with rolling 7-day and running totals."""
    return activity.channel_daily_trends(read_posts(spark, source))


CHANNEL_DAILY_TRENDS_SQL = f"""
WITH posts AS (SELECT *, message_date::DATE AS activity_date FROM ({POSTS_SQL})), days AS (
    SELECT channel_name,
           unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM posts GROUP BY channel_name
)
SELECT *, (sum(message_count) OVER (channel ROWS 6 PRECEDING))::BIGINT AS messages_7d,
       (sum(total_views) OVER (channel ROWS 6 PRECEDING))::BIGINT AS views_7d,
       (sum(message_count) OVER channel)::BIGINT AS messages_to_date
FROM (
    SELECT channel_name, activity_date, count(raw_id) AS message_count,
           coalesce(sum(views), 0)::BIGINT AS total_views
    FROM days LEFT JOIN posts USING (channel_name, activity_date) GROUP BY ALL
) WINDOW channel AS (PARTITION BY channel_name ORDER BY activity_date)
"""


def activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals and subtotals by channel type, year, quarter and month."""
    return activity.activity_rollup(read_posts(spark, source))


ACTIVITY_ROLLUP_SQL = f"""
SELECT (4 - bit_count(grouping(channel_type, year, quarter, month)))::INT AS depth,
       channel_type, year, quarter, month, count(*) AS posts,
       count(DISTINCT channel_name) AS channels, count(*) FILTER (has_image) AS posts_with_images,
       sum(views)::BIGINT AS total_views, sum(forwards)::BIGINT AS total_forwards
FROM (
    SELECT *, {TYPE_SQL} AS channel_type, year(message_date)::INT AS year,
           quarter(message_date)::INT AS quarter, month(message_date)::INT AS month
    FROM ({POSTS_SQL})
) GROUP BY ROLLUP (channel_type, year, quarter, month) HAVING count(*) > 0
"""


def posting_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return post counts and relative views by channel type, weekday and hour."""
    return activity.posting_heatmap(read_posts(spark, source))


POSTING_HEATMAP_SQL = f"""
SELECT channel_type, day_of_week, hour_of_day, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_type) AS share_of_type,
       avg(relative_views) AS avg_relative_views
FROM (
    SELECT {TYPE_SQL} AS channel_type, dayofweek(message_date)::INT AS day_of_week,
           hour(message_date)::INT AS hour_of_day,
           views / nullif(avg(views) OVER (PARTITION BY channel_name), 0) AS relative_views
    FROM ({POSTS_SQL})
) GROUP BY channel_type, day_of_week, hour_of_day
"""


def channel_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly channel retention, with cohorts defined by the month of the first post."""
    return activity.channel_cohort_retention(read_posts(spark, source))


CHANNEL_COHORT_RETENTION_SQL = f"""
WITH posts AS (
    SELECT channel_name, date_trunc('month', message_date)::DATE AS posted,
           min(posted) OVER (PARTITION BY channel_name) AS cohort_month,
           datediff('month', cohort_month, posted) AS months_since, max(posted) OVER () AS latest
    FROM ({POSTS_SQL})
), months AS (
    SELECT cohort_month, count(DISTINCT channel_name) AS cohort_channels,
           unnest(range(datediff('month', cohort_month, max(latest)) + 1)) AS months_since
    FROM posts GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_channels,
       count(DISTINCT channel_name) AS active_channels, count(channel_name) AS posts,
       active_channels / cohort_channels AS retention
FROM months LEFT JOIN posts USING (cohort_month, months_since) GROUP BY 1, 2, 3
"""


def top_posts(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most viewed posts for each channel."""
    return engagement.top_posts(read_posts(spark, source), limit)


TOP_POSTS_SQL = f"""
SELECT channel_name,
       (row_number() OVER (channel ORDER BY views DESC, forwards DESC, raw_id))::INT AS post_rank,
       raw_id, message_id, message_date, views, forwards,
       views / nullif(sum(views) OVER channel, 0) AS view_share,
       forwards / nullif(views, 0) AS forward_rate
FROM ({POSTS_SQL}) WINDOW channel AS (PARTITION BY channel_name) QUALIFY post_rank <= 10
"""


def viral_posts(
    spark: SparkSession, source: Source, lookback: int = 20, min_lift: float = 5.0
) -> DataFrame:
    """Return posts with at least ``min_lift`` times their channel's rolling median views.

    The median is taken over the channel's previous ``lookback`` posts.
    """
    return engagement.viral_posts(read_posts(spark, source), lookback, min_lift)


VIRAL_POSTS_SQL = f"""
SELECT raw_id, channel_name, message_id, message_date, views,
       median(views::DOUBLE) OVER recent AS baseline_views, views / baseline_views AS lift
FROM ({POSTS_SQL})
WINDOW recent AS (
    PARTITION BY channel_name ORDER BY message_date, raw_id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 20 AND baseline_views > 0 AND views >= 5 * baseline_views
"""


def engagement_by_image_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate views and forwards by channel type and image category."""
    detections = read(spark, source, RAW_DETECTIONS)
    return engagement.engagement_by_image_category(
        read_posts(spark, source), detections
    )


ENGAGEMENT_BY_IMAGE_CATEGORY_SQL = f"""
SELECT {TYPE_SQL} AS channel_type,
       coalesce(latest, if(has_image, 'unscored', 'no_image')) AS content_kind, count(*) AS posts,
       avg(views) AS avg_views, median(views::DOUBLE) AS median_views, avg(forwards) AS avg_forwards
FROM ({POSTS_SQL}) LEFT JOIN (
    SELECT message_id, channel_name, arg_max(image_category, detection_id) AS latest
    FROM raw_detections WHERE detected_class IS NOT NULL AND image_category IS NOT NULL GROUP BY ALL
) USING (message_id, channel_name) GROUP BY ALL
"""


def cross_channel_reposts(
    spark: SparkSession, source: Source, min_length: int = 40
) -> DataFrame:
    """Count reposts of identical text for each pair of origin and copying channels."""
    return engagement.cross_channel_reposts(read_posts(spark, source), min_length)


CROSS_CHANNEL_REPOSTS_SQL = f"""
SELECT origin_channel, channel_name AS copying_channel, count(*) AS reposts,
       count(DISTINCT message_text) AS texts, median(hours) AS median_delay_hours
FROM (
    SELECT *, first(channel_name) OVER copies AS origin_channel,
           (epoch_us(message_date) - epoch_us(first(message_date) OVER copies)) / 3.6e9 AS hours
    FROM ({POSTS_SQL}) WHERE message_length >= 40
    WINDOW copies AS (PARTITION BY message_text ORDER BY message_date, raw_id)
) WHERE origin_channel <> channel_name GROUP BY ALL
"""
