"""Queries for the standard reports and their intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.defaults import IMAGE_CATEGORIES, SEARCH_RESULTS
from channelmart.operators import marts, reports
from channelmart.queries.marts import CHANNEL_STATS_SQL, DIM_DATES_SQL, FCT_MESSAGES_SQL
from channelmart.queries.snapshot import (
    POSTS_SQL,
    TERMS_SQL,
    TYPE_SQL,
    Source,
    read,
    read_posts,
    read_texts,
)
from channelmart.tables import RAW_DETECTIONS

CHANNEL = "ZelvoraPharmaHub"
KEYWORD = "vitamin"


def tokenize(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize posts into one row per term occurrence."""
    return reports.tokenize(read_texts(spark, source)).select(
        "raw_id", "channel_name", "term"
    )


TOKENIZE_SQL = f"SELECT raw_id, channel_name, term FROM ({TERMS_SQL})"


def term_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return frequency statistics for every term."""
    return reports.term_counts(read_texts(spark, source))


TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS mention_count, count(DISTINCT raw_id) AS message_count,
       count(DISTINCT channel_name) AS channel_count,
       min(message_date) AS first_seen, max(message_date) AS last_seen
FROM ({TERMS_SQL}) GROUP BY term
"""


def top_terms(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the most frequently mentioned terms."""
    return reports.top_terms(read_texts(spark, source), limit)


TOP_TERMS_SQL = (
    f"SELECT term, mention_count FROM ({TERM_COUNTS_SQL}) ORDER BY 2 DESC, 1 LIMIT 10"
)


def channel_summary(
    spark: SparkSession, source: Source, channel_name: str = CHANNEL
) -> DataFrame:
    """Return a channel's type and posting statistics."""
    return reports.channel_summary(
        _build_channel_attributes(read_posts(spark, source)), channel_name
    )


CHANNEL_SUMMARY_SQL = f"""
SELECT channel_name, {TYPE_SQL} AS channel_type, total_posts, avg_views::DOUBLE AS avg_views,
       first_post_date, last_post_date
FROM ({CHANNEL_STATS_SQL}) WHERE channel_name = '{CHANNEL}'
"""


def channel_calendar(
    spark: SparkSession, source: Source, channel_name: str = CHANNEL
) -> DataFrame:
    """Join a channel's message facts to the date dimension."""
    posts = read_posts(spark, source)
    channels = marts.dim_channels(posts)
    facts = marts.fct_messages(posts, channels)
    dates = marts.dim_dates_of_channels(channels)
    calendar = reports.channel_calendar(facts, dates, channel_name)
    return calendar.select("channel_key", "message_id", "views", *dates.columns)


CHANNEL_CALENDAR_SQL = f"""
SELECT channel_key, message_id, views, dates.*
FROM ({FCT_MESSAGES_SQL}) JOIN ({DIM_DATES_SQL}) dates USING (date_key)
WHERE channel_name = '{CHANNEL}'
"""


def daily_activity(
    spark: SparkSession, source: Source, channel_name: str = CHANNEL
) -> DataFrame:
    """Return a channel's daily post and view counts."""
    return reports.daily_activity(read_posts(spark, source), channel_name)


DAILY_ACTIVITY_SQL = f"""
SELECT channel_name, strftime(message_date, '%Y-%m-%d') AS activity_date,
       count(*) AS message_count, sum(views)::BIGINT AS total_views
FROM ({POSTS_SQL}) WHERE channel_name = '{CHANNEL}' GROUP BY ALL
"""


def channel_activity(
    spark: SparkSession, source: Source, channel_name: str = CHANNEL
) -> DataFrame:
    """Join a channel's summary to its daily activity."""
    posts = read_posts(spark, source)
    return reports.channel_activity(
        _build_channel_attributes(posts), posts, channel_name
    )


CHANNEL_ACTIVITY_SQL = f"""
SELECT * FROM ({CHANNEL_SUMMARY_SQL}) JOIN ({DAILY_ACTIVITY_SQL}) USING (channel_name)
"""


def keyword_match(
    spark: SparkSession, source: Source, search_text: str = KEYWORD
) -> DataFrame:
    """Return all posts that match ``search_text``."""
    return reports.filter_by_keyword(read_posts(spark, source), search_text)


KEYWORD_MATCH_SQL = (
    f"SELECT * FROM ({POSTS_SQL}) WHERE message_text ILIKE '%{KEYWORD}%'"
)


def search_messages(
    spark: SparkSession,
    source: Source,
    search_text: str = KEYWORD,
    limit: int = SEARCH_RESULTS,
) -> DataFrame:
    """Return the most recent posts that match ``search_text``."""
    return reports.search_messages(read_posts(spark, source), search_text, limit)


SEARCH_MESSAGES_SQL = f"""
SELECT message_id, channel_name, message_text, message_date, views, forwards, has_image
FROM ({KEYWORD_MATCH_SQL}) ORDER BY message_date DESC, channel_name, message_id, raw_id LIMIT 20
"""


def image_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count total posts and posts with an image per channel."""
    return reports.image_usage(read_posts(spark, source))


IMAGE_USAGE_SQL = f"""
SELECT channel_name, count(*) AS total_messages, count(*) FILTER (has_image) AS messages_with_images
FROM ({POSTS_SQL}) GROUP BY ALL
"""


def category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct messages per channel and image category."""
    return reports.category_counts(
        marts.clean_detections(read(spark, source, RAW_DETECTIONS))
    )


CATEGORY_COUNTS_SQL = """
SELECT channel_name, image_category, count(DISTINCT message_id) AS messages
FROM raw_detections WHERE detected_class IS NOT NULL GROUP BY ALL
"""


def category_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each channel's message counts into one column per image category."""
    return reports.category_pivot(category_counts(spark, source))


_CELLS = ", ".join(
    f"count(DISTINCT message_id) FILTER (image_category = '{category}') AS {category}_count"
    for category in IMAGE_CATEGORIES
)
CATEGORY_PIVOT_SQL = f"""
SELECT channel_name, {_CELLS} FROM raw_detections WHERE detected_class IS NOT NULL GROUP BY ALL
"""


def visual_content(spark: SparkSession, source: Source) -> DataFrame:
    """Return image usage and category counts per channel."""
    detections = marts.clean_detections(read(spark, source, RAW_DETECTIONS))
    return reports.visual_content(read_posts(spark, source), detections)


VISUAL_CONTENT_SQL = f"""
SELECT usage.*,
       printf('%.1f', 100 * messages_with_images / total_messages)::DOUBLE AS image_rate_pct,
       {_CELLS}
FROM ({IMAGE_USAGE_SQL}) usage
LEFT JOIN (FROM raw_detections WHERE detected_class IS NOT NULL) USING (channel_name)
GROUP BY ALL
"""


def detection_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count scored images and detection rows."""
    return reports.detection_totals(read(spark, source, RAW_DETECTIONS))


DETECTION_TOTALS_SQL = """
SELECT count(DISTINCT image_path) AS images, count(*) AS "rows" FROM raw_detections
"""


def category_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count detection rows per image category."""
    return reports.category_histogram(read(spark, source, RAW_DETECTIONS))


CATEGORY_HISTOGRAM_SQL = """
SELECT image_category, count(*) AS detection_rows
FROM raw_detections WHERE image_category IS NOT NULL GROUP BY ALL
"""


def top_classes(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the most frequently detected object classes."""
    return reports.top_classes(read(spark, source, RAW_DETECTIONS), limit)


TOP_CLASSES_SQL = """
SELECT detected_class, count(*) AS detection_rows
FROM raw_detections WHERE detected_class <> 'none' GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""


def detection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return totals, category counts and top classes for the raw detections."""
    return reports.detection_summary(read(spark, source, RAW_DETECTIONS))


DETECTION_SUMMARY_SQL = f"""
SELECT 'total' AS section, 'images' AS label, images AS amount FROM ({DETECTION_TOTALS_SQL})
UNION ALL SELECT 'total', 'rows', "rows" FROM ({DETECTION_TOTALS_SQL})
UNION ALL SELECT 'category', * FROM ({CATEGORY_HISTOGRAM_SQL})
UNION ALL SELECT 'class', * FROM ({TOP_CLASSES_SQL})
"""


def _build_channel_attributes(posts: DataFrame) -> DataFrame:
    """Build the channel dimension without surrogate keys so name filters push down to the scan."""
    return marts.channel_type(marts.channel_stats(posts))
