"""Queries that track post edits, deletions and view growth across successive fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import fetches
from channelmart.queries.snapshot import TYPE_SQL, Source, read
from channelmart.tables import POST_EXPORTS

_IN_FETCH_ORDER = "PARTITION BY channel_name, message_id ORDER BY scraped_at"


def post_edit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each post's text as an SCD Type 2 history."""
    return fetches.post_edit_history(read(spark, source, POST_EXPORTS))


POST_EDIT_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT *, row_number() OVER post = 1
              OR message_text IS DISTINCT FROM lag(message_text) OVER post AS is_new
    FROM (SELECT DISTINCT * FROM post_exports) WINDOW post AS ({_IN_FETCH_ORDER})
)
SELECT channel_name, message_id, version_number, message_text, min(scraped_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY channel_name, message_id ORDER BY version_number)
           AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS fetches
FROM (SELECT *, (sum(is_new::INT) OVER ({_IN_FETCH_ORDER}))::INT AS version_number FROM sightings)
GROUP BY channel_name, message_id, version_number, message_text
"""


def deleted_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect deleted posts by their absence from later fetches."""
    return fetches.deleted_posts(read(spark, source, POST_EXPORTS))


DELETED_POSTS_SQL = f"""
SELECT post.channel_name, post.message_id, post.message_date, post.message_text, post.views,
       post.scraped_at AS last_seen, min(later.scraped_at) AS missing_since
FROM (FROM post_exports QUALIFY row_number() OVER ({_IN_FETCH_ORDER} DESC) = 1) post
JOIN post_exports later ON later.channel_name = post.channel_name
 AND later.scraped_at > post.scraped_at AND later.message_date < post.message_date
GROUP BY ALL
"""


def view_growth_curve(
    spark: SparkSession, source: Source, oldest_age: int = 30
) -> DataFrame:
    """Return the view growth rate by channel type and post age."""
    return fetches.view_growth_curve(read(spark, source, POST_EXPORTS), oldest_age)


VIEW_GROWTH_CURVE_SQL = f"""
SELECT {TYPE_SQL} AS channel_type,
       least((epoch_us(scraped_at) - epoch_us(message_date)) // 86400000000, 30)::INT AS age_days,
       count(*) AS intervals, sum(gain)::BIGINT AS views_gained,
       sum(gain) / sum(hours) AS views_per_hour
FROM (
    SELECT *, lead(views) OVER post - views AS gain,
           (epoch_us(lead(scraped_at) OVER post) - epoch_us(scraped_at)) / 3.6e9 AS hours
    FROM (SELECT DISTINCT * FROM post_exports WHERE views >= 0 AND message_date <= scraped_at)
    WINDOW post AS ({_IN_FETCH_ORDER})
) WHERE gain IS NOT NULL GROUP BY ALL
"""
