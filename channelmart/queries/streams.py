"""Queries that replay snapshot tables through the streaming jobs, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.operators.ingest import SOURCE_POSITION_COLUMNS
from channelmart.operators.staging import stg_messages
from channelmart.queries.images import IMAGE_ENRICHMENT_SQL, snapshot_detector
from channelmart.queries.lake import (
    CHANNEL_ALLOWLIST_SQL,
    TYPED_RECORDS_SQL,
    first_versions_sql,
)
from channelmart.queries.snapshot import (
    POSTS_SQL,
    TERMS_SQL,
    Source,
    as_of,
    path_of,
    read,
    read_images,
    create_scratch_warehouse,
)
from channelmart.queries.text import SEARCH_MATCHES_SQL
from channelmart.session import create_scratch_folder
from channelmart.sources.files import lake_files
from channelmart.sources.warehouse import Warehouse
from channelmart.streaming import ingest, matches, totals
from channelmart.streaming.fetches import relay_fetches
from channelmart.streaming.replay import Feed, replay
from channelmart.tables import (
    CHANNEL_LISTS,
    LAKE_FILES,
    MESSAGE_FIELDS,
    POST_EXPORTS,
    RAW_DETECTIONS,
    RAW_MESSAGES,
    SAVED_SEARCHES,
)


def stream_lake_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest lake files in arrival order and return the inserted records."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    replay(
        lambda files: ingest.stream_lake_files(
            files, warehouse.root, clock=lambda: as_of(source)
        ),
        [
            Feed(
                lake_files(spark, path_of(source, LAKE_FILES)),
                F.unix_micros("modified_at"),
            )
        ],
    )
    inserted = warehouse.read(RAW_MESSAGES).filter(F.col("source_file").isNotNull())
    return inserted.select(*SOURCE_POSITION_COLUMNS, *MESSAGE_FIELDS)


_LANDED = f"""
SELECT records.*, modified_at
FROM ({TYPED_RECORDS_SQL}) records JOIN lake_files ON source_file = file_path
"""
STREAM_LAKE_INGEST_SQL = f"""
SELECT * EXCLUDE (modified_at)
FROM ({first_versions_sql(_LANDED, "modified_at, source_file, record_pos")})
"""


def stream_rescrape_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest each fetch into the raw table through a new lake and return per-fetch metrics."""
    return relay_fetches(
        spark,
        path_of(source, POST_EXPORTS),
        path_of(source, CHANNEL_LISTS),
        create_scratch_folder(spark, "lake"),
        create_scratch_warehouse(spark, source, RAW_MESSAGES).root,
        clock=lambda: as_of(source),
    )


STREAM_RESCRAPE_INGEST_SQL = f"""
WITH landed AS (
    FROM (SELECT DISTINCT * FROM ({CHANNEL_ALLOWLIST_SQL})) QUALIFY row_number() OVER (
        PARTITION BY channel_name, scraped_at ORDER BY message_date DESC NULLS LAST, message_id DESC
    ) <= 100
), added AS (
    SELECT channel_name, scraped_at, count(*) AS posts, sum(views) AS views
    FROM ({first_versions_sql("FROM landed", "scraped_at")}) GROUP BY ALL
)
SELECT channel_name, scraped_at, records, coalesce(posts, 0) AS inserted,
       records - inserted AS skipped, coalesce(views, 0)::BIGINT AS inserted_views
FROM (SELECT channel_name, scraped_at, count(*) AS records FROM landed GROUP BY ALL)
LEFT JOIN added USING (channel_name, scraped_at)
"""


def stream_image_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Run detection on images as they arrive and count the stored rows per channel and category."""
    warehouse = create_scratch_warehouse(spark, source)
    detector = snapshot_detector(spark, source)
    replay(
        lambda images: ingest.stream_images(
            images, warehouse.root, detector, clock=lambda: as_of(source)
        ),
        [Feed(read_images(spark, source), F.unix_micros("modified_at"))],
    )
    group_columns = ["channel_name", "image_category"]
    detections = warehouse.read(RAW_DETECTIONS)
    counts_per_image = detections.groupBy(
        *group_columns, "image_path", "total_detections"
    ).count()
    return counts_per_image.groupBy(*group_columns).agg(
        F.count("*").alias("images"),
        F.sum("count").alias("detection_rows"),
        F.count_if(F.col("total_detections") == 0).alias("empty_images"),
    )


STREAM_IMAGE_ENRICHMENT_SQL = f"""
SELECT channel_name, image_category, count(DISTINCT image_path) AS images,
       count(*) AS detection_rows, count(*) FILTER (total_detections = 0) AS empty_images
FROM ({IMAGE_ENRICHMENT_SQL}) GROUP BY ALL
"""


def stream_daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily totals per channel, updated incrementally as messages are loaded."""
    return totals.DAILY_ACTIVITY.read(
        _replay_posts(spark, source, totals.stream_daily_activity)
    )


STREAM_DAILY_ACTIVITY_SQL = f"""
SELECT channel_name, message_date::DATE AS activity_date, count(*) AS message_count,
       count(*) FILTER (has_image) AS messages_with_images,
       sum(views)::BIGINT AS total_views, sum(forwards)::BIGINT AS total_forwards
FROM ({POSTS_SQL}) GROUP BY ALL
"""


def stream_posting_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's bursts of three or more posts with gaps of at most 30 minutes."""
    warehouse = _replay_posts(spark, source, totals.stream_posting_slots)
    return totals.posting_bursts(totals.POSTING_SLOTS.read(warehouse))


STREAM_POSTING_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(message_date > lag(message_date) OVER channel + INTERVAL 30 MINUTE, true)
                  AS opens
    FROM ({POSTS_SQL}) WINDOW channel AS (PARTITION BY channel_name ORDER BY message_date)
)
SELECT channel_name, min(message_date) AS burst_start, max(message_date) AS burst_end,
       count(*) AS posts, sum(views)::BIGINT AS total_views
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY channel_name ORDER BY message_date) AS burst
    FROM marked
) GROUP BY channel_name, burst HAVING count(*) >= 3
"""


def stream_top_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most mentioned terms in each sliding seven-day window."""
    return totals.TOP_TERMS.read(_replay_posts(spark, source, totals.stream_top_terms))


STREAM_TOP_TERMS_SQL = f"""
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, term))::INT
           AS term_rank,
       term, count(*) AS mention_count
FROM (SELECT message_date::DATE - unnest(range(7))::INT AS window_start, term FROM ({TERMS_SQL}))
GROUP BY window_start, term QUALIFY term_rank <= 10
"""


def stream_keyword_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one alert per matching pair of loaded post and saved search."""
    searches = read(spark, source, SAVED_SEARCHES)
    warehouse = _replay_posts(
        spark,
        source,
        lambda posts, root: matches.stream_keyword_alerts(posts, searches, root),
    )
    return warehouse.read(matches.KEYWORD_ALERTS)


STREAM_KEYWORD_ALERTS_SQL = SEARCH_MATCHES_SQL


def stream_view_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each post's latest view count and views gained, from out-of-order fetches."""
    warehouse = create_scratch_warehouse(spark, source)
    replay(
        lambda exports: totals.stream_view_gains(exports, warehouse.root),
        [Feed(read(spark, source, POST_EXPORTS), F.hash("channel_name", "scraped_at"))],
    )
    return totals.VIEW_GAINS.read(warehouse)


STREAM_VIEW_GAINS_SQL = """
SELECT channel_name, message_id, count(DISTINCT scraped_at) AS readings,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       arg_min(views, scraped_at) AS first_views, arg_max(views, scraped_at) AS latest_views,
       max(views) AS peak_views, (latest_views - first_views)::BIGINT AS views_gained
FROM post_exports WHERE views >= 0 GROUP BY channel_name, message_id
"""


def stream_post_detection_join(spark: SparkSession, source: Source) -> DataFrame:
    """Run a stream-stream join of detections and their posts, loaded at most a week apart."""
    warehouse = create_scratch_warehouse(spark, source)

    def start_query(raw_messages: DataFrame, detections: DataFrame) -> StreamingQuery:
        return matches.stream_post_detections(
            stg_messages(raw_messages, as_of(source)), detections, warehouse.root
        )

    detection_feed = Feed(
        read(spark, source, RAW_DETECTIONS), F.unix_micros("loaded_at")
    )
    replay(start_query, [_build_message_feed(spark, source), detection_feed])
    return warehouse.read(matches.POST_DETECTIONS)


STREAM_POST_DETECTION_JOIN_SQL = f"""
SELECT {", ".join(matches.POST_DETECTIONS.columns)}
FROM raw_detections detection JOIN ({POSTS_SQL}) post USING (channel_name, message_id)
WHERE detected_class IS NOT NULL
  AND abs(epoch_us(detection.loaded_at) - epoch_us(post.loaded_at)) <= 168 * 3600000000
"""


def _build_message_feed(spark: SparkSession, source: Source) -> Feed:
    raw_messages = read(spark, source, RAW_MESSAGES).select(
        "raw_id", *MESSAGE_FIELDS, "loaded_at"
    )
    return Feed(raw_messages, F.unix_micros("loaded_at"))


def _replay_posts(
    spark: SparkSession, source: Source, job: Callable[[DataFrame, str], StreamingQuery]
) -> Warehouse:
    """Stream the raw messages through staging into a job, and return the job's warehouse."""
    warehouse = create_scratch_warehouse(spark, source)
    feed = _build_message_feed(spark, source)
    replay(
        lambda raw_messages: job(
            stg_messages(raw_messages, as_of(source)), warehouse.root
        ),
        [feed],
    )
    return warehouse
