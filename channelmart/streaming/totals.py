"""Streaming aggregates that are updated incrementally as posts and fetches arrive.

A post that arrives months late still counts towards its event date, so none of these queries has a
watermark. Their state is kept on disk by RocksDB, and a batch touches only the keys it changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.analytics.activity import daily_totals
from channelmart.functions.times import micros_between, utc_day
from channelmart.operators.ordering import top_per_group
from channelmart.operators.reports import mention_counts
from channelmart.sources.warehouse import Step, Warehouse
from channelmart.streaming.sinks import LiveTable, start_stream
from channelmart.tables import POST_KEY

BURST_GAP_SECONDS = 30 * 60

DAILY_ACTIVITY = LiveTable(
    "daily_activity",
    {
        "channel_name": "string",
        "activity_date": "date",
        "message_count": "bigint",
        "messages_with_images": "bigint",
        "total_views": "bigint",
        "total_forwards": "bigint",
    },
    keys=["channel_name", "activity_date"],
)
VIEW_GAINS = LiveTable(
    "view_gains",
    {
        "channel_name": "string",
        "message_id": "bigint",
        "readings": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "first_views": "int",
        "latest_views": "int",
        "peak_views": "int",
        "views_gained": "bigint",
    },
    keys=POST_KEY,
)
POSTING_SLOTS = LiveTable(
    "posting_slots",
    {
        "channel_name": "string",
        "slot": "bigint",
        "first_post": "timestamp",
        "last_post": "timestamp",
        "posts": "bigint",
        "total_views": "bigint",
    },
    keys=["channel_name", "slot"],
)
DAILY_TERMS = LiveTable(
    "daily_terms",
    {"day": "date", "term": "string", "mention_count": "bigint"},
    keys=["day", "term"],
)
TOP_TERMS = LiveTable(
    "top_terms",
    {
        "window_start": "date",
        "term_rank": "int",
        "term": "string",
        "mention_count": "bigint",
    },
    keys=["window_start", "term_rank"],
)


def stream_daily_activity(
    posts: DataFrame, warehouse_root: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ACTIVITY`` from a stream of staged posts."""
    return _start_aggregate_stream(
        daily_totals(posts), DAILY_ACTIVITY, warehouse_root, every
    )


def stream_view_gains(
    exports: DataFrame, warehouse_root: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``VIEW_GAINS`` from fetched posts, which may be duplicated or out of order."""
    readings = exports.filter(F.col("views") >= 0).select(
        *POST_KEY, "scraped_at", "views"
    )
    first_views = F.min_by("views", "scraped_at")
    latest_views = F.max_by("views", "scraped_at")
    view_gains = (
        _pre_deduplicate(readings)
        .dropDuplicates([*POST_KEY, "scraped_at"])
        .groupBy(*POST_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            first_views.alias("first_views"),
            latest_views.alias("latest_views"),
            F.max("views").alias("peak_views"),
            (latest_views - first_views).alias("views_gained"),
        )
    )
    return _start_aggregate_stream(view_gains, VIEW_GAINS, warehouse_root, every)


def _pre_deduplicate(df: DataFrame) -> DataFrame:
    """Drop most duplicates before the shuffle, which streaming ``dropDuplicates`` does not do."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def stream_posting_slots(
    posts: DataFrame, warehouse_root: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``POSTING_SLOTS``, the input to ``posting_bursts``.

    A session window would route all posts of a channel through one task. Tumbling slots as long as
    the gap avoid that skew and stay exact, since posts in one slot always belong to the same burst.
    """
    slot = F.floor(F.unix_seconds("message_date") / BURST_GAP_SECONDS).alias("slot")
    slots = posts.groupBy("channel_name", slot).agg(
        F.min("message_date").alias("first_post"),
        F.max("message_date").alias("last_post"),
        F.count("*").alias("posts"),
        F.sum("views").alias("total_views"),
    )
    return _start_aggregate_stream(slots, POSTING_SLOTS, warehouse_root, every)


def posting_bursts(slots: DataFrame, min_posts: int = 3) -> DataFrame:
    """Sessionize slots into bursts of posts with no gap longer than ``BURST_GAP_SECONDS``."""
    channel_window = Window.partitionBy("channel_name").orderBy("slot")
    gap_micros = micros_between(F.lag("last_post").over(channel_window), "first_post")
    bursts = (
        slots.withColumn("opens", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", F.count_if("opens").over(channel_window))
        .groupBy("channel_name", "burst")
        .agg(
            F.min("first_post").alias("burst_start"),
            F.max("last_post").alias("burst_end"),
            F.sum("posts").alias("posts"),
            F.sum("total_views").alias("total_views"),
        )
    )
    return bursts.filter(F.col("posts") >= min_posts).drop("burst")


def stream_top_terms(
    posts: DataFrame,
    warehouse_root: str,
    *,
    window_days: int = 7,
    limit: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``TOP_TERMS`` over a sliding window that advances one day at a time.

    The state holds term counts per day rather than per window. Each batch re-ranks only the
    windows that contain an updated day.
    """
    day = F.col("day")
    window_starts = F.explode(F.sequence(day - (window_days - 1), day)).alias(
        "window_start"
    )

    def rank_windows(
        warehouse: Warehouse, step: Step, batch_df: DataFrame, version: int
    ) -> None:
        pending_df = DAILY_TERMS.update(warehouse, step, batch_df, version)
        updated_days = (
            pending_df.filter(F.col("version") == version).select(day).distinct()
        )
        affected_windows = updated_days.select(window_starts).distinct()
        window_dates = F.sequence(
            "window_start", F.date_add("window_start", window_days - 1)
        )
        required_days = affected_windows.select(
            F.explode(window_dates).alias("day")
        ).distinct()
        # Both DataFrames are safe to broadcast: they have at most one row per calendar day.
        term_counts = (
            DAILY_TERMS.read(warehouse, pending=pending_df)
            .join(F.broadcast(required_days), "day", "semi")
            .select(window_starts, "term", "mention_count")
            .join(F.broadcast(affected_windows), "window_start", "semi")
            .groupBy("window_start", "term")
            .agg(F.sum("mention_count").alias("mention_count"))
        )
        order_by = [F.desc("mention_count"), "term"]
        top_terms = top_per_group(
            term_counts, ["window_start"], order_by, limit, "term_rank"
        )
        TOP_TERMS.update(warehouse, step, top_terms, version)

    daily_counts = mention_counts(
        posts.withColumn("day", utc_day("message_date")), "day"
    )
    return start_stream(
        daily_counts,
        warehouse_root,
        TOP_TERMS.name,
        rank_windows,
        output_mode="update",
        every=every,
    )


def _start_aggregate_stream(
    aggregate_df: DataFrame, table: LiveTable, warehouse_root: str, every: str | None
) -> StreamingQuery:
    return start_stream(
        aggregate_df,
        warehouse_root,
        table.name,
        table.update,
        output_mode="update",
        every=every,
    )
