"""Build the star schema: channel and date dimensions, and message and detection fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import CHANNEL_RULES, FALLBACK_CHANNEL_TYPE
from channelmart.functions.numbers import exact_mean
from channelmart.functions.text import type_by_name
from channelmart.functions.times import date_key, day_of_week, utc_day
from channelmart.operators.ordering import with_position
from channelmart.operators.skew import get_hot_key_threshold, skew_left_join
from channelmart.session import materialize
from channelmart.tables import (
    DIM_CHANNELS,
    FCT_IMAGE_DETECTIONS,
    FCT_MESSAGES,
    POST_KEY,
)

Rules = Sequence[tuple[str, str]]

_NAME_WIDTH = 9


def channel_type(df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Add a ``channel_type`` derived from each row's ``channel_name``."""
    matched_type = type_by_name(F.col("channel_name"), rules)
    return df.withColumn(
        "channel_type", F.coalesce(matched_type, F.lit(FALLBACK_CHANNEL_TYPE))
    )


def channel_stats(posts_df: DataFrame) -> DataFrame:
    """Compute each channel's first and last post dates, post count, and total and average views."""
    totals_df = posts_df.groupBy("channel_name").agg(
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count("*").alias("total_posts"),
        F.sum("views").alias("total_views"),
    )
    return _with_avg_views(totals_df)


def dim_channels(posts_df: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Build the channel dimension, with surrogate keys from 1 in code point order of name."""
    indexed_df = with_position(channel_stats(posts_df), ["channel_name"], "place")
    keyed_df = indexed_df.withColumn("channel_key", F.col("place") + 1)
    return channel_type(keyed_df, rules).select(*DIM_CHANNELS.columns)


def extend_dim_channels(
    channels_df: DataFrame, new_posts_df: DataFrame, rules: Rules = CHANNEL_RULES
) -> DataFrame:
    """Upsert the dimension from new posts. Existing keys stay; new channels get the next keys."""
    combined_df = channels_df.unionByName(
        channel_stats(new_posts_df), allowMissingColumns=True
    )
    merged_df = materialize(
        combined_df.groupBy("channel_name").agg(
            F.max("channel_key").alias("channel_key"),
            F.min("first_post_date").alias("first_post_date"),
            F.max("last_post_date").alias("last_post_date"),
            F.sum("total_posts").alias("total_posts"),
            F.sum("total_views").alias("total_views"),
        )
    )
    is_existing = F.col("channel_key").isNotNull()
    max_key = channels_df.agg(F.coalesce(F.max("channel_key"), F.lit(0))).scalar()
    new_channels_df = with_position(
        merged_df.filter(~is_existing), ["channel_name"], "place"
    )
    new_channels_df = new_channels_df.withColumn(
        "channel_key", max_key + F.col("place") + 1
    ).drop("place")
    keyed_df = merged_df.filter(is_existing).unionByName(new_channels_df)
    return channel_type(_with_avg_views(keyed_df), rules).select(*DIM_CHANNELS.columns)


def _with_avg_views(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "avg_views", exact_mean(F.col("total_views"), F.col("total_posts"))
    )


def date_bounds(posts_df: DataFrame) -> DataFrame:
    """Return one row with the UTC dates of the earliest and latest posts."""
    return posts_df.agg(
        utc_day(F.min("message_date")).alias("min_date"),
        utc_day(F.max("message_date")).alias("max_date"),
    )


def date_spine(posts_df: DataFrame) -> DataFrame:
    """Generate one ``full_date`` row per day from the earliest to the latest post."""
    days = F.sequence("min_date", "max_date")
    return date_bounds(posts_df).select(F.explode(days).alias("full_date"))


def dim_dates(posts_df: DataFrame) -> DataFrame:
    """Build the date dimension from the spine, with padded day and month names and ISO weeks."""
    day = F.col("full_date")
    return date_spine(posts_df).select(
        date_key(day).alias("date_key"),
        day,
        day_of_week(day).alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month"),
        F.rpad(F.date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        day_of_week(day).isin(0, 6).alias("is_weekend"),
    )


def dim_dates_of_channels(channels_df: DataFrame) -> DataFrame:
    """Build the date dimension from channels' first and last post dates, without scanning posts."""
    boundary_dates = F.explode(F.array("first_post_date", "last_post_date"))
    return dim_dates(channels_df.select(boundary_dates.alias("message_date")))


def attach_channel_key(posts_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Add each post's ``channel_key``.

    There is no broadcast hint because the dimension grows with the data. Spark broadcasts it while
    its files are small, and otherwise splits the skewed partitions of very large channels.
    """
    return posts_df.join(
        channels_df.select("channel_name", "channel_key"), "channel_name", "left"
    )


def fct_messages(posts_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Build one fact row per staged post. ``date_key`` is derived from the date, without a join."""
    keyed_df = attach_channel_key(posts_df, channels_df)
    facts_df = keyed_df.withColumn("date_key", date_key(utc_day("message_date")))
    return facts_df.select(*FCT_MESSAGES.columns)


def clean_detections(raw_detections_df: DataFrame) -> DataFrame:
    """Drop detections with a null class and select the columns that the fact table needs."""
    return raw_detections_df.filter(F.col("detected_class").isNotNull()).select(
        "message_id",
        "channel_name",
        "detected_class",
        F.col("confidence_score").cast("decimal(6,4)"),
        "image_category",
        "total_detections",
        "processed_at",
    )


def fct_image_detections(
    raw_detections_df: DataFrame,
    messages_df: DataFrame,
    channels_df: DataFrame | None = None,
) -> DataFrame:
    """Left join each detection to its message's dimension keys and engagement metrics.

    If ``channels_df`` is given, it is used to narrow the messages scanned for hot join keys.
    """
    posts_df = messages_df.select(
        *POST_KEY, "channel_key", "date_key", "views", "forwards", "message_date"
    )
    skew_candidates_df = (
        None
        if channels_df is None
        else _filter_to_large_channel_range(posts_df, channels_df)
    )
    joined_df = skew_left_join(
        clean_detections(raw_detections_df), posts_df, POST_KEY, skew_candidates_df
    )
    return joined_df.select(*FCT_IMAGE_DETECTIONS.columns)


def _filter_to_large_channel_range(
    facts_df: DataFrame, channels_df: DataFrame
) -> DataFrame:
    """Filter facts to the key range of the channels large enough to contain a hot post key.

    Facts are stored sorted by channel, so Parquet predicate pushdown skips the rest. If no channel
    is large enough, no facts are read.
    """
    large_channels_df = channels_df.filter(
        F.col("total_posts") >= get_hot_key_threshold(channels_df.sparkSession)
    )
    min_key, max_key = large_channels_df.agg(
        F.min("channel_key"), F.max("channel_key")
    ).first()
    return facts_df.filter(F.col("channel_key").between(min_key, max_key))
