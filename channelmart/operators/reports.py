"""Standard reports: top terms, channel activity, message search and visual content.

``messages`` can be either the message fact table or the staging table. Invalid requests raise
``BadRequest``; valid requests with no matches return an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import (
    IMAGE_CATEGORIES,
    MAX_REPORT_ROWS,
    MIN_SEARCH_LENGTH,
    NO_OBJECT,
    SEARCH_RESULTS,
    STOPWORDS,
)
from channelmart.functions.numbers import round_double
from channelmart.functions.patterns import matches_like, fold_case, like_pattern
from channelmart.functions.text import words
from channelmart.functions.times import utc_day

_SEARCH_COLUMNS = (
    "message_id channel_name message_text message_date views forwards has_image".split()
)


class BadRequest(ValueError):
    """Raised when a report is requested with invalid parameters."""


def tokenize(messages: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Explode message text into one row per ``term`` occurrence, excluding stopwords."""
    tokens = messages.withColumn("term", F.explode(words(F.col("message_text"))))
    return tokens.filter(~F.col("term").isin(*stopwords))


def mention_counts(
    messages: DataFrame, *keys: str, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Count the occurrences of each term, optionally grouped by ``keys``."""
    grouped = tokenize(messages, stopwords).groupBy(*keys, "term")
    return grouped.agg(F.count("*").alias("mention_count"))


def term_counts(messages: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Return each term's mention, message and channel counts, and first and last seen times."""
    # After sorting a post's words, a token is a first occurrence if it differs from the previous
    # one. This counts distinct posts without shuffling their ids.
    sorted_words = messages.withColumn(
        "words", F.sort_array(words(F.col("message_text")))
    )
    tokens = sorted_words.select(
        "*", F.posexplode_outer("words").alias("place", "term")
    )
    is_first = ~F.col("term").eqNullSafe(F.get("words", F.col("place") - 1))
    per_channel = (
        tokens.filter(F.col("term").isNotNull() & ~F.col("term").isin(*stopwords))
        .groupBy("term", "channel_name")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(is_first).alias("messages"),
            F.min("message_date").alias("first_seen"),
            F.max("message_date").alias("last_seen"),
        )
    )
    return per_channel.groupBy("term").agg(
        F.sum("mentions").alias("mention_count"),
        F.sum("messages").alias("message_count"),
        F.count("*").alias("channel_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_terms(
    messages: DataFrame, limit: int = 10, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Return the most mentioned terms, breaking ties alphabetically."""
    counts = mention_counts(messages, stopwords=stopwords)
    return counts.orderBy(F.desc("mention_count"), "term").limit(_validate_limit(limit))


def channel_summary(channels: DataFrame, channel_name: str) -> DataFrame:
    """Return a channel's row from the channel dimension. The name is case-sensitive."""
    return channels.filter(F.col("channel_name") == channel_name).select(
        "channel_name",
        "channel_type",
        "total_posts",
        F.coalesce(F.col("avg_views").cast("double"), F.lit(0.0)).alias("avg_views"),
        "first_post_date",
        "last_post_date",
    )


def channel_calendar(
    facts: DataFrame, dates: DataFrame, channel_name: str
) -> DataFrame:
    """Join a channel's message facts to the date dimension."""
    return facts.filter(F.col("channel_name") == channel_name).join(dates, "date_key")


def daily_activity(messages: DataFrame, channel_name: str) -> DataFrame:
    """Return a channel's post and view totals for each UTC day with posts, oldest first."""
    return (
        messages.filter(F.col("channel_name") == channel_name)
        .groupBy("channel_name", utc_day("message_date").alias("activity_date"))
        .agg(F.count("*").alias("message_count"), F.sum("views").alias("total_views"))
        .orderBy("activity_date")
        .withColumn("activity_date", F.col("activity_date").cast("string"))
    )


def channel_activity(
    channels: DataFrame, messages: DataFrame, channel_name: str
) -> DataFrame:
    """Return a channel's daily activity with its summary joined to every row."""
    summary = channel_summary(channels, channel_name)
    activity = daily_activity(messages, channel_name)
    return summary.join(activity, "channel_name").orderBy("activity_date")


def filter_by_keyword(messages: DataFrame, search_text: str) -> DataFrame:
    """Return messages containing ``search_text``, ignoring case. ``%`` and ``_`` are wildcards."""
    if len(search_text) < MIN_SEARCH_LENGTH:
        raise BadRequest(f"a search needs at least {MIN_SEARCH_LENGTH} characters")
    pattern = like_pattern(F.lit(search_text))
    return messages.filter(matches_like(fold_case(F.col("message_text")), pattern))


def newest_first() -> list[Column | str]:
    """Return the sort keys that order search results deterministically, newest first."""
    return [F.desc("message_date"), "channel_name", "message_id", "raw_id"]


def search_messages(
    messages: DataFrame, search_text: str, limit: int = SEARCH_RESULTS
) -> DataFrame:
    """Return the most recent messages that match ``search_text``."""
    matches = (
        filter_by_keyword(messages, search_text)
        .orderBy(*newest_first())
        .limit(_validate_limit(limit))
    )
    return matches.select(*_SEARCH_COLUMNS)


def image_usage(messages: DataFrame) -> DataFrame:
    """Count each channel's total messages and messages with a saved image."""
    return messages.groupBy("channel_name").agg(
        F.count("*").alias("total_messages"),
        F.count_if("has_image").alias("messages_with_images"),
    )


def category_counts(detections: DataFrame) -> DataFrame:
    """Count distinct messages per channel and image category."""
    grouped = detections.groupBy("channel_name", "image_category")
    return grouped.agg(F.count_distinct("message_id").alias("messages"))


def category_pivot(
    counts: DataFrame, categories: Sequence[str] = IMAGE_CATEGORIES
) -> DataFrame:
    """Pivot to one row per channel with a ``<category>_count`` column for each listed category."""
    aggs = [
        F.sum(
            F.when(F.col("image_category") == category, F.col("messages")).otherwise(0)
        )
        for category in categories
    ]
    count_columns = [f"{category}_count" for category in categories]
    return (
        counts.groupBy("channel_name").agg(*aggs).toDF("channel_name", *count_columns)
    )


def visual_content(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Return image usage and category counts per channel, most messages with images first."""
    rate = F.col("messages_with_images") * 100 / F.col("total_messages")
    usage = image_usage(messages).withColumn(
        "image_rate_pct", round_double(rate, 1).cast("double")
    )
    report = usage.join(
        category_pivot(category_counts(detections)), "channel_name", "left"
    )
    return report.fillna(0).orderBy(F.desc("messages_with_images"), "channel_name")


def detection_totals(detections: DataFrame) -> DataFrame:
    """Return one row with the counts of distinct ``images`` and detection ``rows``."""
    return detections.agg(
        F.count_distinct("image_path").alias("images"), F.count("*").alias("rows")
    )


def category_histogram(detections: DataFrame) -> DataFrame:
    """Count detection rows (not images) per category, most frequent first."""
    return _count_by_frequency(
        detections.filter(F.col("image_category").isNotNull()), "image_category"
    )


def top_classes(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently detected object classes."""
    objects = detections.filter(F.col("detected_class") != NO_OBJECT)
    return _count_by_frequency(objects, "detected_class").limit(_validate_limit(limit))


def detection_summary(detections: DataFrame) -> DataFrame:
    """Union totals, categories and top classes as rows of ``section``, ``label`` and ``amount``."""
    totals = detection_totals(detections).unpivot(
        [], ["images", "rows"], "label", "amount"
    )
    return (
        totals.select(F.lit("total").alias("section"), "*")
        .union(category_histogram(detections).select(F.lit("category"), "*"))
        .union(top_classes(detections).select(F.lit("class"), "*"))
    )


def _count_by_frequency(detections: DataFrame, column: str) -> DataFrame:
    counts = detections.groupBy(column).agg(F.count("*").alias("detection_rows"))
    return counts.orderBy(F.desc("detection_rows"), column)


def _validate_limit(limit: int) -> int:
    if not 1 <= limit <= MAX_REPORT_ROWS:
        raise BadRequest(
            f"the limit must lie between 1 and {MAX_REPORT_ROWS}, not {limit}"
        )
    return limit
