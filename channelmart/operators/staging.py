"""Staging layer: validated, cleaned posts that feed every mart and analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.text import blank_to_null
from channelmart.functions.times import timestamp_literal


def valid_messages(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the raw rows that have an id, a channel and a date no later than ``as_of``.

    The cutoff defaults to the query start time, or to each micro-batch's start when streaming.
    """
    cutoff = timestamp_literal(as_of) if as_of else F.current_timestamp()
    return raw.filter(
        F.col("message_id").isNotNull()
        & F.col("channel_name").isNotNull()
        & (F.col("message_date") <= cutoff)
    )


def stg_messages(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return valid messages with text trimmed and null or negative counts set to zero.

    ``has_image`` is derived from the untrimmed path. ``raw_id`` references the raw row and is the
    tiebreaker wherever posts are sorted. Supports both batch and streaming DataFrames.
    """
    return valid_messages(raw, as_of).select(
        "message_id",
        "channel_name",
        "message_date",
        blank_to_null(F.col("message_text")).alias("message_text"),
        F.coalesce("has_media", F.lit(False)).alias("has_media"),
        blank_to_null(F.col("image_path")).alias("image_path"),
        F.greatest("views", F.lit(0)).alias("views"),
        F.greatest("forwards", F.lit(0)).alias("forwards"),
        F.coalesce(F.length(F.trim("message_text")), F.lit(0)).alias("message_length"),
        F.coalesce(F.col("image_path") != "", F.lit(False)).alias("has_image"),
        "loaded_at",
        "raw_id",
    )
