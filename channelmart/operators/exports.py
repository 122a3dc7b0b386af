"""Transform posts exported from the messaging service into message records for the data lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmart.defaults import IMAGE_ROOT, POSTS_PER_FETCH
from channelmart.functions.paths import photo_path
from channelmart.functions.times import utc_day
from channelmart.operators.ordering import top_per_group
from channelmart.operators.skew import join_lookup

# Matches one entry of a comma-separated list, excluding leading and trailing whitespace.
_LIST_ENTRY = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def filter_allowed_channels(
    exports_df: DataFrame, channel_lists_df: DataFrame
) -> DataFrame:
    """Keep posts whose channel exactly matches an entry in any comma-separated allowlist."""
    channel_names = F.explode(F.regexp_extract_all("channels", F.lit(_LIST_ENTRY), 0))
    allowed_df = channel_lists_df.select(channel_names.alias("channel_name")).distinct()
    return join_lookup(exports_df, allowed_df, ["channel_name"], "semi").select(
        *exports_df.columns
    )


def latest_per_channel(
    exports_df: DataFrame, limit: int = POSTS_PER_FETCH, per: Sequence[str] = ()
) -> DataFrame:
    """Return the newest posts of the latest fetch, grouped by channel and any ``per`` columns."""
    keys = ["channel_name", *per]
    newest_first = [
        F.desc("scraped_at"),
        F.desc_nulls_last("message_date"),
        F.desc("message_id"),
    ]
    top_posts_df = top_per_group(exports_df.distinct(), keys, newest_first, limit)
    # If the latest fetch has fewer rows than the limit, earlier fetches fill the rest. Drop those.
    max_scraped_at = F.max("scraped_at").over(Window.partitionBy(*keys))
    return (
        top_posts_df.withColumn("_latest", max_scraped_at)
        .filter("scraped_at = _latest")
        .drop("_latest")
    )


def normalize_messages(
    exports_df: DataFrame, image_root: str = IMAGE_ROOT
) -> DataFrame:
    """Replace the photo columns with ``has_media`` and, for downloaded photos, ``image_path``."""
    has_photo = F.col("photo_id").isNotNull()
    path = photo_path(image_root, F.col("channel_name"), F.col("message_id"))
    return exports_df.withColumns(
        {
            "has_media": has_photo,
            "image_path": F.when(has_photo & F.col("downloaded"), path),
        }
    ).drop("photo_id", "downloaded")


def latest_fetches(exports_df: DataFrame) -> DataFrame:
    """Return ``scraped_at`` and the ``posts`` count of the latest fetch per channel and day."""
    fetches_df = exports_df.groupBy("channel_name", "scraped_at").agg(
        F.count("*").alias("posts")
    )
    by_channel_day = fetches_df.groupBy("channel_name", utc_day("scraped_at"))
    latest_df = by_channel_day.agg(
        F.max(F.struct("scraped_at", "posts")).alias("fetch")
    )
    return latest_df.select("channel_name", "fetch.*")


def daily_records(exports_df: DataFrame, limit: int = POSTS_PER_FETCH) -> DataFrame:
    """Build the message records to write to the lake for each channel and ``scrape_date``."""
    with_date_df = exports_df.withColumn("scrape_date", utc_day("scraped_at"))
    return normalize_messages(
        latest_per_channel(with_date_df, limit, per=["scrape_date"])
    )
