"""Land fetched posts in the JSON lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from channelmart.defaults import POSTS_PER_FETCH
from channelmart.functions.paths import channel_slug
from channelmart.functions.times import MICROS_PER_DAY, utc_day
from channelmart.operators.exports import (
    filter_allowed_channels,
    daily_records,
    latest_fetches,
)
from channelmart.session import materialize
from channelmart.sources.files import read_parquet
from channelmart.sources.folders import Folder
from channelmart.sources.lake import lake_json_write
from channelmart.sources.warehouse import Warehouse, run_label
from channelmart.tables import CHANNEL_LISTS, LANDED_FETCHES, POST_EXPORTS


def land_posts(
    spark: SparkSession,
    exports: str,
    channel_lists: str,
    lake: str,
    *,
    limit: int = POSTS_PER_FETCH,
) -> None:
    """Write the latest fetch per allowed channel and day, overwriting any existing file for it."""
    posts = read_parquet(spark, exports, POST_EXPORTS)
    allowed = filter_allowed_channels(
        posts, read_parquet(spark, channel_lists, CHANNEL_LISTS)
    )
    lake_json_write(daily_records(allowed, limit), lake)


def land_new_posts(
    spark: SparkSession,
    exports: str,
    channel_lists: str,
    lake: str,
    warehouse_root: str,
    run_time: datetime,
    *,
    limit: int = POSTS_PER_FETCH,
) -> None:
    """Like ``land_posts``, but write only the files whose latest fetch has changed.

    Landed fetches are tracked in the warehouse, so late-arriving fetches are detected. Only
    channel names and fetch times are read from historical data. Idempotent per ``run_time``.
    """
    warehouse = Warehouse(spark, warehouse_root)
    label = run_label("land posts", run_time)
    if warehouse.is_done(label):
        return
    with warehouse.step(label) as step:
        posts = read_parquet(spark, exports, POST_EXPORTS)
        allowed = filter_allowed_channels(
            posts, read_parquet(spark, channel_lists, CHANNEL_LISTS)
        )
        latest = latest_fetches(allowed).withColumn(
            "lake", F.lit(Folder(spark, lake).uri)
        )
        new_fetches = latest.join(
            warehouse.read(LANDED_FETCHES), latest.columns, "anti"
        )
        new_fetches = step.append(LANDED_FETCHES, new_fetches)
        first_day = new_fetches.agg(F.unix_date(F.min(utc_day("scraped_at")))).first()[
            0
        ]
        if first_day is not None:
            # Channels with the same slug share a file, so all of them must be rewritten.
            file_key = F.struct(
                utc_day("scraped_at"), channel_slug(F.col("channel_name"))
            )
            changed_files = materialize(new_fetches.select(file_key.alias("file")))
            first_day_start = F.timestamp_micros(F.lit(first_day * MICROS_PER_DAY))
            recent_posts = allowed.filter(F.col("scraped_at") >= first_day_start)
            posts_to_write = recent_posts.join(
                changed_files, file_key == F.col("file"), "semi"
            )
            lake_json_write(daily_records(posts_to_write, limit), lake)
