"""Ingest every fetch through the lake, even when same-day fetches overwrite the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmart.defaults import POSTS_PER_FETCH
from channelmart.functions.paths import safe_filename
from channelmart.functions.times import utc_day, utc_now
from channelmart.operators.exports import (
    filter_allowed_channels,
    latest_per_channel,
    normalize_messages,
)
from channelmart.plans.lake_load import Lake
from channelmart.session import materialize
from channelmart.sources.files import read_parquet
from channelmart.sources.lake import record_json
from channelmart.sources.tree_writer import write_tree
from channelmart.sources.verdicts import file_digest
from channelmart.sources.warehouse import Warehouse
from channelmart.streaming.ingest import Clock, incremental_ingest, get_watched_lake
from channelmart.tables import CHANNEL_LISTS, LOAD_AUDIT, POST_EXPORTS, RAW_MESSAGES

_STREAM, _POLL = "fetches", "50 milliseconds"
_FETCH_KEY = ["channel_name", "scraped_at"]
_FILE_VERSION_KEY = ["source_file", "digest"]


def relay_fetches(
    spark: SparkSession,
    exports: str,
    channel_lists: str,
    lake: str,
    warehouse_root: str,
    *,
    limit: int = POSTS_PER_FETCH,
    clock: Clock = utc_now,
) -> DataFrame:
    """Write each allowed channel's fetches to ``<day>/<channel>.json`` in order and ingest them.

    Fetches are written in waves: the largest batches that do not overwrite a file the stream has
    yet to read. A single streaming query runs throughout. It is notified of each wave's files and
    never lists the lake. Fetches whose files are already in the load audit are skipped, so an
    interrupted run is safe to retry.

    Returns each fetch's ``records``, ``inserted``, ``skipped`` and ``inserted_views``.
    """
    warehouse = Warehouse(spark, warehouse_root)
    fetched_posts = read_parquet(spark, exports, POST_EXPORTS)
    allowed_posts = filter_allowed_channels(
        fetched_posts, read_parquet(spark, channel_lists, CHANNEL_LISTS)
    )
    files = materialize(_build_fetch_files(allowed_posts, limit))

    watched_folder = get_watched_lake(warehouse, Lake(lake), _STREAM)
    # Paths start with the date, so sorting by path orders a channel's files by fetch time.
    options = {
        "name": _STREAM,
        "first_by": "file_path",
        "every": _POLL,
        "announced": True,
    }
    query = incremental_ingest(
        spark, Lake(lake), warehouse.root, clock=clock, **options
    )
    try:
        query.processAllAvailable()
        pending_fetches = files.drop("file_text").join(
            warehouse.read(LOAD_AUDIT), _FILE_VERSION_KEY, "anti"
        )
        pending_files = files.join(_assign_waves(pending_fetches), _FETCH_KEY)
        pending_files = materialize(
            pending_files.repartitionByRange("wave", "digest").sortWithinPartitions(
                "wave"
            )
        )
        for wave in range(pending_files.agg(F.max("wave") + 1).first()[0] or 0):
            wave_files = pending_files.filter(F.col("wave") == wave)
            write_tree(wave_files.select("source_file", "file_text"), lake)
            watched_folder.announce(wave_files.select("source_file"))
            query.processAllAvailable()
    finally:
        query.stop()
    return _summarize_fetch_outcomes(files, warehouse)


def _assign_waves(fetches: DataFrame) -> DataFrame:
    """Assign each fetch a ``wave``: the inclusive running count of overwrites in its channel.

    Overwrites are counted per file, so the channel-wide window only sums one row per day.
    """
    file_key = ["channel_name", "source_file"]
    overwrites = F.count("*") - 1
    channel_window = Window.partitionBy("channel_name").orderBy("source_file")
    daily_offsets = fetches.groupBy(*file_key).agg(
        (F.sum(overwrites).over(channel_window) - overwrites).alias("before")
    )
    index_in_day = (
        F.row_number().over(Window.partitionBy(*file_key).orderBy("scraped_at")) - 1
    )
    return fetches.join(daily_offsets, file_key).select(
        *_FETCH_KEY, (F.col("before") + index_in_day).alias("wave")
    )


def _build_fetch_files(exports: DataFrame, limit: int) -> DataFrame:
    """Build one file per fetch. Records include ``scraped_at`` to distinguish identical fetches."""
    records = normalize_messages(latest_per_channel(exports, limit, per=["scraped_at"]))
    lines = F.array_join(F.sort_array(F.collect_list(record_json("scraped_at"))), ",\n")
    file_name = safe_filename(F.col("channel_name"), suffix=".json")
    return (
        records.groupBy(*_FETCH_KEY)
        .agg(F.concat(F.lit("["), lines, F.lit("]\n")).alias("file_text"))
        .withColumn("source_file", F.concat_ws("/", utc_day("scraped_at"), file_name))
        .withColumn("digest", file_digest())
    )


def _summarize_fetch_outcomes(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    loads = warehouse.read(LOAD_AUDIT).groupBy(*_FILE_VERSION_KEY)
    counts = loads.agg(
        F.max("records").alias("records"), F.sum("inserted").alias("inserted")
    )
    fetch_time = F.get_json_object("raw_json", "$.scraped_at").try_cast("timestamp")
    views = (
        warehouse.read(RAW_MESSAGES)
        .filter(F.col("source_file").isNotNull())
        .groupBy("source_file", fetch_time.alias("scraped_at"))
        .agg(F.sum("views").alias("views"))
    )
    fetch_stats = files.join(counts, _FILE_VERSION_KEY).join(
        views, ["source_file", "scraped_at"], "left"
    )
    return fetch_stats.select(
        *_FETCH_KEY,
        "records",
        "inserted",
        (F.col("records") - F.col("inserted")).alias("skipped"),
        F.zeroifnull("views").alias("inserted_views"),
    )
