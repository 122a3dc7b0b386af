"""Command-line interface. Run ``python -m channelmart <command> --help`` for usage."""

from __future__ import annotations

import csv
import logging
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.defaults import SEARCH_RESULTS
from channelmart.operators import reports
from channelmart.operators.inference import Detector, recorded_detector
from channelmart.plans import enrichment, lake_load, marts, upkeep
from channelmart.plans.daily import LandingPaths, JobPaths, run_daily, run_scheduled
from channelmart.plans.landing import land_new_posts, land_posts
from channelmart.queries.catalog import all_queries, parse_parameters
from channelmart.queries.snapshot import Inputs
from channelmart.session import build_session
from channelmart.sources.files import read_parquet
from channelmart.sources.folders import Folder
from channelmart.sources.lake import Layout
from channelmart.sources.warehouse import Warehouse
from channelmart.streaming.fetches import relay_fetches
from channelmart.streaming.ingest import (
    incremental_ingest,
    watch_images,
    get_watched_lake,
)
from channelmart.tables import DETECTOR_OUTPUTS, MARTS, STORED_TABLES

# A command returns a DataFrame to output, a bool indicating whether its checks passed, or None.
Command = Callable[[SparkSession, Namespace], DataFrame | bool | None]

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--exports": {"required": True, "help": "Parquet with the fetched posts"},
    "--channel-lists": {
        "required": True,
        "help": "Parquet with the lists of wanted channels",
    },
    "--lake": {
        "required": True,
        "help": "JSON lake, as a folder tree or a packed table",
    },
    "--layout": {"type": Layout, "choices": list(Layout), "default": Layout.DOCUMENTS},
    "--landing": {
        "required": True,
        "help": "lake folder that fetched posts are written to",
    },
    "--images": {
        "required": True,
        "help": "image store, as a folder tree or a packed table",
    },
    "--detector": {
        "required": True,
        "help": "a .parquet of recorded replies, or module:function from session to detector",
    },
    "--rescore": {
        "action": "store_true",
        "help": "also score images that already have rows",
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
    "--announced": {
        "action": "store_true",
        "help": "list nothing, and load what is announced",
    },
    "files": {
        "nargs": "*",
        "help": "paths below the lake; default: whatever a listing finds new",
    },
    "--csv": {"required": True, "help": "folder of detection CSV files"},
    "--into": {"required": True, "help": "folder for the columnar copy"},
    "--limit": {"type": int, "help": "number of results, 1 to 100"},
    "--snapshot": {"required": True, "help": "folder with one Parquet per input table"},
    "--set": {
        "action": "append",
        "default": [],
        "help": "a parameter of the query, as name=value",
    },
    "table": {
        "choices": list(STORED_TABLES),
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "parquet": {"help": "file or folder with the table's columns"},
    "channel": {"help": "exact name of the channel"},
    "text": {"help": "text to look for; %% and _ are wildcards"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}


def _daily(spark: SparkSession, args: Namespace) -> bool:
    """Land, load, enrich, build and validate. Resumes if given the same run time."""
    paths = JobPaths(*(getattr(args, field.name) for field in fields(JobPaths)))
    detector = _load_detector(spark, args)
    return run_daily(spark, paths, detector, args.run_time, rescore_images=args.rescore)


def _scheduled(spark: SparkSession, args: Namespace) -> bool:
    """Ingest lake files, images and CSVs landed upstream, then build and validate the marts."""
    paths = LandingPaths(args.lake, args.images, args.csv)
    return run_scheduled(
        spark, paths, args.warehouse, _load_detector(spark, args), args.run_time
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write fetched posts to the JSON lake. With a warehouse, skip posts already landed."""
    paths = (args.exports, args.channel_lists, args.landing)
    if args.warehouse:
        land_new_posts(spark, *paths, args.warehouse, args.run_time)
    else:
        land_posts(spark, *paths)


def _load_lake(spark: SparkSession, args: Namespace) -> None:
    """Load new messages from the lake, and quarantine bad files."""
    lake = lake_load.Lake(args.lake, args.layout)
    lake_load.load_lake(spark, [lake], args.warehouse, args.run_time)


def _stream_lake(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load lake files as they arrive."""
    lake = lake_load.Lake(args.lake, args.layout)
    options = {"every": args.every, "announced": args.announced}
    incremental_ingest(spark, lake, args.warehouse, **options).awaitTermination()


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Notify the lake ingestion stream of new files."""
    watched_lake = get_watched_lake(
        Warehouse(spark, args.warehouse), lake_load.Lake(args.lake)
    )
    if args.files:
        watched_lake.announce(spark.range(1).select(F.explode(F.lit(args.files))))
    else:
        watched_lake.survey()


def _relay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load each fetch through the lake into the raw messages table and report its outcome."""
    return relay_fetches(
        spark, args.exports, args.channel_lists, args.landing, args.warehouse
    )


def _compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into Parquet, partitioned by scrape date."""
    lake_load.compact_lake(spark, lake_load.Lake(args.lake, args.layout), args.into)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Score images, store their detections and write them as CSV."""
    detector = _load_detector(spark, args)
    options = {"csv_folder": args.csv, "skip_known": not args.rescore}
    enrichment.enrich_images(
        spark, args.images, args.warehouse, detector, args.run_time, **options
    )


def _stream_images(spark: SparkSession, args: Namespace) -> None:
    """Incrementally score images as they arrive."""
    detector = _load_detector(spark, args)
    watch_images(
        spark, args.images, args.warehouse, detector, every=args.every
    ).awaitTermination()


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load each detection CSV file atomically."""
    enrichment.load_detection_csvs(spark, args.csv, args.warehouse, args.run_time)


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export all stored detections as CSV."""
    enrichment.export_detections(spark, args.warehouse, args.csv)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts."""
    marts.build_marts(spark, args.warehouse, args.run_time)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Add newly loaded posts to the marts."""
    marts.refresh_marts(spark, args.warehouse, args.run_time)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks. Exits with 1 if any check fails."""
    passed, results = marts.check_marts(spark, args.warehouse, args.run_time)
    _write_output(results, args)
    return passed


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the latest fetched text and counters into the raw messages table."""
    merged = upkeep.upsert_messages(spark, args.exports, args.warehouse, args.run_time)
    return merged.groupBy("merge_action").count()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the edit dates of raw messages from their JSON payloads."""
    backfilled = upkeep.backfill_edit_dates(spark, args.warehouse, args.run_time)
    return backfilled.groupBy("field_state").count()


def _prune(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest load of each image's detections."""
    upkeep.prune_detections(spark, args.warehouse, args.run_time)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Register existing Parquet files with a table, without copying them."""
    Warehouse(spark, args.warehouse).adopt(STORED_TABLES[args.table], args.parquet)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Update the raw tables' key indexes now, so the next load does not have to."""
    for index in (lake_load.MESSAGE_KEYS, enrichment.SCORED_PATHS):
        index.catch_up(_open_existing_warehouse(spark, args))


def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into a few large files."""
    upkeep.compact_table(
        spark, args.warehouse, STORED_TABLES[args.table], args.run_time
    )


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders no longer referenced by any table."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _top_terms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the most mentioned terms."""
    limit = 10 if args.limit is None else args.limit
    return reports.top_terms(_read_marts(spark, args)["fct_messages"], limit)


def _activity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a channel's summary and daily activity."""
    tables = _read_marts(spark, args)
    return reports.channel_activity(
        tables["dim_channels"], tables["fct_messages"], args.channel
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the latest posts that contain the search text."""
    limit = SEARCH_RESULTS if args.limit is None else args.limit
    return reports.search_messages(
        _read_marts(spark, args)["fct_messages"], args.text, limit
    )


def _visual_content(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each channel's use of images."""
    tables = _read_marts(spark, args)
    return reports.visual_content(
        tables["fct_messages"], tables["fct_image_detections"]
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse with SQL."""
    marts.register_views(spark, args.warehouse, args.run_time)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a warehouse, a snapshot or both."""
    query = all_queries()[args.name]
    inputs = Inputs(
        args.snapshot,
        args.warehouse and _open_existing_warehouse(spark, args).root,
        args.run_time,
    )
    return query(spark, inputs, **parse_parameters(query, args.set))


_COMMANDS: dict[str, tuple[Command, str]] = {
    "daily": (
        _daily,
        "--exports --channel-lists --landing --lake --images --detector --rescore --csv"
        " --warehouse",
    ),
    "scheduled": (_scheduled, "--lake --images --detector --csv --warehouse"),
    "land": (_land, "--exports --channel-lists --landing [--warehouse]"),
    "load-lake": (_load_lake, "--lake --layout --warehouse"),
    "stream-lake": (_stream_lake, "--lake --layout --every --announced --warehouse"),
    "announce": (_announce, "--lake --warehouse files"),
    "relay": (_relay, "--exports --channel-lists --landing --warehouse"),
    "compact-lake": (_compact_lake, "--lake --layout --into"),
    "enrich": (_enrich, "--images --detector --rescore --csv --warehouse"),
    "stream-images": (_stream_images, "--images --detector --every --warehouse"),
    "load-csv": (_load_csv, "--csv --warehouse"),
    "export-csv": (_export_csv, "--warehouse --csv"),
    "build": (_build, "--warehouse"),
    "refresh": (_refresh, "--warehouse"),
    "check": (_check, "--warehouse"),
    "upsert": (_upsert, "--exports --warehouse"),
    "backfill": (_backfill, "--warehouse"),
    "prune-detections": (_prune, "--warehouse"),
    "adopt": (_adopt, "--warehouse table parquet"),
    "index": (_index, "--warehouse"),
    "compact-table": (_compact_table, "--warehouse table"),
    "unused-folders": (_unused_folders, "--warehouse"),
    "top-terms": (_top_terms, "--warehouse --limit"),
    "activity": (_activity, "--warehouse channel"),
    "search": (_search, "--warehouse --limit text"),
    "visual-content": (_visual_content, "--warehouse"),
    "sql": (_sql, "--warehouse statement"),
    "query": (_query, "[--warehouse] [--snapshot] --set name"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelmart").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except reports.BadRequest as exc:
        parser.error(str(exc))
    if isinstance(result, DataFrame):
        _write_output(result, args)
    return 1 if result is False else 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="channelmart")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command, run_time=datetime.now(UTC))
        for option in options.split():
            flag = option.strip("[]")
            overrides = {"required": False} if flag != option else {}
            sub.add_argument(flag, **_OPTIONS[flag] | overrides)
        if "--warehouse" in options:
            sub.add_argument(
                "--run-time", type=datetime.fromisoformat, help="default: now; UTC"
            )
        sub.add_argument(
            "--output", help="write result rows to this new Parquet folder"
        )
    return parser


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(_cast_to_strings(df).toLocalIterator())


def _cast_to_strings(df: DataFrame) -> DataFrame:
    renamed = df.toDF(*map(str, range(len(df.columns))))
    return renamed.select(*(renamed[name].cast("string") for name in renamed.columns))


def _load_detector(spark: SparkSession, args: Namespace) -> Detector:
    if args.detector.rstrip("/").endswith(".parquet"):
        return recorded_detector(read_parquet(spark, args.detector, DETECTOR_OUTPUTS))
    return pkgutil.resolve_name(args.detector)(spark)


def _read_marts(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    return _open_existing_warehouse(spark, args).read_together(MARTS)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not Folder(spark, args.warehouse).exists():
        raise reports.BadRequest(f"there is no warehouse in {args.warehouse}")
    return Warehouse(spark, args.warehouse)
