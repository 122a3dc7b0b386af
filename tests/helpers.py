"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmart.operators.staging import stg_messages
from channelmart.sources.folders import Folder
from channelmart.tables import RAW_MESSAGES, Table

at = datetime.fromisoformat
NOW = at("2025-07-01")


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def make_raw_rows(rows: Iterable[dict]) -> list[dict]:
    """Build valid raw messages with ids starting at 1. Values in ``rows`` override the defaults."""
    defaults = {
        "channel_name": "shop",
        "message_date": at("2025-01-01"),
        "loaded_at": at("2025-01-02"),
    }
    return [
        defaults | {"raw_id": n, "message_id": n} | row for n, row in enumerate(rows, 1)
    ]


def make_posts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stg_messages(make_df(spark, RAW_MESSAGES, make_raw_rows(rows)), NOW)


def make_posts_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_posts(spark, ({"message_text": text} for text in texts))


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def overwrite_keeping_mtime(path: Path, text: str) -> None:
    """Overwrite a file while preserving its modification time."""
    original_stat = path.stat()
    path.write_bytes(text.encode())
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_in_order(rows: DataFrame, *columns: str) -> list:
    """Collect the rows as tuples, or as scalars if there is only one column."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in collected]


def values(rows: DataFrame, *columns: str) -> list:
    """Like ``collect_in_order``, but sorted, with nulls first."""

    def sort_key(row: object) -> list:
        return [
            (value is not None, value)
            for value in (row if type(row) is tuple else [row])
        ]

    return sorted(collect_in_order(rows, *columns), key=sort_key)


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def parquet_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to Parquet inside the ``with`` block."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def record_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a driver crash."""


@contextmanager
def stop_at_publication(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Simulate a crash in all threads of a job just before or after it commits its n-th step."""
    original_publish, calls = Folder.publish_text, []

    def publish_with_failure(*args: object) -> None:
        calls.append(args)
        if len(calls) < number + after:
            original_publish(*args)
        if len(calls) >= number:
            raise Stopped

    with mock.patch.object(Folder, "publish_text", publish_with_failure):
        yield
