"""Inputs for the built-in queries: a snapshot, a stored warehouse or both, as of a given time.

A snapshot is a single folder that holds each input table as ``<table name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from channelmart.defaults import CHANNEL_RULES, FALLBACK_CHANNEL_TYPE, STOPWORDS
from channelmart.functions.times import utc_now
from channelmart.operators.reports import BadRequest
from channelmart.operators.staging import stg_messages
from channelmart.session import create_scratch_folder
from channelmart.sources.files import (
    image_scan,
    read_parquet,
    repartition_for_parallelism,
)
from channelmart.sources.warehouse import Warehouse
from channelmart.tables import IMAGE_FILES, RAW_MESSAGES, STORED_TABLES, Table

# As-of time for a plain snapshot path. Fixed so that the reference SQL can reproduce the results.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Inputs:
    """Query inputs. Stored tables come from the warehouse, if set; the rest from the snapshot."""

    snapshot: str | None = None
    warehouse: str | None = None
    as_of: datetime = field(default_factory=utc_now)


Source = Inputs | str


def as_of(source: Source) -> datetime:
    return _resolve_inputs(source).as_of


def path_of(source: Source, table: Table) -> str:
    if not (snapshot := _resolve_inputs(source).snapshot):
        raise BadRequest(f"this query needs a snapshot with the table {table.name}")
    return f"{snapshot}/{table.name}.parquet"


def get_stored_warehouse(spark: SparkSession, source: Source) -> Warehouse | None:
    root = _resolve_inputs(source).warehouse
    return Warehouse(spark, root) if root else None


def read(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    if table.name in STORED_TABLES and (
        warehouse := get_stored_warehouse(spark, source)
    ):
        return warehouse.read(table)
    return read_parquet(spark, path_of(source, table), table)


def read_posts(spark: SparkSession, source: Source) -> DataFrame:
    return stg_messages(read(spark, source, RAW_MESSAGES), as_of(source))


def read_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the posts, repartitioning if needed for CPU-intensive text processing."""
    posts = read_posts(spark, source)
    if _resolve_inputs(source).warehouse:
        return posts
    return repartition_for_parallelism(posts, path_of(source, RAW_MESSAGES), "raw_id")


def read_images(spark: SparkSession, source: Source) -> DataFrame:
    return image_scan(spark, path_of(source, IMAGE_FILES))


def create_scratch_warehouse(
    spark: SparkSession, source: Source, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse for running jobs, seeded with the given source tables."""
    scratch_warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    for table in tables:
        if warehouse := get_stored_warehouse(spark, source):
            scratch_warehouse.adopt(
                table, *map(warehouse.path_of, warehouse.folders(table))
            )
        else:
            scratch_warehouse.adopt(table, path_of(source, table))
    return scratch_warehouse


def _resolve_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(str(source), as_of=AS_OF)


def sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"

_CHANNEL_RULES_SQL = " ".join(
    f"WHEN contains(lower(channel_name), '{keyword}') THEN '{channel_type}'"
    for keyword, channel_type in CHANNEL_RULES
)
TYPE_SQL = f"CASE {_CHANNEL_RULES_SQL} ELSE '{FALLBACK_CHANNEL_TYPE}' END"

POSTS_SQL = f"""
SELECT message_id, channel_name, message_date,
       nullif(trim(message_text, ' '), '') AS message_text,
       coalesce(has_media, false) AS has_media,
       nullif(trim(image_path, ' '), '') AS image_path,
       CASE WHEN views > 0 THEN views ELSE 0 END AS views,
       CASE WHEN forwards > 0 THEN forwards ELSE 0 END AS forwards,
       coalesce(length(trim(raw.message_text, ' ')), 0)::INT AS message_length,
       coalesce(raw.image_path <> '', false) AS has_image,
       loaded_at, raw_id
FROM raw_messages raw
WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date <= {AS_OF_SQL}
"""

TERMS_SQL = f"""
SELECT * FROM (
    SELECT *, unnest(regexp_extract_all(lower(message_text), '[a-z]{{3,}}')) AS term
    FROM ({POSTS_SQL})
) WHERE term NOT IN ({sql_list(STOPWORDS)})
"""

IMAGES_SQL = (
    r"SELECT * FROM image_files WHERE regexp_matches(image_path, '\.(jpe?g|png|webp)$')"
)
