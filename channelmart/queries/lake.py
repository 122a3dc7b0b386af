"""Queries that land posts in the JSON lake and load the lake into the raw message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.analytics import monitoring
from channelmart.functions.paths import path_date
from channelmart.operators import exports, ingest
from channelmart.plans.lake_load import Lake, compact_lake, load_lake, quarantine_lake
from channelmart.plans.landing import land_posts
from channelmart.plans.upkeep import backfill_edit_dates, upsert_messages
from channelmart.queries.snapshot import (
    Source,
    as_of,
    path_of,
    read,
    sql_list,
    create_scratch_warehouse,
)
from channelmart.session import create_scratch_folder
from channelmart.sources import lake
from channelmart.sources.files import lake_files
from channelmart.tables import (
    CHANNEL_LISTS,
    LAKE_FILES,
    MESSAGE_FIELDS,
    POST_EXPORTS,
    RAW_MESSAGES,
)

_FIELDS = ", ".join(MESSAGE_FIELDS)
_NORMALIZED = """
message_id, channel_name, message_date, message_text, photo_id IS NOT NULL AS has_media,
CASE WHEN photo_id IS NOT NULL AND downloaded
     THEN 'data/raw/images/' || channel_name || '/' || message_id || '.jpg' END AS image_path,
views, forwards
"""


def channel_allowlist(spark: SparkSession, source: Source) -> DataFrame:
    """Filter scraped posts to channels that appear on any allowlist."""
    scraped_posts = read(spark, source, POST_EXPORTS)
    return exports.filter_allowed_channels(
        scraped_posts, read(spark, source, CHANNEL_LISTS)
    )


CHANNEL_ALLOWLIST_SQL = r"""
SELECT * FROM post_exports WHERE channel_name <> '' AND channel_name IN (
    SELECT regexp_replace(unnest(split(channels, ',')), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM channel_lists
)
"""


def latest_per_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recent posts from each channel's latest scrape."""
    return exports.latest_per_channel(read(spark, source, POST_EXPORTS))


LATEST_PER_CHANNEL_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM post_exports)
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY channel_name) AND row_number() OVER (
    PARTITION BY channel_name, scraped_at ORDER BY message_date DESC NULLS LAST, message_id DESC
) <= 100
"""


def message_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize scraped posts to the message schema."""
    return exports.normalize_messages(read(spark, source, POST_EXPORTS)).select(
        *MESSAGE_FIELDS
    )


MESSAGE_NORMALIZE_SQL = f"SELECT {_NORMALIZED} FROM post_exports"


def scrape_to_lake(spark: SparkSession, source: Source) -> DataFrame:
    """Land the daily scrapes of allowlisted channels in a new lake and read them back."""
    root = create_scratch_folder(spark, "lake")
    land_posts(
        spark, path_of(source, POST_EXPORTS), path_of(source, CHANNEL_LISTS), root
    )
    return lake.read_landed(spark, root)


SCRAPE_TO_LAKE_SQL = f"""
SELECT scraped_at::DATE AS scrape_date, replace(lower(channel_name), ' ', '_') AS channel_slug,
       {_NORMALIZED}
FROM (SELECT DISTINCT * FROM ({CHANNEL_ALLOWLIST_SQL}))
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY channel_name, scraped_at::DATE)
    AND row_number() OVER (
        PARTITION BY channel_name, scraped_at ORDER BY message_date DESC NULLS LAST, message_id DESC
    ) <= 100
"""


def _string_sql(key: str) -> str:
    return (
        f"CASE WHEN json_type(record, '{key}') = 'VARCHAR' THEN record ->> '{key}' END"
    )


def _integer_sql(key: str, kind: str, default: str) -> str:
    return f"""CASE
        WHEN NOT json_exists(record, '{key}') THEN {default}
        WHEN json_type(record, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match({_string_sql(key)}, '[+-]?[0-9]+')
        THEN try_cast(try_cast(record ->> '{key}' AS DECIMAL(38, 10)) AS {kind}) END"""


def _timestamp_sql(key: str) -> str:
    return rf"""CASE WHEN regexp_matches({_string_sql(key)}, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d')
        THEN try_cast(record ->> '{key}' AS TIMESTAMPTZ) END"""


_LAKE_TEXTS = "SELECT * FROM lake_files WHERE suffix(file_path, '.json')"
LAKE_ELEMENTS_SQL = f"""
SELECT file_path, unnest(elements) AS record, generate_subscripts(elements, 1) - 1 AS record_pos
FROM (
    SELECT file_path, try_cast(file_text AS JSON) AS document,
           if(json_type(document) = 'ARRAY', document -> '$[*]', [document]) AS elements
    FROM ({_LAKE_TEXTS}) WHERE json_valid(file_text)
)
"""
_TYPED = f"""
SELECT *, {_integer_sql("message_id", "BIGINT", "NULL")} AS message_id,
       {_string_sql("channel_name")} AS channel_name,
       {_timestamp_sql("message_date")} AS message_date,
       {_string_sql("message_text")} AS message_text,
       CASE WHEN NOT json_exists(record, 'has_media') THEN false
            WHEN json_type(record, 'has_media') = 'BOOLEAN'
            THEN (record ->> 'has_media') = 'true' END AS has_media,
       {_string_sql("image_path")} AS image_path,
       {_integer_sql("views", "INT", "0")} AS views,
       {_integer_sql("forwards", "INT", "0")} AS forwards
FROM ({LAKE_ELEMENTS_SQL})
"""
_FAILS = " OR ".join(
    f"(json_type(record, '{f}') <> 'NULL' AND {f} IS NULL)" for f in MESSAGE_FIELDS
)
LAKE_VERDICTS_SQL = f"""
SELECT file_path, modified_at, records, bad_records,
       CASE WHEN NOT json_valid(file_text) THEN 'syntax' WHEN strays > 0 THEN 'not_object'
            WHEN bad_records > 0 THEN 'bad_value' END AS reason
FROM ({_LAKE_TEXTS}) LEFT JOIN (
    SELECT file_path, count(*) AS records, count(*) FILTER ({_FAILS}) AS bad_records,
           count(*) FILTER (json_type(record) IS DISTINCT FROM 'OBJECT') AS strays
    FROM ({_TYPED}) GROUP BY file_path
) USING (file_path)
"""
_SCRAPE_DATE = r"""
list_filter([try_cast(s AS DATE) for s in split(file_path, '/')
             if regexp_full_match(s, '\d{4}-\d\d-\d\d')], lambda d: d IS NOT NULL)[1]
"""


def lake_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return typed records from valid lake files, with their source position and raw JSON."""
    return lake.raw_project(lake.lake_json_scan(spark, path_of(source, LAKE_FILES)))


# Covers every ``lake_records`` column except ``raw_json``, whose formatting is unspecified.
TYPED_RECORDS_SQL = f"""
SELECT file_path AS source_file, record_pos::INT AS record_pos, {_FIELDS}
FROM ({_TYPED}) JOIN ({LAKE_VERDICTS_SQL}) USING (file_path) WHERE reason IS NULL
"""


def raw_project(spark: SparkSession, source: Source) -> DataFrame:
    """Reparse each stored message's raw JSON using the lake load's casting rules."""
    payloads = read(spark, source, RAW_MESSAGES).select(
        "raw_id", "loaded_at", "raw_json"
    )
    parsed = lake.raw_project(lake.parse_files(payloads.toDF(*LAKE_FILES.columns)))
    return parsed.select(F.col("source_file").alias("raw_id"), *MESSAGE_FIELDS)


RAW_PROJECT_SQL = f"""
WITH lake_files(file_path, modified_at, file_text) AS (
    SELECT raw_id || '.json', loaded_at, raw_json FROM raw_messages
)
SELECT source_file[:-6]::BIGINT AS raw_id, {_FIELDS} FROM ({TYPED_RECORDS_SQL})
"""


def lake_json_write(spark: SparkSession, source: Source) -> DataFrame:
    """Write the source lake's records in Spark's partitioned layout and read them back."""
    root = create_scratch_folder(spark, "lake")
    records = lake_records(spark, source).withColumn(
        "scrape_date", path_date(F.col("source_file"))
    )
    lake.lake_json_write(records, root)
    return lake.read_landed(spark, root).drop("channel_slug")


LAKE_JSON_WRITE_SQL = f"""
SELECT {_SCRAPE_DATE} AS scrape_date, {_FIELDS}
FROM (SELECT *, source_file AS file_path FROM ({TYPED_RECORDS_SQL}))
"""


def lake_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid lake files and return them with their rejection reasons."""
    warehouse = create_scratch_warehouse(spark, source)
    quarantine = quarantine_lake(spark, _lake(source), warehouse.root, as_of(source))
    return quarantine.select("file_path", "reason", "bad_records")


LAKE_QUARANTINE_SQL = f"""
SELECT file_path, reason, if(reason = 'bad_value', bad_records, NULL) AS bad_records
FROM ({LAKE_VERDICTS_SQL}) WHERE reason IS NOT NULL
"""


def first_versions_sql(records: str, order: str) -> str:
    """Build SQL selecting the first record per new key by ``order``, plus all null-key records."""
    return f"""
    SELECT * FROM ({records}) ANTI JOIN raw_messages USING (message_id, channel_name)
    QUALIFY message_id IS NULL OR channel_name IS NULL
        OR row_number() OVER (PARTITION BY message_id, channel_name ORDER BY {order}) = 1
    """


def raw_insert_if_absent(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records that the lake load would insert (dry run)."""
    existing = read(spark, source, RAW_MESSAGES)
    return ingest.raw_insert_if_absent(existing, lake_records(spark, source)).drop(
        "raw_json"
    )


RAW_INSERT_IF_ABSENT_SQL = first_versions_sql(
    TYPED_RECORDS_SQL, "source_file, record_pos"
)


def lake_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the lake and return the updated raw message table."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    load_lake(spark, [_lake(source)], warehouse.root, as_of(source))
    return warehouse.read(RAW_MESSAGES).select(
        *MESSAGE_FIELDS, *ingest.SOURCE_POSITION_COLUMNS
    )


LAKE_LOAD_SQL = f"""
SELECT {_FIELDS}, source_file, record_pos FROM ({RAW_INSERT_IF_ABSENT_SQL})
UNION ALL SELECT {_FIELDS}, NULL, NULL FROM raw_messages
"""


def lake_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Load the lake and return per-file audit counts with a total row."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    return ingest.with_total_row(
        load_lake(spark, [_lake(source)], warehouse.root, as_of(source))
    )


LAKE_LOAD_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_path AS source_file, if(reason IS NULL, 'loaded', 'rejected') AS status,
           if(reason IS NULL, coalesce(records, 0), 0) AS records, coalesce(n, 0) AS inserted
    FROM ({LAKE_VERDICTS_SQL}) LEFT JOIN (
        SELECT source_file AS file_path, count(*) AS n
        FROM ({RAW_INSERT_IF_ABSENT_SQL}) GROUP BY ALL
    ) USING (file_path)
)
SELECT *, records - inserted AS skipped FROM (
    FROM files
    UNION ALL SELECT 'total', 'total', coalesce(sum(records), 0)::BIGINT,
                     coalesce(sum(inserted), 0)::BIGINT FROM files
)
"""


def lake_compaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the lake into Parquet and return the output's control totals per scrape date."""
    records = compact_lake(
        spark, _lake(source), create_scratch_folder(spark, "compacted")
    )
    return records.groupBy("scrape_date").agg(
        F.count_distinct("source_file").alias("source_files"),
        F.count("*").alias("records"),
        F.count_distinct("channel_name").alias("channels"),
        F.zeroifnull(F.sum("views")).alias("total_views"),
        F.zeroifnull(F.sum(F.length("message_text"))).alias("text_length"),
        F.min("message_date").alias("first_message"),
        F.max("message_date").alias("last_message"),
    )


LAKE_COMPACTION_SQL = f"""
SELECT {_SCRAPE_DATE} AS scrape_date, count(DISTINCT file_path) AS source_files,
       count(*) AS records, count(DISTINCT channel_name) AS channels,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(length(message_text)), 0)::BIGINT AS text_length,
       min(message_date) AS first_message, max(message_date) AS last_message
FROM (SELECT *, source_file AS file_path FROM ({TYPED_RECORDS_SQL})) GROUP BY 1
"""


def lake_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lake's field names and JSON types per scrape date to detect schema drift."""
    return monitoring.lake_schema_drift(lake_files(spark, path_of(source, LAKE_FILES)))


LAKE_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT file_path, {_SCRAPE_DATE} AS scrape_date, record, unnest(json_keys(record)) AS field_name
    FROM ({LAKE_ELEMENTS_SQL}) JOIN ({LAKE_VERDICTS_SQL}) USING (file_path)
    WHERE coalesce(reason, 'bad_value') = 'bad_value'
)
SELECT scrape_date, field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS file_count,
       field_name IN ({sql_list(MESSAGE_FIELDS)}) AS expected
FROM (SELECT *, json_type(record, field_name) AS found FROM fields) GROUP BY ALL
"""


def messages_upsert_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the latest scraped posts into the raw message table and return the merged table."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    merged = upsert_messages(
        spark, path_of(source, POST_EXPORTS), warehouse.root, as_of(source)
    )
    return merged.select("raw_id", *MESSAGE_FIELDS, "merge_action")


MESSAGES_UPSERT_LATEST_SQL = f"""
WITH latest AS (
    FROM post_exports
    QUALIFY row_number() OVER (PARTITION BY channel_name, message_id ORDER BY scraped_at DESC) = 1
), merged AS (
    SELECT raw.*, if(scraped_at IS NULL, raw.message_text, latest.message_text) AS new_text,
           coalesce(latest.views, raw.views) AS new_views,
           coalesce(latest.forwards, raw.forwards) AS new_forwards
    FROM raw_messages raw LEFT JOIN latest
      ON raw.channel_name = latest.channel_name AND raw.message_id = latest.message_id
     AND loaded_at < scraped_at
)
SELECT raw_id, message_id, channel_name, message_date, new_text AS message_text, has_media,
       image_path, new_views AS views, new_forwards AS forwards,
       if((merged.message_text, merged.views, merged.forwards)
          IS DISTINCT FROM (new_text, new_views, new_forwards), 'updated', 'unchanged')
           AS merge_action
FROM merged
UNION ALL
SELECT (SELECT coalesce(max(raw_id), 0) FROM raw_messages)
           + row_number() OVER (ORDER BY channel_name, message_id),
       {_NORMALIZED}, 'inserted'
FROM latest ANTI JOIN raw_messages USING (channel_name, message_id)
"""


def raw_json_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill ``edit_date`` from each raw message's JSON and return the status of each row."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    backfilled = backfill_edit_dates(spark, warehouse.root, as_of(source))
    return backfilled.select(
        "raw_id", "message_id", "channel_name", "field_state", "edit_date"
    )


RAW_JSON_BACKFILL_SQL = f"""
SELECT raw_id, message_id, channel_name,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT json_exists(record, 'edit_date') THEN 'absent'
            WHEN json_type(record, 'edit_date') = 'NULL' THEN 'explicit_null'
            WHEN edit_date IS NOT NULL THEN 'recovered' ELSE 'invalid' END AS field_state,
       edit_date
FROM (
    SELECT *, {_timestamp_sql("edit_date")} AS edit_date
    FROM (SELECT *, try_cast(raw_json AS JSON) AS record FROM raw_messages)
)
"""


def _lake(source: Source) -> Lake:
    return Lake(path_of(source, LAKE_FILES))
