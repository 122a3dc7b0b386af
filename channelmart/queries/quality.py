"""Data quality checks on the marts and on the raw tables, which still contain invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import monitoring
from channelmart.defaults import CHANNEL_TYPES, IMAGE_CATEGORIES
from channelmart.operators import quality
from channelmart.plans.marts import build_marts, check_marts
from channelmart.queries import marts
from channelmart.queries.snapshot import (
    AS_OF_SQL,
    IMAGES_SQL,
    POSTS_SQL,
    Source,
    as_of,
    read,
    read_images,
    read_posts,
    sql_list,
    create_scratch_warehouse,
)
from channelmart.tables import DETECTOR_CLASSES, RAW_DETECTIONS, RAW_MESSAGES

_MESSAGE = ["raw_id", "message_id", "channel_name", "message_date", "views"]
_MESSAGES_WHERE = f"SELECT {', '.join(_MESSAGE)} FROM raw_messages WHERE"
_CANDIDATE_KEYS = {
    RAW_MESSAGES.name: ["raw_id", "message_id", "image_path"],
    RAW_DETECTIONS.name: ["image_path"],
}


def check_not_null(
    spark: SparkSession, source: Source, column: str = "message_id"
) -> DataFrame:
    """Return raw messages where ``column`` is null."""
    return quality.check_not_null(read(spark, source, RAW_MESSAGES), column).select(
        *_MESSAGE
    )


CHECK_NOT_NULL_SQL = f"{_MESSAGES_WHERE} message_id IS NULL"


def check_no_future(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw messages dated after the as-of timestamp."""
    return quality.check_no_future(
        read(spark, source, RAW_MESSAGES), as_of(source)
    ).select(*_MESSAGE)


CHECK_NO_FUTURE_SQL = f"{_MESSAGES_WHERE} message_date > {AS_OF_SQL}"


def check_non_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw messages with negative view counts."""
    return quality.check_non_negative(read(spark, source, RAW_MESSAGES)).select(
        *_MESSAGE
    )


CHECK_NON_NEGATIVE_SQL = f"{_MESSAGES_WHERE} views < 0"


def check_unique(
    spark: SparkSession, source: Source, column: str = "message_id"
) -> DataFrame:
    """Return duplicate values of ``column`` in the raw messages."""
    return quality.check_unique(read(spark, source, RAW_MESSAGES), column)


CHECK_UNIQUE_SQL = """
SELECT message_id, count(message_id) AS occurrences
FROM raw_messages GROUP BY ALL HAVING occurrences > 1
"""


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return image categories in the raw detections that are not accepted values."""
    detections = read(spark, source, RAW_DETECTIONS)
    return quality.check_accepted_values(detections, "image_category", IMAGE_CATEGORIES)


CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT image_category, count(*) AS occurrences FROM raw_detections
WHERE image_category NOT IN ({sql_list(IMAGE_CATEGORIES)}) GROUP BY ALL
"""


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return detections that reference a channel with no posts."""
    detections = read(spark, source, RAW_DETECTIONS).select(
        "detection_id", "channel_name"
    )
    return quality.check_relationships(
        detections, ["channel_name"], read_posts(spark, source)
    )


CHECK_RELATIONSHIPS_SQL = f"""
SELECT detection_id, channel_name FROM raw_detections
ANTI JOIN ({POSTS_SQL}) USING (channel_name) WHERE channel_name IS NOT NULL
"""


def warehouse_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Build the marts, run their data quality checks, and return failure counts per check."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES, RAW_DETECTIONS)
    build_marts(spark, warehouse.root, as_of(source))
    _, results = check_marts(spark, warehouse.root, as_of(source))
    return results


_NULLS = "count(*) - count({0})"
_REPEATS = (
    "(SELECT count(*) FROM (SELECT {0} FROM {1} GROUP BY ALL HAVING count({0}) > 1))"
)
_OUTSIDE = "count(DISTINCT {0}) FILTER ({0} NOT IN (%s))"
_NO_CATEGORY = _OUTSIDE % sql_list(IMAGE_CATEGORIES)
_MISSING = "count({0}) FILTER ({0} NOT IN (SELECT {0} FROM %s WHERE {0} IS NOT NULL))"
_FUTURE = f"count(*) FILTER ({{0}} > {AS_OF_SQL})"
_NEGATIVE = "count(*) FILTER ({0} < 0)"
_CHECKS = [
    ("stg_messages", "message_id channel_name message_date", "not_null", _NULLS),
    ("stg_messages", "message_date", "no_future", _FUTURE),
    ("stg_messages", "views", "non_negative", _NEGATIVE),
    ("dim_channels", "channel_key channel_name channel_type", "not_null", _NULLS),
    ("dim_channels", "channel_key channel_name", "unique", _REPEATS),
    (
        "dim_channels",
        "channel_type",
        "accepted_values",
        _OUTSIDE % sql_list(CHANNEL_TYPES),
    ),
    ("dim_dates", "date_key full_date", "not_null", _NULLS),
    ("dim_dates", "date_key full_date", "unique", _REPEATS),
    (
        "fct_messages",
        "message_id channel_key date_key message_date",
        "not_null",
        _NULLS,
    ),
    ("fct_messages", "channel_key", "relationships", _MISSING % "dim_channels"),
    ("fct_messages", "date_key", "relationships", _MISSING % "dim_dates"),
    ("fct_image_detections", "message_id detected_class", "not_null", _NULLS),
    ("fct_image_detections", "confidence_score image_category", "not_null", _NULLS),
    ("fct_image_detections", "image_category", "accepted_values", _NO_CATEGORY),
]


def _build_report_sql(checks: list[tuple[str, str, str, str]]) -> str:
    results_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', '{check_name}', {count_template.format(column, table)}"
        f" FROM {table} GROUP BY ()"
        for table, columns, check_name, count_template in checks
        for column in columns.split()
    )
    return f"""
    SELECT *, failures = 0 AS passed
    FROM ({results_sql}) outcomes(table_name, column_name, check_name, failures)
    """


WAREHOUSE_QUALITY_REPORT_SQL = f"""
WITH stg_messages AS ({POSTS_SQL}), dim_channels AS ({marts.DIM_CHANNELS_SQL}),
     dim_dates AS ({marts.DIM_DATES_SQL}), fct_messages AS ({marts.FCT_MESSAGES_SQL}),
     fct_image_detections AS ({marts.FCT_IMAGE_DETECTIONS_SQL})
{_build_report_sql(_CHECKS)}
"""


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count check failures in the raw tables, before a build cleans or drops invalid rows."""
    messages_table = RAW_MESSAGES.name
    detections_table = RAW_DETECTIONS.name
    checks = [
        *quality.not_null(messages_table, "message_id", "channel_name", "message_date"),
        quality.no_future(messages_table, "message_date", as_of(source)),
        quality.non_negative(messages_table, "views"),
        quality.non_negative(messages_table, "forwards"),
        quality.unique(messages_table, "image_path"),
        quality.accepted_values(detections_table, "image_category", IMAGE_CATEGORIES),
        quality.relationship(detections_table, "channel_name", messages_table),
    ]
    return quality.quality_report(_read_raw_tables(spark, source), checks)


QUALITY_REPORT_SQL = _build_report_sql(
    [
        ("raw_messages", "message_id channel_name message_date", "not_null", _NULLS),
        ("raw_messages", "message_date", "no_future", _FUTURE),
        ("raw_messages", "views forwards", "non_negative", _NEGATIVE),
        ("raw_messages", "image_path", "unique", _REPEATS),
        ("raw_detections", "image_category", "accepted_values", _NO_CATEGORY),
        ("raw_detections", "channel_name", "relationships", _MISSING % "raw_messages"),
    ]
)


def message_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return rule violations in the raw messages that staging silently drops or corrects."""
    return monitoring.message_rule_violations(
        read(spark, source, RAW_MESSAGES), as_of(source)
    )


MESSAGE_RULE_VIOLATIONS_SQL = f"""
SELECT raw_id, * EXCLUDE (raw_id), raw_id NOT IN (SELECT raw_id FROM ({POSTS_SQL})) AS dropped
FROM (
    SELECT 'null_message_id' AS rule_name, * FROM ({CHECK_NOT_NULL_SQL})
    UNION ALL SELECT 'null_channel_name', * FROM ({_MESSAGES_WHERE} channel_name IS NULL)
    UNION ALL SELECT 'null_message_date', * FROM ({_MESSAGES_WHERE} message_date IS NULL)
    UNION ALL SELECT 'future_date', * FROM ({CHECK_NO_FUTURE_SQL})
    UNION ALL SELECT 'negative_views', * FROM ({CHECK_NON_NEGATIVE_SQL})
)
"""


def repeated_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate values in the candidate keys of the raw tables."""
    return monitoring.find_duplicate_values(
        _read_raw_tables(spark, source), _CANDIDATE_KEYS
    )


REPEATED_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS repeated_value,
           count({column}) AS occurrences
    FROM {table} GROUP BY {column} HAVING occurrences > 1
    """ for table, columns in _CANDIDATE_KEYS.items() for column in columns)


def accepted_values_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored image categories and object classes that are not accepted values."""
    classes = read(spark, source, DETECTOR_CLASSES)
    return monitoring.unlisted_detection_values(
        read(spark, source, RAW_DETECTIONS), classes
    )


ACCEPTED_VALUES_CHECK_SQL = f"""
SELECT column_name, bad_value, count(*) AS occurrences, min(detection_id) AS first_detection_id
FROM (
    SELECT 'image_category', image_category, detection_id FROM raw_detections
    WHERE image_category NOT IN ({sql_list(IMAGE_CATEGORIES)})
    UNION ALL
    SELECT 'detected_class', detected_class, detection_id FROM raw_detections
    WHERE detected_class <> 'none'
      AND detected_class NOT IN (SELECT class_name FROM detector_classes)
) unlisted(column_name, bad_value, detection_id) GROUP BY ALL
"""


def orphan_detections(spark: SparkSession, source: Source) -> DataFrame:
    """Return detections with no matching message in the marts."""
    detections = read(spark, source, RAW_DETECTIONS)
    return monitoring.orphan_detections(
        detections, read(spark, source, RAW_MESSAGES), as_of(source)
    )


ORPHAN_DETECTIONS_SQL = f"""
SELECT detection_id, image_path, message_id, channel_name,
       if(EXISTS (FROM raw_messages m
                  WHERE m.message_id = d.message_id AND m.channel_name = d.channel_name),
          'dropped_by_staging', 'never_loaded') AS reason
FROM raw_detections d ANTI JOIN ({POSTS_SQL}) USING (message_id, channel_name)
WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
"""


def image_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing downloads, orphaned files and unscored images."""
    return monitoring.image_reconciliation(
        read_posts(spark, source),
        read_images(spark, source),
        read(spark, source, RAW_DETECTIONS),
    )


IMAGE_RECONCILIATION_SQL = f"""
SELECT image_path, posted IS NOT NULL AS in_posts, stored IS NOT NULL AS in_store,
       scored IS NOT NULL AS in_detections
FROM (SELECT DISTINCT image_path, 1 AS posted FROM ({POSTS_SQL}))
FULL JOIN (SELECT image_path, 1 AS stored FROM ({IMAGES_SQL})) USING (image_path)
FULL JOIN (SELECT DISTINCT image_path, 1 AS scored FROM raw_detections) USING (image_path)
WHERE image_path <> '' AND posted + stored + scored IS NULL
"""


def message_id_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges of missing IDs in each channel's raw messages."""
    return monitoring.message_id_gaps(read(spark, source, RAW_MESSAGES))


MESSAGE_ID_GAPS_SQL = """
SELECT channel_name, message_id + 1 AS first_missing,
       lead(message_id) OVER (PARTITION BY channel_name ORDER BY message_id) - 1 AS last_missing,
       last_missing - message_id AS missing_ids
FROM raw_messages WHERE message_id IS NOT NULL AND channel_name IS NOT NULL
QUALIFY missing_ids > 0
"""


def load_freshness(
    spark: SparkSession, source: Source, late_after_hours: float = 48.0
) -> DataFrame:
    """Report ingestion lag and staleness per channel."""
    return monitoring.load_freshness(read_posts(spark, source), late_after_hours)


LOAD_FRESHNESS_SQL = f"""
SELECT channel_name, count(*) AS posts, median(hours) AS median_lag_hours,
       max(hours) AS max_lag_hours, count(*) FILTER (hours > 48) AS late_posts,
       max(loaded_at) AS last_loaded_at,
       (max(last_loaded_at::DATE) OVER () - last_loaded_at::DATE)::INT AS days_behind
FROM (
    SELECT *, greatest(epoch_us(loaded_at) - epoch_us(message_date), 0) / 3.6e9 AS hours
    FROM ({POSTS_SQL})
) GROUP BY channel_name
"""


def _read_raw_tables(spark: SparkSession, source: Source) -> quality.Tables:
    return {
        table.name: read(spark, source, table)
        for table in (RAW_MESSAGES, RAW_DETECTIONS)
    }
