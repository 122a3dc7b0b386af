"""Raw data monitoring: issues masked by staging, missing records, freshness and schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import IMAGE_CATEGORIES, NO_OBJECT
from channelmart.functions.json_values import json_type, parse_elements
from channelmart.functions.paths import path_date
from channelmart.functions.times import (
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
    utc_day,
)
from channelmart.operators import quality
from channelmart.operators.ordering import OrderedGroups, agg_with_median
from channelmart.operators.skew import join_lookup
from channelmart.operators.staging import valid_messages
from channelmart.operators.unions import union_all
from channelmart.sources.lake import Layout, parse_json_documents
from channelmart.tables import MESSAGE_FIELDS, POST_KEY


def message_rule_violations(raw_messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per raw message and violated rule, flagging messages that staging drops."""
    drop_rules = {
        "null_message_id": F.isnull("message_id"),
        "null_channel_name": F.isnull("channel_name"),
        "null_message_date": F.isnull("message_date"),
        "future_date": F.col("message_date") > timestamp_literal(as_of),
    }
    violations = quality.rule_violations(
        raw_messages, drop_rules | {"negative_views": F.col("views") < 0}
    )
    return violations.select(
        "raw_id",
        "rule_name",
        "message_id",
        "channel_name",
        "message_date",
        "views",
        F.greatest(*drop_rules.values()).alias("dropped"),
    )


def find_duplicate_values(
    tables: quality.Tables, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the duplicate values in the given columns of each table, cast to strings."""
    return union_all(
        quality.check_unique(tables[table], column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("repeated_value"),
            "occurrences",
        )
        for table, columns in columns_by_table.items()
        for column in columns
    )


def unlisted_detection_values(
    raw_detections: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return categories and classes outside the accepted values, with their first detection ID."""
    first_detection_id = F.min("detection_id").alias("first_detection_id")
    objects = raw_detections.filter(F.col("detected_class") != NO_OBJECT)
    checks = {
        "image_category": (raw_detections, IMAGE_CATEGORIES),
        "detected_class": (objects, classes.select("class_name")),
    }
    return union_all(
        quality.check_accepted_values(df, column, accepted, first_detection_id)
        .withColumnRenamed(column, "bad_value")
        .select(F.lit(column).alias("column_name"), "*")
        for column, (df, accepted) in checks.items()
    )


def orphan_detections(
    raw_detections: DataFrame, raw_messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return detections with no message in the marts, noting if it was dropped or never loaded."""
    orphans = quality.check_relationships(
        raw_detections, POST_KEY, valid_messages(raw_messages, as_of)
    )
    # A message with a complete key can only have been dropped for a null or future date.
    invalid_messages = raw_messages.filter(
        F.isnull("message_date") | (F.col("message_date") > timestamp_literal(as_of))
    )
    dropped = invalid_messages.select(
        *POST_KEY, F.lit("dropped_by_staging").alias("reason")
    ).distinct()
    with_reason = join_lookup(orphans, dropped, POST_KEY, "left").fillna(
        {"reason": "never_loaded"}
    )
    return with_reason.select(
        "detection_id", "image_path", "message_id", "channel_name", "reason"
    )


def image_reconciliation(
    posts: DataFrame, images: DataFrame, detections: DataFrame
) -> DataFrame:
    """Return image paths missing from at least one of the posts, image store and detections."""
    sources = {"in_posts": posts, "in_store": images, "in_detections": detections}
    flagged_paths = union_all(
        df.select(
            "image_path", *(F.lit(flag == source).alias(flag) for flag in sources)
        )
        for source, df in sources.items()
    )
    by_path = flagged_paths.filter(F.col("image_path") != "").groupBy("image_path")
    return by_path.agg(*(F.bool_or(flag).alias(flag) for flag in sources)).filter(
        ~F.least(*sources)
    )


def lake_schema_drift(files: DataFrame, layout: Layout = Layout.DOCUMENTS) -> DataFrame:
    """Profile the lake's fields and JSON types by scrape date, including unloadable records."""
    elements = parse_elements(F.col("document"))
    objects = F.transform(
        elements, lambda element: element.try_cast("map<string, variant>")
    )
    records = F.when(
        F.forall("objects", lambda record: record.isNotNull()), F.col("objects")
    )
    return (
        parse_json_documents(files, layout)
        .withColumns({"objects": objects, "scrape_date": path_date(F.col("file_path"))})
        .select("file_path", "scrape_date", F.explode(records).alias("record"))
        .select(
            "file_path", "scrape_date", F.explode("record").alias("field_name", "value")
        )
        .groupBy(
            "scrape_date", "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .withColumn("expected", F.col("field_name").isin(*MESSAGE_FIELDS))
    )


def message_id_gaps(raw_messages: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between each channel's stored messages."""
    ids = raw_messages.select(*POST_KEY).dropna()
    with_previous = OrderedGroups(ids, ["channel_name"], ["message_id"]).annotate(
        ids.distinct(), lambda window: {"previous": F.lag("message_id").over(window)}
    )
    gap_start = F.col("previous") + 1
    gap_end = F.col("message_id") - 1
    return with_previous.filter(gap_start < F.col("message_id")).select(
        "channel_name",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        F.try_subtract("message_id", gap_start).alias("missing_ids"),
    )


def load_freshness(posts: DataFrame, late_after_hours: float = 48) -> DataFrame:
    """Report each channel's ingestion lag and the days its last load trails the latest overall."""
    lag = (
        F.greatest(micros_between("message_date", "loaded_at"), F.lit(0))
        / MICROS_PER_HOUR
    )
    channel_stats = agg_with_median(
        posts.withColumn("lag", lag),
        ["channel_name"],
        "lag",
        "median_lag_hours",
        F.count("*").alias("posts"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") > late_after_hours).alias("late_posts"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    latest_load_date = posts.agg(utc_day(F.max("loaded_at"))).scalar()
    return channel_stats.select(
        "channel_name",
        "posts",
        "median_lag_hours",
        "max_lag_hours",
        "late_posts",
        "last_loaded_at",
        F.datediff(latest_load_date, utc_day("last_loaded_at")).alias("days_behind"),
    )
