"""Compute the inserts and updates that a load applies to the raw message table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.functions.json_values import convert, parse_elements, starts_array
from channelmart.functions.times import timestamp_literal, parse_instant
from channelmart.operators.exports import normalize_messages
from channelmart.operators.ordering import top_per_group, with_position
from channelmart.operators.skew import prefilter_by_keys
from channelmart.session import configure
from channelmart.sources.lake import record_json
from channelmart.tables import MESSAGE_FIELDS, POST_KEY

SOURCE_POSITION_COLUMNS = ("source_file", "record_pos")


def record_group() -> Column:
    """Return a record's grouping key: its channel, or its source file if its post key has nulls."""
    return F.when(_has_post_key(), F.concat(F.lit("c"), "channel_name")).otherwise(
        F.concat(F.lit("f"), "source_file")
    )


def record_key() -> Column:
    """Return a binary deduplication key that two records share if and only if they are duplicates.

    Post keys sort by channel and message id. A record with a null in either never conflicts with
    another record. It is keyed by source file, position and a hash of its normalized JSON, so
    reruns are idempotent while a different record at the same position is still inserted. If its
    source is also unknown, the key is null.
    """
    normalized_json = F.coalesce(F.to_json(F.try_parse_json("raw_json")), "raw_json")
    fallback_key = F.concat(
        F.lpad(F.hex("record_pos"), 16, "0"), F.sha2(normalized_json, 256)
    )
    key_suffix = F.when(
        _has_post_key(), F.lpad(F.hex("message_id"), 16, "0")
    ).otherwise(fallback_key)
    return F.concat(record_group(), F.lit("\0"), key_suffix).cast("binary")


def _has_post_key() -> Column:
    return F.isnotnull("message_id") & F.isnotnull("channel_name")


def raw_insert_if_absent(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    order: Sequence[str] = SOURCE_POSITION_COLUMNS,
) -> DataFrame:
    """Return the first incoming record, by ``order``, for each ``record_key`` not yet stored."""
    return deduplicate_against_keys(
        existing_df.select(record_key()), incoming_df, order
    )


def deduplicate_against_keys(
    keys_df: DataFrame,
    incoming_df: DataFrame,
    order: Sequence[str] = SOURCE_POSITION_COLUMNS,
) -> DataFrame:
    """Like ``raw_insert_if_absent``, given one column of the existing keys that could match.

    Existing keys are ranked together with the incoming records and always sort first. This needs
    only one shuffle, and heavily duplicated keys are pruned before it.
    """
    configure(incoming_df.sparkSession)
    candidates_df = incoming_df.select(
        "*", record_key().alias("_key"), F.lit(True).alias("_is_new")
    )
    existing_keys_df = prefilter_by_keys(
        keys_df.toDF("_key"), candidates_df, ["_key"]
    ).withColumn("_is_new", F.lit(False))
    combined_df = candidates_df.unionByName(existing_keys_df, allowMissingColumns=True)
    deduplicated_df = top_per_group(combined_df, ["_key"], ["_is_new", *order], 1)
    return deduplicated_df.filter("_is_new").drop("_is_new", "_key")


def build_load_audit(parsed_df: DataFrame, inserted_df: DataFrame) -> DataFrame:
    """Return each file's load status and its counts of inserted and skipped records."""
    files_df = parsed_df.select(
        F.col("file_path").alias("source_file"),
        "modified_at",
        "digest",
        F.col("reason").isNull().alias("is_good"),
        F.when(F.isnull("reason"), F.col("size")).alias("records"),
    )
    insert_flags_df = inserted_df.select("source_file", F.lit(1).alias("inserted"))
    record_count = F.coalesce(F.sum("records"), F.lit(0))
    inserted_count = F.count("inserted")
    return (
        files_df.unionByName(insert_flags_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.max("modified_at").alias("modified_at"),
            F.max("digest").alias("digest"),
            F.when(F.bool_or("is_good"), "loaded")
            .otherwise("rejected")
            .alias("status"),
            record_count.alias("records"),
            inserted_count.alias("inserted"),
            (record_count - inserted_count).alias("skipped"),
        )
    )


def audit_total(audit_df: DataFrame) -> DataFrame:
    """Sum the per-file audit counts into a single row labelled ``total``."""
    return audit_df.agg(
        F.lit("total").alias("source_file"),
        F.lit("total").alias("status"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("records", "inserted", "skipped")
        ),
    )


def with_total_row(audit_df: DataFrame) -> DataFrame:
    """Return the per-file audit counts with a total row appended."""
    total_df = audit_total(audit_df)
    return audit_df.select(*total_df.columns).union(total_df)


def get_latest_versions(exports_df: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each post as a message record."""
    return normalize_messages(
        top_per_group(exports_df, POST_KEY, [F.desc("scraped_at")], 1)
    )


def apply_edits(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Update raw rows from the output of ``get_latest_versions`` and add a ``merge_action``.

    A fetch made after a row was loaded overwrites its text. Its counters are overwritten only
    where the fetched values are not null.
    """
    mutable_cols = ["message_text", "views", "forwards"]
    updates_df = latest_df.select(
        *POST_KEY, F.struct("scraped_at", *mutable_cols).alias("fetch")
    )
    old_values = F.struct(*mutable_cols)
    fetched_values = F.struct(
        F.col("fetch.message_text"),
        F.coalesce("fetch.views", "views").alias("views"),
        F.coalesce("fetch.forwards", "forwards").alias("forwards"),
    )
    new_values = F.when(
        F.col("fetch.scraped_at") > F.col("loaded_at"), fetched_values
    ).otherwise(old_values)
    merge_action = F.when(new_values == old_values, "unchanged").otherwise("updated")
    merged_df = existing_df.join(updates_df, POST_KEY, "left").withColumns(
        {name: new_values[name] for name in mutable_cols}
        | {"merge_action": merge_action}
    )
    return merged_df.select(*existing_df.columns, "merge_action")


def find_missing_posts(
    existing_df: DataFrame, latest_df: DataFrame, last_id: int, loaded_at: datetime
) -> DataFrame:
    """Return new posts from ``get_latest_versions`` as raw rows, with ids assigned in key order."""
    existing_keys_df = prefilter_by_keys(
        existing_df.select(*POST_KEY), latest_df, POST_KEY
    ).distinct()
    missing_df = with_position(
        latest_df.join(existing_keys_df, POST_KEY, "anti"), POST_KEY, "position"
    )
    return missing_df.select(
        (F.col("position") + last_id + 1).alias("raw_id"),
        *MESSAGE_FIELDS,
        record_json().alias("raw_json"),
        timestamp_literal(loaded_at).alias("loaded_at"),
        F.lit("inserted").alias("merge_action"),
    )


def backfill_timestamp(raw_df: DataFrame, field: str = "edit_date") -> DataFrame:
    """Backfill a timestamp column from the top-level key of the same name in ``raw_json``.

    ``field_state`` records the outcome: bad_json, absent, explicit_null, recovered or invalid.
    """
    configure(raw_df.sparkSession)
    raw_json = F.col("raw_json")
    parsed_json = F.when(~starts_array(raw_json), F.get(parse_elements(raw_json), 0))
    record = F.col("_record")
    value = F.col("_record")[field]
    parsed_timestamp = let(
        convert(value, "string"), lambda s: parse_instant(s, time_required=True)
    )
    field_state = (
        F.when(record.isNull(), "bad_json")
        .when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "explicit_null")
        .when(F.col(field).isNotNull(), "recovered")
        .otherwise("invalid")
    )
    return (
        raw_df.withColumn(
            "_record", parsed_json.try_cast(f"struct<`{field}`: variant>")
        )
        .withColumn(field, parsed_timestamp)
        .withColumn("field_state", field_state)
        .drop("_record")
    )
