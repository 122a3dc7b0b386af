"""Transform detector responses into categorized images and rows for the raw detection table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import (
    CONFIDENCE_THRESHOLD,
    NO_OBJECT,
    PERSON_CLASSES,
    PRODUCT_CLASSES,
)
from channelmart.functions.boxes import (
    classify_image,
    filter_confident_boxes,
    stored_score,
)
from channelmart.functions.paths import path_channel, path_message_id
from channelmart.functions.times import timestamp_literal
from channelmart.operators.skew import join_lookup


def has_failed() -> Column:
    """Return whether a detector response has an error or null ``boxes``."""
    return F.col("error_text").isNotNull() | F.col("boxes").isNull()


def failed_images(responses_df: DataFrame, failed_at: datetime) -> DataFrame:
    """Return the images that could not be scored, with their error messages."""
    return responses_df.filter(has_failed()).select(
        "image_path",
        F.coalesce("error_text", F.lit("the detector gave no reply")).alias(
            "error_text"
        ),
        timestamp_literal(failed_at).alias("failed_at"),
    )


def add_image_path_keys(images_df: DataFrame) -> DataFrame:
    """Add the ``message_id`` and ``channel_name`` parsed from each image's path."""
    path = F.col("image_path")
    return images_df.withColumns(
        {"message_id": path_message_id(path), "channel_name": path_channel(path)}
    )


def filter_by_confidence(
    responses_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Drop failed responses and low-confidence boxes. Scores are rounded after filtering."""
    confident_boxes = F.transform(
        filter_confident_boxes(F.col("boxes"), threshold),
        lambda box: box.withField("confidence", stored_score(box["confidence"])),
    )
    return (
        responses_df.filter(~has_failed())
        .withColumn("boxes", confident_boxes)
        .drop("error_text")
    )


def image_category(
    images_df: DataFrame,
    person_classes: Sequence[str] = PERSON_CLASSES,
    product_classes: Sequence[str] = PRODUCT_CLASSES,
) -> DataFrame:
    """Add an ``image_category`` derived from the classes of each image's ``boxes``."""
    category = classify_image(
        F.col("boxes.class_name"), person_classes, product_classes
    )
    return images_df.withColumn("image_category", category)


def detection_rows(images_df: DataFrame, processed_at: datetime) -> DataFrame:
    """Explode categorized images to one row per box, or one row of class ``none`` if no boxes."""
    with_counts_df = add_image_path_keys(images_df).withColumn(
        "total_detections", F.size("boxes")
    )
    return with_counts_df.withColumn("box", F.explode_outer("boxes")).select(
        "image_path",
        "message_id",
        "channel_name",
        F.coalesce("box.class_name", F.lit(NO_OBJECT)).alias("detected_class"),
        F.coalesce("box.confidence", F.lit(0))
        .cast("decimal(6,4)")
        .alias("confidence_score"),
        "image_category",
        "total_detections",
        timestamp_literal(processed_at).alias("processed_at"),
    )


def rows_from_replies(
    responses_df: DataFrame,
    processed_at: datetime,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Threshold, categorize and flatten detector responses. Failed responses produce no rows."""
    return detection_rows(
        image_category(filter_by_confidence(responses_df, threshold)), processed_at
    )


def image_categories(
    responses_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Summarize each response with its category, confident classes and top box, or its error."""

    def build_sort_key(box: Column) -> Column:
        return F.struct(
            (-box["confidence"]).alias("negated"), box["class_name"].alias("name")
        )

    classes = F.col("kept.class_name")
    top_box = F.array_min(F.transform("kept", build_sort_key))
    confident_boxes = F.when(
        ~has_failed(), filter_confident_boxes(F.col("boxes"), threshold)
    )
    return responses_df.withColumn("kept", confident_boxes).select(
        "image_path",
        has_failed().alias("failed"),
        "error_text",
        F.when(~has_failed(), classify_image(classes)).alias("image_category"),
        F.array_size("kept").alias("total_detections"),
        F.sort_array(F.array_distinct(classes)).alias("classes"),
        top_box["name"].alias("top_class"),
        stored_score(-top_box["negated"]).alias("top_confidence"),
    )


def keep_latest_load(raw_detections_df: DataFrame) -> DataFrame:
    """Keep the rows from each image's latest load and add its load count as ``loads_seen``.

    Rows within a load are not deduplicated, since an image can contain several objects of the
    same class. Rows with a null path are always kept.
    """
    load_stats_df = raw_detections_df.groupBy("image_path").agg(
        F.max("loaded_at").alias("latest"),
        F.count_distinct("loaded_at").alias("loads_seen"),
    )
    joined_df = join_lookup(
        raw_detections_df,
        load_stats_df.filter("loads_seen > 1"),
        ["image_path"],
        "left",
    )
    latest_df = joined_df.filter(
        F.isnull("latest") | (F.col("loaded_at") == F.col("latest"))
    )
    return latest_df.select(*raw_detections_df.columns, "loads_seen").fillna(
        {"loads_seen": 1}
    )
