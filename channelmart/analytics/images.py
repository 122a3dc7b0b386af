"""Image store inventory and analyses for tuning image categorization."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import CONFIDENCE_THRESHOLD, IMAGE_CATEGORIES, NO_OBJECT
from channelmart.functions.boxes import classify_image, filter_confident_boxes
from channelmart.operators.detections import has_failed, add_image_path_keys
from channelmart.operators.ordering import top_per_group
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize

# Magic bytes at the start of each file format, in hex.
_SIGNATURES = {"jpeg": "FFD8FF", "png": "89504E47", "webp": "52494646"}


def image_catalog(images: DataFrame) -> DataFrame:
    """Return each image's keys, size, detected format, SHA-256 digest and identical copy count."""
    header = F.hex(F.substring("file_bytes", 1, 4))
    formats = [
        F.when(header.startswith(magic), name) for name, magic in _SIGNATURES.items()
    ]
    file_format = F.coalesce(*formats, F.when(header == "", "empty"), F.lit("unknown"))
    catalog = materialize(
        add_image_path_keys(images).select(
            "image_path",
            "message_id",
            "channel_name",
            F.length("file_bytes").cast("bigint").alias("size_bytes"),
            file_format.alias("file_format"),
            F.sha2("file_bytes", 256).alias("digest"),
        )
    )
    copy_counts = catalog.groupBy("digest").agg(F.count("*").alias("copies"))
    with_counts = join_lookup(
        catalog, copy_counts.filter("copies > 1"), ["digest"], "left"
    )
    return with_counts.select(*catalog.columns, "copies").fillna({"copies": 1})


def confidence_threshold_sweep(
    responses: DataFrame,
    threshold_pcts: Sequence[int] = range(25, 95, 5),
    current_threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Count images, retained boxes and reclassified images per threshold and category."""
    thresholds = F.explode(F.lit(list(threshold_pcts))).alias("threshold_pct")
    current_category = classify_image(
        filter_confident_boxes(F.col("boxes"), current_threshold)["class_name"]
    )
    counts = (
        responses.filter(~has_failed())
        .select("boxes", current_category.alias("today"))
        .select("*", thresholds)
        .withColumn(
            "kept", filter_confident_boxes(F.col("boxes"), F.col("threshold_pct") / 100)
        )
        .withColumn("image_category", classify_image(F.col("kept.class_name")))
        .groupBy("threshold_pct", "image_category")
        .agg(
            F.count("*").alias("images"),
            F.sum(F.size("kept")).alias("kept_boxes"),
            F.count_if(F.col("image_category") != F.col("today")).alias("moved_images"),
        )
    )
    grid = responses.sparkSession.range(1, numPartitions=1).select(thresholds)
    grid = grid.withColumn("image_category", F.explode(F.lit(list(IMAGE_CATEGORIES))))
    return grid.join(counts, grid.columns, "left").fillna(0)


def object_combinations(
    raw_detections: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_images: int = 2,
) -> DataFrame:
    """Mine frequent itemsets of detected object classes with FP-growth."""
    class_name = F.col("detected_class")
    # Set size is bounded by the number of detector classes, however many rows an image has.
    baskets = materialize(
        raw_detections.filter(F.col("image_path").isNotNull())
        .groupBy("image_path")
        .agg(
            F.collect_set(F.when(~class_name.isin("", NO_OBJECT), class_name)).alias(
                "items"
            )
        )
        .select("items")
    )
    num_images = baskets.count()
    min_count = max(min_images, math.ceil(min_support * num_images))
    if min_count > num_images:
        itemsets = baskets.withColumn("freq", F.lit(0).cast("bigint")).limit(0)
    else:
        # Subtract 0.5 so that floating-point error cannot shift the minimum count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_images)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.sort_array("items").alias("classes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("images"),
        (F.col("freq") / num_images).alias("support"),
    )


def detection_review_sample(
    raw_detections: DataFrame, per_category: int = 50
) -> DataFrame:
    """Return a deterministic sample of images, stratified by category, with sampling weights."""
    is_known_category = F.col("image_category").isin(*IMAGE_CATEGORIES)
    images = materialize(
        raw_detections.filter(F.col("image_path").isNotNull() & is_known_category)
        .groupBy("image_path")
        .agg(F.max_by("image_category", "detection_id").alias("image_category"))
    )
    hash_order = [F.sha2("image_path", 256)]
    sample = top_per_group(
        images, ["image_category"], hash_order, per_category, "sample_rank"
    )
    category_counts = images.groupBy("image_category").agg(
        F.count("*").alias("category_images")
    )
    weight = F.col("category_images") / F.least("category_images", F.lit(per_category))
    return sample.join(category_counts, "image_category").select(
        "image_path",
        "image_category",
        "sample_rank",
        "category_images",
        weight.alias("weight"),
    )
