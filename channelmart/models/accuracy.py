"""Evaluate a detector's bounding boxes against ground-truth annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.operators.detections import has_failed
from channelmart.session import materialize
from channelmart.tables import BOX_EDGES

_CONFIDENCE_BUCKETS = 1_000


def detection_accuracy(
    photos: DataFrame, predictions: DataFrame, classes: DataFrame, min_iou: float = 0.5
) -> DataFrame:
    """Compute precision, recall and average precision for each class.

    The result also counts ground-truth boxes (``marks``), ``detections`` and true positives
    (``hits``). ``photos`` holds the annotations in ``marks``, null for unlabelled images, and
    ``predictions`` holds ``boxes`` with coordinates. Within an image, each box is greedily matched,
    in order, to the unmatched annotation of its class with the highest intersection over union
    (IoU). Annotations that are incomplete or have no area are ignored.
    """

    def is_valid_annotation(box: Column) -> Column:
        has_area = (box["x_max"] > box["x_min"]) & (box["y_max"] > box["y_min"])
        return has_area & box["class_id"].isNotNull()

    labelled = photos.select("image_path", "marks").filter(F.isnotnull("marks"))
    images = labelled.join(predictions, "image_path", "left").select(
        F.filter("marks", is_valid_annotation).alias("marks"),
        F.when(has_failed(), F.array()).otherwise(F.col("boxes")).alias("boxes"),
    )
    matched = materialize(images.withColumn("taken", _match_ground_truth(min_iou)))

    ground_truth = matched.select(F.explode("marks.class_id").alias("class_id"))
    ground_truth = ground_truth.groupBy("class_id").agg(F.count("*").alias("marks"))
    boxes = matched.select(F.inline(F.arrays_zip("boxes", "taken"))).select(
        F.col("boxes.class_id").cast("bigint").alias("class_id"),
        "boxes.confidence",
        (F.col("taken") > 0).alias("is_hit"),
    )
    totals = ground_truth.join(_sum_precisions(boxes), "class_id", "full").fillna(0)
    return totals.join(classes, "class_id", "left").select(
        "class_id",
        "class_name",
        "marks",
        "detections",
        "hits",
        F.try_divide("hits", "detections").alias("precision"),
        F.try_divide("hits", "marks").alias("recall"),
        F.try_divide("precisions", "marks").alias("average_precision"),
    )


def _match_ground_truth(min_iou: float) -> Column:
    """Return the 1-based index of each predicted box's ground-truth match, or 0 if unmatched."""

    def match_box(matches: Column, box: Column) -> Column:
        def candidate_iou(truth: Column, i: Column) -> Column:
            is_eligible = (truth["class_id"] == box["class_id"]) & ~F.array_contains(
                matches, i + 1
            )
            return F.when(is_eligible, _iou(box, truth))

        def find_best_match(ious: Column) -> Column:
            max_iou = F.array_max(ious)
            return F.when(
                max_iou >= min_iou, F.array_position(ious, max_iou)
            ).otherwise(0)

        return F.array_append(
            matches, let(F.transform("marks", candidate_iou), find_best_match)
        )

    return F.aggregate("boxes", F.array().cast("array<bigint>"), match_box)


def _iou(box_a: Column, box_b: Column) -> Column:
    def area(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
        return F.greatest(x_max - x_min, F.lit(0)) * F.greatest(y_max - y_min, F.lit(0))

    a, b = ([box[edge].cast("double") for edge in BOX_EDGES] for box in (box_a, box_b))
    intersection = area(*map(F.greatest, a[:2], b[:2]), *map(F.least, a[2:], b[2:]))
    return intersection / (area(*a) + area(*b) - intersection)


def _sum_precisions(boxes: DataFrame) -> DataFrame:
    """Sum, per class, the precision at each true positive's confidence threshold.

    The boxes may be skewed towards one class, so cumulative counts are computed within confidence
    buckets, and only the bucket totals are accumulated across the whole class.
    """
    count_cols = ["detections", "hits"]
    by_confidence = materialize(
        boxes.groupBy("class_id", "confidence")
        .agg(F.count("*").alias("detections"), F.count_if("is_hit").alias("hits"))
        .withColumn("range", F.floor(F.col("confidence") * _CONFIDENCE_BUCKETS))
    )
    class_window = Window.partitionBy("class_id").orderBy(F.desc("range"))
    bucket_offsets = by_confidence.groupBy("class_id", "range").agg(
        *(
            (F.sum(F.sum(c)).over(class_window) - F.sum(c)).alias(f"{c}_above")
            for c in count_cols
        )
    )
    bucket_window = Window.partitionBy("class_id", "range").orderBy(
        F.desc("confidence")
    )
    detections, hits = (
        F.col(f"{c}_above") + F.sum(c).over(bucket_window) for c in count_cols
    )
    return (
        by_confidence.join(bucket_offsets, ["class_id", "range"])
        .withColumn("precisions", F.col("hits") * hits / detections)
        .groupBy("class_id")
        .agg(*(F.sum(c).alias(c) for c in (*count_cols, "precisions")))
    )
