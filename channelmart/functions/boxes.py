"""Expressions for filtering detected bounding boxes and classifying images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.defaults import PERSON_CLASSES, PRODUCT_CLASSES
from channelmart.functions.numbers import round_double


def filter_confident_boxes(boxes: Column, threshold: Column | float) -> Column:
    """Keep boxes with a non-null class and an unrounded confidence between ``threshold`` and 1."""
    return F.filter(
        boxes,
        lambda box: box["class_name"].isNotNull()
        & box["confidence"].between(threshold, 1.0),
    )


def stored_score(confidence: Column) -> Column:
    """Round a confidence score to the four decimal places used in storage."""
    return round_double(confidence, 4).cast("decimal(6,4)")


def classify_image(
    classes: Column,
    person_classes: Sequence[str] = PERSON_CLASSES,
    product_classes: Sequence[str] = PRODUCT_CLASSES,
) -> Column:
    """Categorize an image by whether it contains people, products, both or neither."""
    has_person = F.arrays_overlap(
        classes, F.lit(list(person_classes)).cast("array<string>")
    )
    has_product = F.arrays_overlap(
        classes, F.lit(list(product_classes)).cast("array<string>")
    )
    return (
        F.when(has_person & has_product, "promotional")
        .when(has_product, "product_display")
        .when(has_person, "lifestyle")
        .otherwise("other")
    )
