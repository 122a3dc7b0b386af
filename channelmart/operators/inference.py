"""Distributed object detection with a caller-supplied detector.

A ``Detector`` maps each image (``image_path``, ``file_bytes``) to one response: ``image_path``,
``boxes`` and ``error_text``. A response with an error or null ``boxes`` is a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelmart.operators.detections import has_failed
from channelmart.session import pickle_module_by_value
from channelmart.tables import BOX_EDGES

pickle_module_by_value(__name__)

DEFAULT_BATCH_SIZE = 32

Detector = Callable[[DataFrame], DataFrame]

# One (class id, confidence) per box in an image. Models that localize boxes add four coordinates.
Boxes = Iterable[Sequence[float]]
# Maps the bytes of one file to its boxes. Raises if the image cannot be scored.
Model = Callable[[bytes], Boxes]


class BatchModel(NamedTuple):
    """A model split into per-image preprocessing and a more expensive batched inference step."""

    prepare: Callable[
        [Any], Any
    ]  # Converts one image to a model input, such as a tensor.
    find: Callable[
        [list], Iterable[Boxes]
    ]  # Returns the boxes for each input, in input order.


def batch_detector(
    load_model: Callable[[], BatchModel],
    class_names: Mapping[int, str] | None = None,
    *,
    column: str = "file_bytes",
    located: bool = False,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Detector:
    """Build a detector that scores ``batch_size`` images per call, lazily loading a model per task.

    Images that fail preprocessing are excluded from their batch. If a batch fails, its images are
    retried individually, and any exception is recorded as that image's ``error_text``. A failure
    to load the model fails the job, since no image could be scored.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    names_by_id = dict(class_names or {})
    float_fields = dict.fromkeys(["confidence", *BOX_EDGES * located], pa.float64())
    box_type = pa.struct(
        {"class_id": pa.int32(), "class_name": pa.utf8(), **float_fields}
    )
    response_schema = pa.schema(
        {"image_path": pa.utf8(), "boxes": pa.list_(box_type), "error_text": pa.utf8()}
    )

    def format_boxes(boxes: Boxes) -> list[tuple]:
        return [
            (
                int(class_id),
                names_by_id.get(class_id),
                *(float(values[i]) for i in range(len(float_fields))),
            )
            for class_id, *values in boxes
        ]

    def score_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for record_batch in record_batches:
            model = model or load_model()
            image_batches = batched(
                (image.as_py() for image in record_batch[column]), batch_size
            )
            results = [
                result
                for images in image_batches
                for result in _predict_batch(model, images, format_boxes)
            ]
            boxes = [None if isinstance(result, str) else result for result in results]
            errors = [result if isinstance(result, str) else None for result in results]
            yield pa.record_batch(
                [record_batch["image_path"], boxes, errors], schema=response_schema
            )

    def detect(images_df: DataFrame) -> DataFrame:
        return images_df.select("image_path", column).mapInArrow(
            score_partition, from_arrow_schema(response_schema)
        )

    return detect


def model_detector(
    load_model: Callable[[], Model],
    class_names: Mapping[int, str] | None = None,
    *,
    located: bool = False,
) -> Detector:
    """Like ``batch_detector``, for a model that takes the bytes of one image at a time."""

    def load_batch_model() -> BatchModel:
        return BatchModel(prepare=load_model(), find=list)

    return batch_detector(load_batch_model, class_names, located=located, batch_size=1)


def _predict_batch(
    model: BatchModel, images: Sequence[Any], format_boxes: Callable[[Boxes], list]
) -> list[list | str]:
    """Return the boxes or an error message for each image, in input order."""
    results, inputs = {}, {}
    for index, image in enumerate(images):
        try:
            inputs[index] = model.prepare(image)
        except Exception as exc:
            results[index] = _format_error(exc)

    pending_batches = [list(inputs)] if inputs else []
    while pending_batches:
        indices = pending_batches.pop()
        try:
            predictions = model.find([inputs[index] for index in indices])
            results.update(zip(indices, map(format_boxes, predictions), strict=True))
        except Exception as exc:
            if len(indices) == 1:
                results[indices[0]] = _format_error(exc)
            else:
                pending_batches += [[index] for index in indices]
    return [results[index] for index in range(len(images))]


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def recorded_detector(responses_df: DataFrame) -> Detector:
    """Build a detector that looks up precomputed responses by path, without reading any images."""

    def detect(images_df: DataFrame) -> DataFrame:
        return images_df.select("image_path").join(responses_df, "image_path", "left")

    return detect


def detect_objects(responses_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return one row per box, with its name from the class table and its coordinates if available.

    No confidence threshold is applied. An image without boxes gets one row with box number 0 and
    status ``nothing`` or ``failed``.
    """
    is_failed = has_failed()
    status = (
        F.when(is_failed, "failed")
        .when(F.size("boxes") == 0, "nothing")
        .otherwise("found")
    )
    boxes_df = responses_df.select(
        "image_path",
        status.alias("status"),
        F.posexplode_outer(F.when(~is_failed, F.col("boxes"))).alias("place", "box"),
    ).select(
        "image_path",
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("box_number"),
        "status",
        "box.*",
    )
    coordinate_cols = [name for name in BOX_EDGES if name in boxes_df.columns]
    return (
        boxes_df.drop("class_name")
        .join(classes_df, "class_id", "left")
        .select(
            "image_path",
            "box_number",
            "status",
            "class_id",
            "class_name",
            "confidence",
            *coordinate_cols,
        )
    )
