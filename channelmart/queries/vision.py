"""Run the snapshot's detection model on its photos. Model inference has no reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.defaults import IMAGE_EXTENSIONS
from channelmart.functions.paths import has_extension
from channelmart.models import accuracy
from channelmart.models.pretrained import Decoder, decoding_detector, collect_weights
from channelmart.operators.inference import Detector
from channelmart.operators.unions import union_all
from channelmart.plans.enrichment import list_objects
from channelmart.queries.snapshot import (
    Source,
    as_of,
    read,
    read_images,
    create_scratch_warehouse,
)
from channelmart.tables import (
    DETECTOR_CLASSES,
    DETECTOR_NETWORK,
    IMAGE_FILES,
    LABELLED_PHOTOS,
)


def pretrained_object_detection(
    spark: SparkSession, source: Source, fallback: Decoder | None = None
) -> DataFrame:
    """Return every object detected in the stored and labelled photos, with its bounding box."""
    photos_by_table = {
        IMAGE_FILES.name: read_images(spark, source),
        LABELLED_PHOTOS.name: _read_labelled_photos(spark, source),
    }
    # The same path can appear in both tables, so prefix it with the table name to keep it unique.
    photos = union_all(
        df.select(
            F.concat(F.lit(f"{name}/"), "image_path").alias("image_path"), "file_bytes"
        )
        for name, df in photos_by_table.items()
    )
    root = create_scratch_warehouse(spark, source).root
    classes = read(spark, source, DETECTOR_CLASSES)
    detections = list_objects(
        photos, root, _build_detector(spark, source, fallback), classes, as_of(source)
    )
    path_parts = F.split("image_path", "/", 2)
    key_columns = [
        path_parts[0].alias("source_table"),
        path_parts[1].alias("image_path"),
    ]
    return detections.select(*key_columns, *detections.drop("image_path").columns)


def detection_accuracy(
    spark: SparkSession, source: Source, fallback: Decoder | None = None
) -> DataFrame:
    """Compute per-class precision, recall and average precision against ground-truth boxes."""
    photos = _read_labelled_photos(spark, source).filter(F.isnotnull("marks"))
    predictions = _build_detector(spark, source, fallback)(photos)
    return accuracy.detection_accuracy(
        photos, predictions, read(spark, source, DETECTOR_CLASSES)
    )


def _read_labelled_photos(spark: SparkSession, source: Source) -> DataFrame:
    is_image = has_extension(F.col("image_path"), IMAGE_EXTENSIONS)
    return read(spark, source, LABELLED_PHOTOS).filter(is_image)


def _build_detector(
    spark: SparkSession, source: Source, fallback: Decoder | None
) -> Detector:
    first_network = read(spark, source, DETECTOR_NETWORK).orderBy("network_id").limit(1)
    classes = read(spark, source, DETECTOR_CLASSES)
    return decoding_detector(
        collect_weights(first_network, "model_bytes"), classes, fallback
    )
