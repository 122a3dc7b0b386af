"""Detectors that run a user-supplied pretrained network; see ``network`` for the model format."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.models.network import load_network, rgb_pixels
from channelmart.models.thumbnails import decode_thumbnail
from channelmart.models.webp import decode_webp
from channelmart.operators.inference import DEFAULT_BATCH_SIZE, Detector, batch_detector
from channelmart.operators.unions import union_all
from channelmart.session import (
    materialize,
    create_scratch_folder,
    get_shuffle_partitions,
)
from channelmart.sources.folders import Folder
from channelmart.sources.tree_writer import write_tree

_MAX_NETWORK_BYTES = 2**30
_MAX_CLASSES = 100_000
# Spark's image source lists files in a single process, so limit the number of folders per scan.
_IMAGES_PER_FOLDER, _FOLDERS_PER_SCAN = 1_000, 200
# Up to about this size, decoding an image in the task is cheaper than staging a file for Spark.
_THUMBNAIL_BYTES = 2_048

# Decodes file bytes to a height x width x RGB array. Raises if the bytes cannot be decoded.
Decoder = Callable[[bytes], np.ndarray]


def read_weights(spark: SparkSession, path: str) -> bytes:
    """Read the bytes of a model file from any file system that Spark can access."""
    return collect_weights(spark.read.format("binaryFile").load(path), "content")


def collect_weights(df: DataFrame, column: str) -> bytes:
    """Collect model bytes from a one-row DataFrame. Raise if missing or too large to broadcast."""
    row = (
        df.select(column)
        .filter(F.length(column).between(1, _MAX_NETWORK_BYTES))
        .first()
    )
    if row is None:
        raise ValueError(
            "the network is missing, or too large to send to every executor"
        )
    return bytes(row[0])


def network_detector(
    weights: bytes,
    classes: DataFrame,
    decode: Decoder,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Detector:
    """Build a detector that scores each image in the task that reads it, using ``decode``."""
    return _make_detector_factory(weights, classes, batch_size)(decode)


def decoding_detector(
    weights: bytes,
    classes: DataFrame,
    fallback: Decoder | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Detector:
    """Build a detector with built-in JPEG, PNG and WebP decoders, selected by file content.

    Images are read once and deduplicated by content hash before scoring. WebP images and simple
    thumbnails are decoded in the scoring task. Other JPEG and PNG images are decoded by Spark's
    image source, which only reads files, so they are staged in scratch folders first. Failed
    images are retried with ``fallback``, if given.
    """
    make_detector = _make_detector_factory(weights, classes, batch_size)

    def detect(images: DataFrame) -> DataFrame:
        content = F.coalesce("file_bytes", F.lit(b""))
        hashed = images.select(
            "image_path", F.sha2(content, 256), content, _is_spark_decodable(content)
        )
        hashed = materialize(
            hashed.toDF("asked_path", "image_path", "file_bytes", "suits_spark")
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            # Inference time is independent of file size, so avoid coalescing partitions by size.
            repartitioned = df.repartition(get_shuffle_partitions(df), "image_path")
            return repartitioned.select("image_path", "file_bytes").dropDuplicates(
                ["image_path"]
            )

        decodable = hashed.filter("suits_spark")
        is_small = F.length("file_bytes") <= _THUMBNAIL_BYTES
        small_results = materialize(
            make_detector(decode_thumbnail)(deduplicate(decodable.filter(is_small)))
        )
        rejected = materialize(
            small_results.filter(F.isnotnull("error_text")).select("image_path")
        )
        pending = decodable.filter(~is_small).unionByName(
            decodable.join(rejected, "image_path", "semi")
        )
        scans = (
            _decode_with_spark(deduplicate(pending), count)
            if (count := pending.count())
            else []
        )
        scan_results = [
            materialize(make_detector(rgb_pixels, "image")(scan)) for scan in scans
        ]
        webp_results = make_detector(decode_webp)(
            deduplicate(hashed.filter("NOT suits_spark"))
        )
        results = union_all(
            [
                small_results.filter(F.isnull("error_text")),
                *scan_results,
                materialize(webp_results),
            ]
        )
        if fallback:
            succeeded = results.filter(F.isnull("error_text"))
            failed = deduplicate(hashed).join(succeeded, "image_path", "anti")
            results = succeeded.union(make_detector(fallback)(failed))
        joined = hashed.join(results, "image_path", "left")
        return joined.select(
            F.col("asked_path").alias("image_path"), "boxes", "error_text"
        )

    return detect


def _is_spark_decodable(content: Column) -> Column:
    """Check for a JPEG or PNG that has its end marker, since Spark would pad a truncated JPEG."""
    last_scan = F.substring_index(F.decode(content, "ISO-8859-1"), "\xff\xda", -1)
    has_end_marker = F.endswith(content, F.lit(b"\xff\xd9")) | last_scan.contains(
        "\xff\xd9"
    )
    is_jpeg, is_png = (
        F.startswith(content, F.lit(magic)) for magic in (b"\xff\xd8", b"\x89PNG")
    )
    return (is_jpeg & has_end_marker) | (
        is_png & F.contains(content, F.lit(b"IEND\xaeB`\x82"))
    )


def _decode_with_spark(images: DataFrame, max_images: int) -> Iterator[DataFrame]:
    """Stage images in scratch folders in one pass and yield a scan for each batch of folders.

    Each ``image_path`` must be a bare file name.
    """
    spark = images.sparkSession
    root = create_scratch_folder(spark, "images")
    num_cores = spark.sparkContext.defaultParallelism
    num_folders = max(math.ceil(max_images / _IMAGES_PER_FOLDER), 4 * num_cores)
    path = F.concat_ws(
        "/", F.pmod(F.hash("image_path"), F.lit(num_folders)), "image_path"
    )
    write_tree(images.select(path, "file_bytes"), root, whole_folders=True)
    for names in batched(Folder(spark, root).names(), _FOLDERS_PER_SCAN):
        decoded = spark.read.format("image").load([f"{root}/{name}" for name in names])
        # Coalesce, or Spark would create a task per few small files, each loading the network.
        with_paths = decoded.withColumn(
            "image_path", F.substring_index("image.origin", "/", -1)
        )
        yield with_paths.coalesce(num_cores)


def _make_detector_factory(
    weights: bytes, classes: DataFrame, batch_size: int
) -> Callable[..., Detector]:
    """Return a factory that builds a detector from a decoder and its input column.

    All detectors from the factory share one broadcast of the weights.
    """
    if len(weights) > _MAX_NETWORK_BYTES:
        raise ValueError("the network is too large to send to every executor")
    weights_bc = classes.sparkSession.sparkContext.broadcast(weights)
    names = _class_names(classes)

    def make_detector(decode: Callable, column: str = "file_bytes") -> Detector:
        options = {"column": column, "located": True, "batch_size": batch_size}
        return batch_detector(
            lambda: load_network(weights_bc.value, decode), names, **options
        )

    return make_detector


def _class_names(classes: DataFrame) -> Mapping[int, str]:
    rows = classes.select("class_id", "class_name").take(_MAX_CLASSES + 1)
    if len(rows) > _MAX_CLASSES:
        raise ValueError(
            f"a network with more than {_MAX_CLASSES} classes is not supported"
        )
    return dict(rows)
