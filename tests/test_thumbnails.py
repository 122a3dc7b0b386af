"""Tests comparing in-task thumbnail decoding with Spark's image source, using synthetic images."""

from __future__ import annotations

import struct
import zlib
from itertools import product
from unittest import mock

import numpy as np
import pytest

from channelmart.models import pretrained
from channelmart.models.network import rgb_pixels
from channelmart.models.thumbnails import decode_thumbnail
from channelmart.tables import DETECTOR_CLASSES
from tests.helpers import collect_in_order, write_tree
from tests.toy_network import build_toy_network


def random_pixels(*shape):
    return np.random.default_rng(shape).integers(0, 256, shape, np.uint8)


def encode_jpeg(spark, pixels, sampling=(1, 1), *, progressive=False):
    """Encode greyscale or colour pixels as a JPEG using Java ImageIO."""
    jvm, (height, width, channels) = spark._jvm, pixels.shape
    imageio = jvm.javax.imageio
    image_cls = jvm.java.awt.image.BufferedImage
    image_type = image_cls.TYPE_BYTE_GRAY if channels == 1 else image_cls.TYPE_3BYTE_BGR
    image = image_cls(width, height, image_type)
    buffer = jvm.java.io.ByteArrayOutputStream()
    image.getRaster().setDataElements(0, 0, width, height, pixels.tobytes())
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    metadata = writer.getDefaultImageMetadata(
        imageio.ImageTypeSpecifier(image), options
    )
    tree = metadata.getAsTree(metadata.getNativeMetadataFormatName())
    for name, factor in zip(
        ("HsamplingFactor", "VsamplingFactor"), sampling, strict=True
    ):
        tree.getElementsByTagName("componentSpec").item(0).setAttribute(
            name, str(factor)
        )
    metadata.setFromTree(metadata.getNativeMetadataFormatName(), tree)
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, metadata), options)
    stream.close()
    return bytes(buffer.toByteArray())


def encode_png(pixels, filters=(0, 1, 2)):
    """Build a PNG using `pixels` as already-filtered scanlines, cycling through `filters`."""
    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, (0, 4, 2, 6)[channels - 1], 0, 0, 0
    )
    scanlines = np.insert(
        pixels.reshape(height, -1), 0, np.resize(filters, height), axis=1
    )
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


def collect_replies_and_files(spark, contents):
    """Run the detector and return its results and the contents of any files it staged."""
    rows = [(str(index), content) for index, content in enumerate(contents)]
    images_df = spark.createDataFrame(rows, "image_path string, file_bytes binary")
    classes_df = spark.createDataFrame([(0, "person")], DETECTOR_CLASSES.ddl)
    with mock.patch.object(
        pretrained, "write_tree", wraps=pretrained.write_tree
    ) as spy:
        results = pretrained.decoding_detector(build_toy_network(), classes_df)(
            images_df
        ).collect()
    staged = [
        file
        for call in spy.call_args_list
        for file in collect_in_order(call.args[0], "file_bytes")
    ]
    return sorted(results), sorted(staged)


def test_decoded_pixels_match_spark_image_source(spark, tmp_path):
    sizes = [(8, 8), (1, 5), (17, 33), (30, 22), (32, 48)]
    jpeg_modes = [(1, (1, 1)), (3, (1, 1)), (3, (2, 1)), (3, (2, 2))]
    contents = [
        encode_jpeg(spark, random_pixels(*size, channels) // contrast_divisor, sampling)
        for size, (channels, sampling), contrast_divisor in product(
            sizes, jpeg_modes, (1, 6)
        )
    ]
    contents += [
        encode_png(random_pixels(*size, n), (2, 1, 2, 0))
        for size, n in product(sizes, (1, 2, 3, 4))
    ]
    root = write_tree(
        tmp_path, {str(index): content for index, content in enumerate(contents)}
    )
    images = collect_in_order(spark.read.format("image").load(root), "image")
    assert len(images) == len(contents)
    for image in images:
        actual = decode_thumbnail(contents[int(image["origin"].rpartition("/")[2])])
        np.testing.assert_array_equal(actual, rgb_pixels(image), strict=True)


def test_small_supported_images_are_scored_without_staging_files(spark):
    contents = [
        encode_jpeg(spark, random_pixels(16, 16, 3), (2, 2)),
        encode_png(random_pixels(8, 8, 4)),
    ]
    results, staged = collect_replies_and_files(spark, contents)
    assert [result.error_text for result in results] == [None, None]
    assert staged == []


def test_large_unsupported_and_corrupt_images_fall_back_to_spark(spark, monkeypatch):
    monkeypatch.setattr(pretrained, "_FOLDERS_PER_SCAN", 3)
    jpeg = encode_jpeg(spark, random_pixels(16, 16, 3))
    fallbacks = [
        encode_png(random_pixels(64, 64, 3)),
        encode_png(random_pixels(8, 8, 3), filters=(3, 4)),
        encode_jpeg(spark, random_pixels(16, 16, 3), progressive=True),
        jpeg[:-40] + jpeg[-2:],
        jpeg[:30] + jpeg[-2:],
    ]
    results, staged = collect_replies_and_files(
        spark, [jpeg, *fallbacks, *fallbacks[:2], None]
    )
    assert staged == sorted(fallbacks)
    monkeypatch.setattr(pretrained, "_THUMBNAIL_BYTES", 0)
    assert (
        results
        == collect_replies_and_files(spark, [jpeg, *fallbacks, *fallbacks[:2], None])[0]
    )


def test_rejects_decompression_bomb():
    with pytest.raises(ValueError, match="not a small"):
        decode_thumbnail(encode_png(np.zeros((1_100, 1_000, 1), np.uint8)))
