"""Tests for scoring images with a user-supplied detector. Images and models are synthetic."""

from __future__ import annotations

import json
import struct
import zlib
from decimal import Decimal

import numpy as np
import pytest

from channelmart.models import network, pretrained
from channelmart.models.accuracy import detection_accuracy
from channelmart.models.pretrained import (
    decoding_detector,
    network_detector,
    read_weights,
)
from channelmart.operators import reports
from channelmart.operators.inference import (
    BatchModel,
    batch_detector,
    detect_objects,
    model_detector,
)
from channelmart.plans.enrichment import enrich_images
from channelmart.plans.upkeep import prune_detections
from channelmart.queries.snapshot import read, read_images
from channelmart.queries.vision import pretrained_object_detection
from channelmart.sources.detections_csv import read_export
from channelmart.sources.files import image_scan
from channelmart.sources.warehouse import table_scan
from channelmart.tables import DETECTOR_CLASSES, DETECTOR_NETWORK, LABELLED_PHOTOS
from tests.helpers import (
    NOW,
    Stopped,
    at,
    collect_in_order,
    stop_at_publication,
    values,
    write_tree,
)
from tests.toy_network import build_toy_network

CLASS_NAMES = {0: "person", 1: "bottle", 2: "cup", 3: "car"}

# Each file holds, as JSON, the boxes that the stub model returns for it.
IMAGE_CONTENTS = {
    "city/1.jpg": "[[0, 0.9], [1, 0.35], [2, 0.34996]]",
    "city/3.jpeg": "[[2, 0.2], [77, 0.9]]",
    "city/7.jpg": "unreadable",
    "city/8.gif": "[[0, 0.9]]",
    "glow/1.jpg": "[[1, 0.8], [1, 0.61237]]",
    "glow/99.png": "[[0, 0.7]]",
    "glow/banner.webp": "[[3, 0.5]]",
}


def counting_detector(spark):
    loads = spark.sparkContext.accumulator(0)
    calls = spark.sparkContext.accumulator(0)

    def predict(content):
        calls.add(1)
        return json.loads(content)

    def load_model():
        loads.add(1)
        return predict

    return model_detector(load_model, CLASS_NAMES), loads, calls


def test_enrichment_stores_detections_and_failures_and_skips_scored_images(
    spark, tmp_path
):
    image_dir = write_tree(tmp_path / "store", IMAGE_CONTENTS)
    root = str(tmp_path / "warehouse")
    export_dir = str(tmp_path / "export")
    detector, _, calls = counting_detector(spark)
    detections = enrich_images(
        spark, image_dir, root, detector, NOW, csv_folder=export_dir
    )
    columns = [
        "channel_name",
        "message_id",
        "detected_class",
        "confidence_score",
        "image_category",
    ]
    assert values(detections, *columns, "total_detections") == [
        ("city", 1, "bottle", Decimal("0.35"), "promotional", 2),
        ("city", 1, "person", Decimal("0.9"), "promotional", 2),
        ("city", 3, "none", Decimal(0), "other", 0),
        ("glow", None, "car", Decimal("0.5"), "other", 1),
        ("glow", 1, "bottle", Decimal("0.6124"), "product_display", 2),
        ("glow", 1, "bottle", Decimal("0.8"), "product_display", 2),
        ("glow", 99, "person", Decimal("0.7"), "lifestyle", 1),
    ]
    assert calls.value == 6
    reported = map(
        json.loads, values(table_scan(spark, root, "job_reports"), "figures")
    )
    assert ("bottle", 3) in [
        (metrics["label"], metrics["amount"]) for metrics in reported
    ]
    assert collect_in_order(reports.top_classes(detections)) == [
        ("bottle", 3),
        ("person", 2),
        ("car", 1),
    ]
    [(path, error)] = values(
        table_scan(spark, root, "failed_images"), "image_path", "error_text"
    )
    assert path == "data/raw/images/city/7.jpg"
    assert error.startswith("JSONDecodeError")

    rerun = enrich_images(
        spark, image_dir, root, detector, at("2025-07-02"), csv_folder=export_dir
    )
    assert rerun.isEmpty()
    assert calls.value == 7
    assert table_scan(spark, root, "raw_detections").count() == 7
    assert values(read_export(spark, export_dir), *columns) == values(
        detections, *columns
    )


def test_rescoring_appends_once_per_run_and_pruning_keeps_latest_load(spark, tmp_path):
    image_dir = write_tree(tmp_path / "s", IMAGE_CONTENTS)
    root = str(tmp_path / "w")
    next_run_time = at("2025-07-02")
    detector, _, _ = counting_detector(spark)
    for run_time in (NOW, next_run_time, next_run_time):
        enrich_images(spark, image_dir, root, detector, run_time, skip_known=False)
    with stop_at_publication(), pytest.raises(Stopped):
        prune_detections(spark, root, next_run_time)
    assert table_scan(spark, root, "raw_detections").count() == 14
    pruned = prune_detections(spark, root, next_run_time)
    assert values(pruned, "loaded_at", "loads_seen") == [(next_run_time, 2)] * 7
    assert values(prune_detections(spark, root, next_run_time), "loads_seen") == [1] * 7


def test_model_is_loaded_once_per_task(spark):
    images = spark.range(50_000, numPartitions=2).selectExpr(
        "'x' image_path", "binary('[]') file_bytes"
    )
    detector, loads, calls = counting_detector(spark)
    assert detector(images).count() == calls.value == 50_000
    assert loads.value == 2


def test_inference_batches_images_and_isolates_failures(spark):
    def predict_batch(image_ids):
        if 13 in image_ids:
            raise ArithmeticError("made-up trouble with one input")
        return [
            [(image_id, len(image_ids))] for image_id in image_ids if image_id != 27
        ]

    images = spark.range(45, numPartitions=1).selectExpr(
        "string(id) image_path",
        "binary(if(id = 3, 'unreadable', string(id))) file_bytes",
    )
    outputs = batch_detector(lambda: BatchModel(int, predict_batch), batch_size=10)(
        images
    ).collect()
    errors = {
        int(r.image_path): r.error_text.split(":")[0]
        for r in outputs
        if r.boxes is None
    }
    assert errors == {3: "ValueError", 13: "ArithmeticError", 27: "ValueError"}
    batch_sizes = [9, 1, 1, 10, 5]
    assert [
        (int(r.image_path), *r.boxes[0][::2]) for r in outputs if r.error_text is None
    ] == [(n, n, batch_sizes[n // 10]) for n in range(45) if n not in errors]


def test_batch_inference_matches_single_image_inference(spark, data_dir):
    weights = read(spark, f"{data_dir}/sf0.001", DETECTOR_NETWORK).first().model_bytes
    model = network.load_network(bytes(weights), np.asarray)
    rng = np.random.default_rng(0)
    blocks = (rng.integers(0, 256, (2 + n % 3, 4, 3), np.uint8) for n in range(20))
    inputs = [model.prepare(block.repeat(20, 0).repeat(20, 1)) for block in blocks]
    batched = list(model.find(inputs))
    assert any(batched) and batched == [
        boxes for image in inputs for boxes in model.find([image])
    ]


def test_images_are_read_once_across_multiple_decode_scans(spark, monkeypatch):
    monkeypatch.setattr(pretrained, "_FOLDERS_PER_SCAN", 3)
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    rows = [
        (str(n), png(np.full((8, 8, 3), 100 + n // 2, np.uint8))) for n in range(16)
    ]
    rows.append(("cut", rows[0][1][:-5]))
    images = spark.createDataFrame(rows, "image_path string, file_bytes binary")
    classes = spark.createDataFrame(CLASS_NAMES.items(), DETECTOR_CLASSES.ddl)
    outputs = decoding_detector(build_toy_network(), classes)(
        images.mapInArrow(count_reads, images.schema)
    )
    intensities = outputs.selectExpr(
        "image_path", "int(round(boxes[0].confidence * 255))"
    )
    assert dict(values(intensities)) == {"cut": None} | {
        str(n): 100 + n // 2 for n in range(16)
    }
    assert reads.value == 17


def test_only_valid_png_webp_and_jpeg_snapshot_images_are_scored(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    detections = pretrained_object_detection(spark, folder).filter(
        "source_table = 'image_files'"
    )
    statuses = dict(collect_in_order(detections, "image_path", "status"))
    scored_formats = set()
    for path, content in collect_in_order(
        read_images(spark, folder), "image_path", "file_bytes"
    ):
        is_valid = content.startswith((b"\x89PNG", b"RIFF")) or content.endswith(
            b"\xff\xd9"
        )
        assert (statuses.pop(path) != "failed") == is_valid
        scored_formats |= {content[:2]} if is_valid else set()
    assert len(scored_formats) == 3 and not statuses


def png(pixels):
    def pack_chunk(content):
        return (
            struct.pack(">I", len(content) - 4)
            + content
            + struct.pack(">I", zlib.crc32(content))
        )

    header = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, 2, 0, 0, 0)
    body = zlib.compress(b"".join(b"\0" + scanline.tobytes() for scanline in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR" + header)
        + pack_chunk(b"IDAT" + body)
        + pack_chunk(b"IEND")
    )


@pytest.mark.parametrize("decoded_by", ["spark", "caller", "fallback"])
def test_network_receives_decoded_pixels(spark, tmp_path, decoded_by):
    pixels = np.zeros((64, 64, 3), np.uint8)
    pixels[:32, :32, 0], pixels[32:, 32:, 2] = 255, 153
    encode = png if decoded_by == "spark" else np.ndarray.tobytes
    files = {
        "a+b ሰ%/1.png": encode(pixels),
        "a/2.png": encode(0 * pixels),
        "a/3.png": "?",
        "a/4.png": "",
    }
    image_dir = write_tree(tmp_path / "my store", files)
    weights = read_weights(
        spark, write_tree(tmp_path, {"toy.onnx": build_toy_network()}) + "/toy.onnx"
    )
    classes = spark.createDataFrame(CLASS_NAMES.items(), DETECTOR_CLASSES.ddl)

    def decode(content):
        return np.frombuffer(content, "u1").reshape(64, 64, 3)

    if decoded_by == "caller":
        detector = network_detector(weights, classes, decode)
    else:
        detector = decoding_detector(
            weights, classes, decode if decoded_by == "fallback" else None
        )

    detections = detect_objects(detector(image_scan(spark, image_dir, "")), classes)
    assert values(
        detections, "image_path", "box_number", "status", "class_name", "confidence"
    ) == [
        ("a+b ሰ%/1.png", 1, "found", "person", pytest.approx(1, abs=1e-4)),
        ("a+b ሰ%/1.png", 2, "found", "cup", pytest.approx(0.6, abs=1e-4)),
        ("a/2.png", 0, "nothing", None, None),
        ("a/3.png", 0, "failed", None, None),
        ("a/4.png", 0, "failed", None, None),
    ]


def test_nms_suppresses_only_overlapping_boxes_of_the_same_class():
    candidates = [
        [10, 10, 10, 10, 0.5, 0],
        [10, 11, 10, 10, 0.75, 0],
        [10, 10, 10, 10, 0, 0.625],
        [30, 10, 10, 10, 0.25, 0],
        [50, 50, 10, 10, 0.125, 0],
    ]
    assert network.non_max_suppression(np.array(candidates)) == [
        (0, 0.75, 5, 6, 15, 16),
        (1, 0.625, 5, 5, 15, 15),
        (0, 0.25, 25, 5, 35, 15),
    ]


def test_letterbox_preserves_aspect_ratio():
    letterboxed = network.letterbox(np.full((10, 40, 3), 200, np.uint8), 8)
    assert letterboxed.shape == (8, 8, 3)
    assert letterboxed[:, 0, 0].tolist() == [114, 114, 114, 200, 200, 114, 114, 114]
    assert network.to_image_coordinates([2, 3, 9, 4], (10, 40, 3), 8) == [10, 0, 40, 5]


def test_predictions_match_best_unmatched_ground_truth_box_of_the_same_class(spark):
    def make_box(class_id, confidence, width):
        return class_id, confidence, 0.0, 0.0, float(width), 10.0

    ground_truth = [
        (0, 0, 0, 10, 10),
        (0, 0, 0, 8, 10),
        (0, 5, 5, 5, 9),
        None,
        (9, 0, 0, 1, 1),
    ]
    photos = [
        ("a", None, ground_truth),
        ("b", None, []),
        ("unseen", None, None),
        ("lost", None, ground_truth[:1]),
    ]
    predicted = [
        make_box(0, 0.9, 8),
        make_box(0, 0.5, 5),
        make_box(0, 0.4, 10),
        make_box(1, 0.3, 10),
    ]
    outputs = spark.createDataFrame(
        [
            ("a", predicted, None),
            ("b", [make_box(0, 0.5, 9)], None),
            ("unseen", predicted, None),
        ],
        "image_path string, boxes array<struct<class_id: int, confidence: double, x_min: double,"
        " y_min: double, x_max: double, y_max: double>>, error_text string",
    )
    classes = spark.createDataFrame(CLASS_NAMES.items(), DETECTOR_CLASSES.ddl)
    metrics = detection_accuracy(
        spark.createDataFrame(photos, LABELLED_PHOTOS.ddl), outputs, classes
    )
    assert values(metrics) == [
        (0, "person", 3, 4, 2, 0.5, 2 / 3, pytest.approx((1 + 2 / 3) / 3)),
        (1, "bottle", 0, 1, 0, 0.0, None, None),
        (9, None, 1, 0, 0, None, 0.0, 0.0),
    ]
