"""Preprocessing, inference and postprocessing for a pretrained single-stage ONNX detector.

The network takes square RGB images, channels first and scaled to 0..1. For each image it returns
one column per candidate box: centre x, centre y, width, height, and then one score per class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import Any

import numpy as np

from channelmart.operators.inference import BatchModel
from channelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

_DEFAULT_INPUT_SIZE = 640
_PAD_VALUE = 114
_MIN_SCORE = 0.25
_NMS_IOU_THRESHOLD = 0.7
# Single-core inference is fastest when the layer activations fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 2

# (class_id, score, left, top, right, bottom)
Box = tuple[int, float, float, float, float, float]


def load_network(weights: bytes, decode: Callable[[Any], np.ndarray]) -> BatchModel:
    """Load a model that detects objects in the height x width x RGB arrays returned by ``decode``.

    If the network was exported with a fixed batch size, batches are split and padded to that size.
    """
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # Spark already runs one task per core.
    session = onnxruntime.InferenceSession(weights, options)
    input_spec = session.get_inputs()[0]
    fixed_batch_size, *_, size = (
        dim if isinstance(dim, int) else None for dim in input_spec.shape
    )
    size = size or _DEFAULT_INPUT_SIZE

    def preprocess(image: Any) -> tuple[np.ndarray, Sequence[int]]:
        pixels = decode(image)
        return (
            letterbox(pixels, size).transpose(2, 0, 1) / np.float32(255),
            pixels.shape,
        )

    def predict(inputs: list) -> Iterator[list[Box]]:
        for batch in batched(inputs, fixed_batch_size or _INFERENCE_BATCH_SIZE):
            tensors, shapes = zip(*batch, strict=True)
            padding = tensors[:1] * ((fixed_batch_size or 0) - len(tensors))
            outputs = session.run(None, {input_spec.name: np.stack(tensors + padding)})[
                0
            ]
            for candidates, shape in zip(outputs[: len(shapes)], shapes, strict=True):
                boxes = non_max_suppression(candidates.T)
                yield [
                    (*box[:2], *to_image_coordinates(box[2:], shape, size))
                    for box in boxes
                ]

    return BatchModel(preprocess, predict)


def rgb_pixels(image: dict) -> np.ndarray:
    """Convert a row from Spark's image source (greyscale, BGR or BGRA) to an RGB array."""
    if image["height"] <= 0:
        raise ValueError("the file could not be decoded")
    pixels = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return pixels[:, :, [2, 1, 0] if image["nChannels"] > 1 else [0, 0, 0]]


def letterbox(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize the image bilinearly to fit a square, then centre it with padding."""
    scale = size / max(pixels.shape[:2])
    # Work channels-first, as the network expects. Each pass interpolates whole rows or columns.
    scaled = np.ascontiguousarray(pixels.transpose(2, 0, 1))
    for length in pixels.shape[:2]:
        new_length = max(1, round(length * scale))
        source_coords = (np.arange(0.5, new_length) * length / new_length - 0.5).clip(
            0, length - 1
        )
        lower, upper = (
            scaled.take(indices.astype(int), axis=1).astype(np.float32, copy=False)
            for indices in (source_coords, np.ceil(source_coords))
        )
        weight = (source_coords % 1).astype(np.float32)[:, np.newaxis]
        scaled = np.ascontiguousarray((lower + (upper - lower) * weight).swapaxes(1, 2))
    padded, (_, height, width) = (
        np.full((3, size, size), _PAD_VALUE, np.float32),
        scaled.shape,
    )
    top = (size - height) // 2
    left = (size - width) // 2
    padded[:, top : top + height, left : left + width] = scaled
    return padded.transpose(1, 2, 0)


def to_image_coordinates(
    edges: Sequence[float], shape: Sequence[int], size: int
) -> list[float]:
    """Map box edges from the letterboxed square back to the original image of the given shape."""
    dims = np.tile([shape[1], shape[0]], 2)
    scaled_dims = np.maximum(1, np.round(dims * (size / dims.max())))
    return (
        ((edges - (size - scaled_dims) // 2) * dims / scaled_dims)
        .clip(0, dims)
        .tolist()
    )


def non_max_suppression(candidates: np.ndarray) -> list[Box]:
    """Drop low-scoring boxes, then keep the best of any same-class boxes over the IoU threshold."""
    classes = candidates[:, 4:].argmax(axis=1)
    scores = candidates[:, 4:].max(axis=1)
    centres = candidates[:, :2]
    sizes = candidates[:, 2:4]
    xy_min = centres - sizes / 2
    xy_max = centres + sizes / 2
    areas = sizes.prod(axis=1)

    remaining = np.argsort(-scores, kind="stable")[
        : np.count_nonzero(scores >= _MIN_SCORE)
    ]
    boxes = []
    while remaining.size:
        best, rest = remaining[0], remaining[1:]
        boxes.append(
            (int(classes[best]), float(scores[best]), *xy_min[best], *xy_max[best])
        )
        overlap_wh = np.minimum(xy_max[best], xy_max[rest]) - np.maximum(
            xy_min[best], xy_min[rest]
        )
        intersection = overlap_wh.clip(min=0).prod(axis=1)
        overlaps = intersection > _NMS_IOU_THRESHOLD * (
            areas[best] + areas[rest] - intersection
        )
        remaining = rest[~(overlaps & (classes[rest] == classes[best]))]
    return boxes
