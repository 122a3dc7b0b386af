"""A toy object detection model for tests, serialized directly in ONNX's protobuf wire format.

The model splits a 32 x 32 image into quadrants. Each quadrant is a candidate box whose scores for
classes 0, 1 and 2 are its mean red, green and blue values. It does not detect real objects.
"""

from __future__ import annotations

import numpy as np


def build_toy_network() -> bytes:
    quadrant_boxes = np.array(
        [[[8, 24, 8, 24], [8, 8, 24, 24], [16] * 4, [16] * 4]], np.float32
    )
    pool_attributes = _encode_ints_attribute(
        "kernel_shape", 16, 16
    ) + _encode_ints_attribute("strides", 16, 16)
    axis_attribute = _encode_field(
        5, _encode_field(1, "axis") + _encode_field(3, 1) + _encode_field(20, 2)
    )
    graph = (
        _encode_node("AveragePool", ["images"], "means", pool_attributes)
        + _encode_node("Reshape", ["means", "shape"], "scores")
        + _encode_node("Concat", ["quarters", "scores"], "candidates", axis_attribute)
        + _encode_field(2, "toy")
        + _encode_initializer("shape", np.array([1, 3, 4], np.int64), kind=7)
        + _encode_initializer("quarters", quadrant_boxes, kind=1)
        + _encode_field(11, _encode_float_value_info("images", 1, 3, 32, 32))
        + _encode_field(12, _encode_float_value_info("candidates", 1, 7, 4))
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )


def _encode_node(
    op_type: str, inputs: list[str], output: str, attributes: bytes = b""
) -> bytes:
    input_fields = b"".join(_encode_field(1, name) for name in inputs)
    return _encode_field(
        1,
        input_fields
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + attributes,
    )


def _encode_ints_attribute(name: str, *values: int) -> bytes:
    return _encode_field(
        5,
        _encode_field(1, name)
        + b"".join(_encode_field(8, v) for v in values)
        + _encode_field(20, 7),
    )


def _encode_initializer(name: str, values: np.ndarray, kind: int) -> bytes:
    shape = b"".join(_encode_field(1, dim) for dim in values.shape)
    return _encode_field(
        5,
        shape
        + _encode_field(2, kind)
        + _encode_field(8, name)
        + _encode_field(9, values.tobytes()),
    )


def _encode_float_value_info(name: str, *dims: int) -> bytes:
    shape = b"".join(_encode_field(1, _encode_field(1, dim)) for dim in dims)
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, 1) + _encode_field(2, shape))
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
