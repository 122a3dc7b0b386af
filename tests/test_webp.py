"""Tests for the lossless WebP decoder, using hand-built bitstreams."""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pytest

from channelmart.models.webp import decode_webp

RANDOM = np.random.default_rng(0)
GREEN, RED, BLUE, ALPHA = range(4)


@pytest.fixture(autouse=True)
def without_pillow(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)


def encode_bits(value, num_bits):
    return format(int(value), f"0{num_bits}b")[::-1]


def word(symbol, length=8):
    return format(int(symbol), f"0{length}b")


def encode_prefix_code(code_lengths):
    """Encode a prefix code, using four bits for each code length."""
    order = [17, 18, 0, 1, 2, 3, 4, 5, 16, *range(6, 16)]
    code_length_code = "".join(encode_bits(4 * (symbol < 16), 3) for symbol in order)
    return (
        "0"
        + encode_bits(15, 4)
        + code_length_code
        + "0"
        + "".join(word(n, 4) for n in code_lengths)
    )


def encode_single_symbol_code(symbol):
    return "101" + encode_bits(symbol, 8)


def encode_literals(pixels, *, is_main=False):
    """Encode (green, red, blue, alpha) pixels without a colour cache or backward references."""
    codes = (
        encode_prefix_code([8] * 256 + [0] * 24)
        + encode_prefix_code([8] * 256) * 3
        + encode_single_symbol_code(0)
    )
    return "0" * (1 + is_main) + codes + "".join(map(word, np.ravel(pixels) % 256))


def build_webp(height, width, stream):
    stream = (
        encode_bits(0x2F, 8)
        + encode_bits(width - 1, 14)
        + encode_bits(height - 1, 14)
        + "1000"
        + stream
    )
    data = int(stream[::-1], 2).to_bytes(len(stream) // 16 * 2 + 2, "little")
    chunks = b"WEBPICCP\x01\0\0\0x\0VP8L" + len(data).to_bytes(4, "little") + data
    return b"RIFF" + len(chunks).to_bytes(4, "little") + chunks


def assert_decodes(stream, pixels):
    decoded = decode_webp(build_webp(*pixels.shape[:2], stream))
    assert decoded.tolist() == pixels[..., [RED, GREEN, BLUE]].tolist()


def test_inverts_colour_transforms_in_reverse_order():
    def to_signed(values):
        return (values + 128) % 256 - 128

    pixels = RANDOM.integers(0, 256, (5, 7, 4))
    factors = RANDOM.integers(0, 256, (2, 2, 4))
    pixel_factors = to_signed(factors.repeat(4, 0).repeat(4, 1)[:5, :7])
    transformed = pixels - pixels[..., [GREEN]] * [0, 1, 1, 0]
    green = to_signed(transformed[..., GREEN])
    red = to_signed(transformed[..., RED])
    transformed[..., RED] -= pixel_factors[..., BLUE] * green >> 5
    transformed[..., BLUE] -= (pixel_factors[..., GREEN] * green >> 5) + (
        pixel_factors[..., RED] * red >> 5
    )
    transforms = (
        "1"
        + encode_bits(2, 2)
        + "1"
        + encode_bits(1, 2)
        + encode_bits(0, 3)
        + encode_literals(factors)
    )
    assert_decodes(
        transforms + "0" + encode_literals(transformed, is_main=True), pixels
    )


def test_decodes_all_fourteen_predictor_modes():
    def compute_predictions(left, top, top_left, top_right):
        mean = (left + top) // 2
        gradient = left + top - top_left
        return [
            *(
                [0, 0, 0, 255],
                left,
                top,
                top_right,
                top_left,
                ((left + top_right) // 2 + top) // 2,
            ),
            *(
                (left + top_left) // 2,
                mean,
                (top_left + top) // 2,
                (top + top_right) // 2,
            ),
            ((left + top_left) // 2 + (top + top_right) // 2) // 2,
            left if abs(gradient - left).sum() < abs(gradient - top).sum() else top,
            *(
                gradient.clip(0, 255),
                (mean + np.trunc((mean - top_left) / 2).astype(int)).clip(0, 255),
            ),
        ]

    pixels = RANDOM.integers(0, 256, (14, 15, 4))
    modes = np.arange(16).reshape(4, 4) % 14
    residuals = pixels.copy()
    flat = pixels.reshape(-1, 4)
    for index, (y, x) in enumerate(product(range(14), range(15))):
        mode = modes[y // 4, x // 4] if x and y else 2 if y else 1 if x else 0
        residuals[y, x] -= compute_predictions(
            *flat[[index - 1, index - 15, index - 16, index - 14]]
        )[mode]
    transform = (
        "1"
        + encode_bits(0, 2)
        + encode_bits(0, 3)
        + encode_literals(modes[..., None] * [1, 0, 0, 0])
    )
    assert_decodes(transform + "0" + encode_literals(residuals, is_main=True), pixels)


@pytest.mark.parametrize(("colours", "depth"), [(2, 1), (3, 2), (16, 4), (17, 8)])
def test_decodes_packed_palette_indices(colours, depth):
    palette = RANDOM.integers(0, 256, (colours, 4))
    indices = RANDOM.integers(0, colours, (3, 11))
    bundles = np.pad(indices, [(0, 0), (0, -11 % (8 // depth))]).reshape(
        3, -1, 8 // depth
    )
    packed = (bundles << np.arange(0, 8, depth)).sum(axis=2)[..., None] * [1, 0, 0, 0]
    colour_table = encode_bits(colours - 1, 8) + encode_literals(
        np.diff(palette, axis=0, prepend=0)
    )
    stream = (
        "1"
        + encode_bits(3, 2)
        + colour_table
        + "0"
        + encode_literals(packed, is_main=True)
    )
    assert_decodes(stream, palette[indices])


def test_decodes_backward_references_and_colour_cache():
    cache_symbol = 280 + (0x1E35A7BD * 0xFF010502 % 2**32 >> 28)
    green_code = encode_prefix_code(
        [2 * (symbol in (5, 9, 258, cache_symbol)) for symbol in range(280 + 16)]
    )
    distance_code = "111" + encode_bits(0, 8) + encode_bits(1, 8)
    codes = (
        "1"
        + encode_bits(4, 4)
        + "0"
        + green_code
        + encode_single_symbol_code(1)
        + encode_single_symbol_code(2)
        + encode_single_symbol_code(255)
        + distance_code
    )
    literal_five, literal_nine, copy_three, cache_lookup = (
        word(n, 2) for n in range(4)
    )
    data = (
        literal_five + literal_nine + cache_lookup + copy_three + "0" + copy_three + "1"
    )
    expected = np.array([[5, 9, 5], [5, 9, 5], [5, 5, 5]])[..., None] * [1, 0, 0, 0] + [
        0,
        1,
        2,
        0,
    ]
    assert_decodes("0" + codes + data, expected)


def test_decodes_per_tile_prefix_codes():
    entropy_image = (
        "1" + encode_bits(0, 3) + encode_literals([[0, 0, 0, 0], [1, 0, 0, 0]])
    )
    expected = np.array([[[3] * 4] * 4 + [[8] * 4] * 2])
    assert_decodes(
        "00"
        + entropy_image
        + encode_single_symbol_code(3) * 5
        + encode_single_symbol_code(8) * 5,
        expected,
    )


def test_invalid_truncated_and_lossy_inputs_raise_descriptive_errors():
    stream = "0" + encode_literals(RANDOM.integers(0, 256, (4, 4, 4)), is_main=True)
    valid_webp = build_webp(4, 4, stream)
    expected_errors = {
        b"<html>": "not a whole",
        valid_webp[:-9]: "cut off",
        build_webp(4, 4, stream[:-99]): "cut off",
        build_webp(1, 1, "000" + encode_prefix_code([8] * 255 + [0] * 25)): "corrupt",
        build_webp(2**14, 2**14, ""): "too many pixels",
        valid_webp.replace(b"VP8L", b"VP8 "): "needs Pillow",
    }
    for content, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            decode_webp(content)
