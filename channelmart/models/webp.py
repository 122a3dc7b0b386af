"""Decode WebP images, which Spark's image data source does not support.

Pillow is used when installed. Otherwise, lossless files are decoded here following RFC 9649,
and lossy files raise an error that names the missing dependency.
"""

from __future__ import annotations

import io
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np

from channelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Decompression bomb guard: a tiny file can declare more pixels than fit in a task's memory.
_MAX_PIXELS = 2**26
_BLUE, _GREEN, _RED = range(3)

# Constants defined by the spec: the read order of the code length code lengths, the colour cache
# hash multiplier, and the (x, y) pixel offsets that the smallest distance codes map to.
_CODE_LENGTH_ORDER = (17, 18, 0, 1, 2, 3, 4, 5, 16, *range(6, 16))
_CACHE_MULTIPLIER = 0x1E35A7BD
_DISTANCE_MAP = sorted(
    ((x, y) for y in range(8) for x in range(-7, 9) if y or x > 0),
    key=lambda offset: (offset[0] ** 2 + offset[1] ** 2, abs(offset[0]), -offset[0]),
)


def decode_webp(content: bytes) -> np.ndarray:
    """Decode to a height x width x RGB array. Raises on non-WebP, truncated or corrupt input."""
    if content[:4] != b"RIFF" or content[8:12] != b"WEBP":
        raise ValueError("not a whole JPEG, PNG or WebP image")
    if len(content) < 8 + int.from_bytes(content[4:8], "little"):
        raise ValueError("the WebP image is cut off")
    try:
        from PIL import Image
    except ImportError:
        return _decode_lossless(_BitReader(_find_lossless_chunk(content)))
    return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))


def _find_lossless_chunk(content: bytes) -> bytes:
    offset = 12
    while offset < len(content):
        chunk_size = int.from_bytes(content[offset + 4 : offset + 8], "little")
        if content[offset : offset + 4] == b"VP8L":
            return content[offset + 8 : offset + 8 + chunk_size]
        offset += 8 + chunk_size + chunk_size % 2
    raise ValueError("a lossy or animated WebP image needs Pillow on the executors")


class _BitReader:
    def __init__(self, data: bytes):
        self._data, self._place = data, 0

    def take(self, num_bits: int) -> int:
        byte_index, bit_offset = divmod(self._place, 8)
        self._place += num_bits
        if self._place > 8 * len(self._data):
            raise ValueError("the WebP image is cut off")
        return (
            int.from_bytes(self._data[byte_index : byte_index + 4], "little")
            >> bit_offset
        ) % (1 << num_bits)

    def symbol(self, huffman_code: dict[int, int]) -> int:
        codeword = 1
        while codeword not in huffman_code:
            codeword = codeword << 1 | self.take(1)
        return huffman_code[codeword]

    def number(self, prefix: int) -> int:
        extra_bits = prefix // 2 - 1
        return 1 + (
            prefix
            if prefix < 4
            else ((2 + prefix % 2) << extra_bits) + self.take(extra_bits)
        )


def _decode_lossless(reader: _BitReader) -> np.ndarray:
    signature = reader.take(8)
    width = reader.take(14) + 1
    height = reader.take(14) + 1
    if signature != 0x2F or reader.take(4) > 1 or width * height > _MAX_PIXELS:
        raise ValueError("the WebP image has an unknown version or too many pixels")
    inverse_transforms: dict[int, Callable[[np.ndarray], np.ndarray]] = {}
    while reader.take(1):
        if (transform_type := reader.take(2)) in inverse_transforms:
            raise ValueError("the WebP image repeats a transform")
        if transform_type < 2:
            inverse_transforms[transform_type] = partial(
                (_invert_predictor_transform, _invert_colour_transform)[transform_type],
                _read_tile_image(reader, width, height),
            )
        elif transform_type == 2:
            inverse_transforms[transform_type] = lambda pixels: pixels + pixels[
                ..., [_GREEN]
            ] * np.uint8([1, 0, 1, 0])
        else:
            palette = _decode_image_data(reader, reader.take(8) + 1, 1)[0].cumsum(
                axis=0, dtype=np.uint8
            )
            depth = next(
                num_bits for num_bits in (1, 2, 4, 8) if len(palette) <= 2**num_bits
            )
            inverse_transforms[transform_type], width = partial(
                _apply_palette, palette, depth, width
            ), -(-width * depth // 8)
    pixels = _decode_image_data(reader, width, height, is_main=True)
    for inverse_transform in reversed(inverse_transforms.values()):
        pixels = inverse_transform(pixels)
    return pixels[..., [_RED, _GREEN, _BLUE]]


def _read_tile_image(reader: _BitReader, width: int, height: int) -> np.ndarray:
    """Read a subresolution image with one pixel per square tile and upsample it to full size."""
    tile_size = 4 << reader.take(3)
    tile_image = _decode_image_data(
        reader, -(-width // tile_size), -(-height // tile_size)
    )
    return tile_image[np.arange(height) // tile_size][:, np.arange(width) // tile_size]


def _decode_image_data(
    reader: _BitReader, width: int, height: int, is_main: bool = False
) -> np.ndarray:
    """Decode literals, LZ77 back-references and colour cache codes to height x width x BGRA."""
    cache_bits = reader.take(4) if reader.take(1) else 0
    cache = [0] * (cache_bits and 1 << cache_bits)
    group_indices = np.zeros(width * height, np.uint16)
    if is_main and reader.take(1):
        group_indices = (
            _read_tile_image(reader, width, height) @ np.uint16([0, 1, 256, 0])
        ).ravel()
    alphabet_sizes = (280 + len(cache), 256, 256, 256, 40)
    code_groups = [
        [_read_huffman_code(reader, size) for size in alphabet_sizes]
        for _ in range(int(group_indices.max()) + 1)
    ]

    pixels = array("I")
    while (num_decoded := len(pixels)) < width * height:
        green_code, *channel_codes, distance_code = code_groups[
            group_indices[num_decoded]
        ]
        if (symbol := reader.symbol(green_code)) < 256:
            red, blue, alpha = map(reader.symbol, channel_codes)
            pixels.append(alpha << 24 | red << 16 | symbol << 8 | blue)
        elif symbol < 280:
            length = reader.number(symbol - 256)
            distance = reader.number(reader.symbol(distance_code))
            x, y = (
                _DISTANCE_MAP[distance - 1]
                if distance <= len(_DISTANCE_MAP)
                else (distance - len(_DISTANCE_MAP), 0)
            )
            for _ in range(length):
                pixels.append(pixels[-max(x + y * width, 1)])
        else:
            pixels.append(cache[symbol - 280])
        for pixel in pixels[num_decoded:] if cache else ():
            cache[pixel * _CACHE_MULTIPLIER % 2**32 >> 32 - cache_bits] = pixel
    return np.array(pixels, "<u4").view(np.uint8).reshape(height, width, 4)


def _read_huffman_code(reader: _BitReader, alphabet_size: int) -> dict[int, int]:
    if reader.take(1):
        has_second_symbol = reader.take(1)
        first_symbol = reader.take(1 + 7 * reader.take(1))
        return _build_canonical_code(
            dict.fromkeys(
                [first_symbol, reader.take(8) if has_second_symbol else first_symbol], 1
            )
        )
    code_length_code = _build_canonical_code(
        {symbol: reader.take(3) for symbol in _CODE_LENGTH_ORDER[: 4 + reader.take(4)]}
    )
    remaining_symbols = (
        2 + reader.take(2 + 2 * reader.take(3)) if reader.take(1) else alphabet_size
    )
    code_lengths, prev_length = [], 8
    while remaining_symbols and len(code_lengths) < alphabet_size:
        remaining_symbols, symbol = remaining_symbols - 1, reader.symbol(
            code_length_code
        )
        if symbol < 16:
            code_lengths.append(symbol)
            prev_length = symbol or prev_length
        else:
            length, min_repeats, extra_bits = [
                (prev_length, 3, 2),
                (0, 3, 3),
                (0, 11, 7),
            ][symbol - 16]
            code_lengths += [length] * (min_repeats + reader.take(extra_bits))
    return _build_canonical_code(dict(enumerate(code_lengths[:alphabet_size])))


def _build_canonical_code(code_lengths: dict[int, int]) -> dict[int, int]:
    """Map codewords, prefixed with a sentinel 1 bit, to symbols. A one-symbol code uses no bits."""
    entries = sorted(
        (length, symbol) for symbol, length in code_lengths.items() if length
    )
    if len(entries) == 1:
        return {1: entries[0][1]}
    huffman_code, codeword, prev_length = {}, 1, 0
    for length, symbol in entries:
        codeword = codeword << length - prev_length
        prev_length = length
        huffman_code[codeword] = symbol
        codeword += 1
    if codeword != 2 << prev_length:
        raise ValueError("the WebP image has a corrupt prefix code")
    return huffman_code


def _invert_predictor_transform(tiles: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    modes = tiles[..., _GREEN] % 16
    width = residuals.shape[1]
    modes[:, 0], modes[0], modes[0, 0] = 2, 1, 0
    pixels = np.pad(residuals.reshape(-1, 4).astype(np.int16), [(width + 1, 0), (0, 0)])
    for index, mode in enumerate(modes.ravel().tolist(), width + 1):
        top_neighbours = pixels[index - width - 1 : index - width + 2]
        pixels[index] = (
            pixels[index] + _predict_pixel(mode, pixels[index - 1], *top_neighbours)
        ) % 256
    return pixels[width + 1 :].astype(np.uint8).reshape(residuals.shape)


def _predict_pixel(mode: int, *neighbours: np.ndarray) -> np.ndarray:
    left, top_left, top, top_right = neighbours
    if 1 <= mode <= 4:
        return (left, top, top_right, top_left)[mode - 1]
    if 6 <= mode <= 9:
        return (
            sum(
                [(left, top_left), (left, top), (top_left, top), (top, top_right)][
                    mode - 6
                ]
            )
            // 2
        )
    match mode:
        case 5:
            return ((left + top_right) // 2 + top) // 2
        case 10:
            return ((left + top_left) // 2 + (top + top_right) // 2) // 2
        case 11:
            return (
                left if abs(top - top_left).sum() < abs(left - top_left).sum() else top
            )
        case 12:
            return (left + top - top_left).clip(0, 255)
        case 13:
            mean = (left + top) // 2
            return (mean + ((mean - top_left) / 2).astype(np.int16)).clip(0, 255)
    return np.int16([0, 0, 0, 255])


def _invert_colour_transform(tiles: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    for multiplier_index, (source, target) in enumerate(
        [(_GREEN, _RED), (_GREEN, _BLUE), (_RED, _BLUE)]
    ):
        signed_operands = tiles[..., multiplier_index].astype(np.int8), pixels[
            ..., source
        ].astype(np.int8)
        pixels[..., target] += (
            np.multiply(*signed_operands, dtype=np.int16) >> 5
        ).astype(np.uint8)
    return pixels


def _apply_palette(
    palette: np.ndarray, depth: int, width: int, packed: np.ndarray
) -> np.ndarray:
    indices = (
        packed[..., [_GREEN]] >> np.arange(0, 8, depth, dtype=np.uint8)
    ) & 2**depth - 1
    colours = np.pad(palette, [(0, 256 - len(palette)), (0, 0)])
    return colours[indices.reshape(len(packed), -1)[:, :width]]
