"""Decode small, simple JPEG and PNG images to the same pixels as Spark's image source.

That source only reads files, and its per-file overhead exceeds the cost of decoding a thumbnail.
Unsupported or corrupt images raise here and fall back to the image source.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from channelmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_PIXELS = 2**20
_PNG_START = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR"
_JPEG_START = b"\xff\xd8\xff\xe0"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 4: 2, 6: 4}
_FROM_LEFT, _FROM_ABOVE = 1, 2

_FRAME = 0xFFC0
_CODES = 0xFFC4
_SCAN = 0xFFDA
_STEPS = 0xFFDB
_JFIF = 0xFFE0
_COMMENT = 0xFFFE
_ZIGZAG = sorted(
    np.ndindex(8, 8), key=lambda cell: (sum(cell), cell[1 - sum(cell) % 2])
)
_FROM_ZIGZAG = np.argsort([8 * y + x for y, x in _ZIGZAG])
# Inverse DCT matrix with the standard 13-bit constants. Its lower half mirrors the upper half.
_UPPER_COSINES = np.array(
    [
        [8192, 11363, 10703, 9633, 8192, 6437, 4433, 2260],
        [8192, 9633, 4433, -2259, -8192, -11362, -10704, -6436],
        [8192, 6437, -4433, -11362, -8192, 2261, 10704, 9633],
        [8192, 2260, -10703, -6436, 8192, 9633, -4433, -11363],
    ]
)
_COSINES = np.vstack([_UPPER_COSINES, _UPPER_COSINES[::-1] * ([1, -1] * 4)]) / 2**13
_RGB_FROM_CHROMA = np.array([[0, -22554, 116130], [91881, -46802, 0]])

# A code-to-symbol mapping for each code length in use. Codes are strings of 0s and 1s.
_HuffmanTable = list[tuple[int, dict[str, int]]]


def decode_thumbnail(content: bytes) -> np.ndarray:
    """Decode a baseline JFIF or an 8-bit PNG (None, Sub or Up filters) to height x width x RGB."""
    pixels = (
        _decode_png(content)
        if content.startswith(_PNG_START)
        else _decode_jpeg(content)
    )
    return (
        pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1].repeat(3, axis=2)
    )


def _require_supported(is_supported: bool) -> None:
    if not is_supported:
        raise ValueError("not a small and plain JPEG or PNG image")


def _decode_png(content: bytes) -> np.ndarray:
    width, height, depth, colour_type, *methods = struct.unpack_from(
        ">IIBBBBB", content, 16
    )
    _require_supported(
        depth == 8 and not any(methods) and 0 < width * height <= _MAX_PIXELS
    )
    offset, chunk_type, compressed = 8, b"", b""
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunk = content[offset + 4 : offset + 8 + size]
        offset = offset + 12 + size
        _require_supported(
            zlib.crc32(chunk) == int.from_bytes(content[offset - 4 : offset])
        )
        compressed += chunk[4:] if chunk_type == b"IDAT" else b""

    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(compressed, height * (1 + width * channels) + 1)
    scanlines = np.frombuffer(data, np.uint8).reshape(height, 1 + width * channels)
    filters = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(height, width, channels).copy()
    _require_supported(decompressor.eof and filters.max() <= _FROM_ABOVE)
    for y in np.flatnonzero(filters):
        if filters[y] == _FROM_LEFT:
            pixels[y] = pixels[y].cumsum(axis=0, dtype=np.uint8)
        elif y:
            pixels[y] += pixels[y - 1]
    return pixels


def _decode_jpeg(content: bytes) -> np.ndarray:
    _require_supported(content.startswith(_JPEG_START) and content[6:11] == b"JFIF\0")
    segments = dict.fromkeys((_FRAME, _CODES, _SCAN, _STEPS, _JFIF, _COMMENT), b"")
    offset = 2
    while not segments[_SCAN]:
        marker, size = struct.unpack_from(">HH", content, offset)
        segments[marker] += content[offset + 4 : offset + 2 + size]
        offset += 2 + size
    frame = segments[_FRAME]
    scan = segments[_SCAN]
    end = content.index(b"\xff\xd9", offset)
    depth, height, width, count = struct.unpack_from(">BHHB", frame)
    ids = frame[6::3]
    samplings = frame[7::3]
    quant_ids = frame[8::3]
    h_factor, v_factor = divmod(samplings[0], 16)
    _require_supported(depth == 8 and width > 4 and 0 < width * height <= _MAX_PIXELS)
    _require_supported(
        samplings.hex() in ("11", "111111", "211111", "221111")
        and ids == b"\1\2\3"[:count]
    )
    _require_supported(
        scan[0] == count == len(ids)
        and scan[1:-3:2] == ids
        and scan[-3:] == b"\0\x3f\0"
    )

    huff_tables = _parse_huffman_tables(segments[_CODES])
    quant_tables = {}
    for table_id, table in struct.iter_unpack("B64s", segments[_STEPS]):
        _require_supported(table_id < 4)
        quant_tables[table_id] = np.frombuffer(table, np.uint8)
    mcu_rows = -(-height // (8 * v_factor))
    mcu_cols = -(-width // (8 * h_factor))
    scan_tables = [
        (huff_tables[byte >> 4], huff_tables[16 | byte & 15]) for byte in scan[2:-3:2]
    ]
    block_components = ([0] * (h_factor * v_factor) + [*range(1, count)]) * (
        mcu_rows * mcu_cols
    )
    luma_blocks, *chroma_blocks = _decode_coefficients(
        content[offset:end], scan_tables, block_components
    )

    luma = _reconstruct_plane(
        luma_blocks, quant_tables[quant_ids[0]], mcu_rows, v_factor, h_factor
    )[:height, :width, np.newaxis]
    if not chroma_blocks:
        return luma.astype(np.uint8)
    planes = [
        _reconstruct_plane(blocks, quant_tables[n], mcu_rows)
        for blocks, n in zip(chroma_blocks, quant_ids[1:], strict=True)
    ]
    chroma = np.dstack(planes).astype(int)[
        : -(-height // v_factor), : -(-width // h_factor)
    ]
    if h_factor == 2:
        chroma = _upsample_2x(
            (_upsample_2x(chroma) if v_factor == 2 else chroma).swapaxes(0, 1)
        )
        rounding = np.resize((8, 7) if v_factor == 2 else (1, 2), (len(chroma), 1, 1))
        chroma = ((chroma + rounding) >> (2 * v_factor)).swapaxes(0, 1)
    rgb_offsets = ((chroma[:height, :width] - 128) @ _RGB_FROM_CHROMA + 2**15) >> 16
    return (luma + rgb_offsets).clip(0, 255).astype(np.uint8)


def _parse_huffman_tables(data: bytes) -> dict[int, _HuffmanTable]:
    tables = {}
    while data:
        tables[data[0]], code, offset = [], 0, 17
        for length, count in enumerate(data[1:17], 1):
            if count:
                _require_supported(code + count < 2**length)
                symbols = {
                    f"{code + n:0{length}b}": data[offset + n] for n in range(count)
                }
                tables[data[0]].append((length, symbols))
            code, offset = 2 * (code + count), offset + count
        data = data[offset:]
    return tables


def _decode_coefficients(
    data: bytes,
    tables: Sequence[tuple[_HuffmanTable, _HuffmanTable]],
    block_components: Sequence[int],
) -> list[np.ndarray]:
    """Huffman-decode the scan data into blocks of 64 DCT coefficients, grouped by component.

    ``block_components`` gives the component index of each block, in scan order.
    """
    _require_supported(data.count(b"\xff") == data.count(b"\xff\0"))
    bits = f"{int.from_bytes(b'\1' + data.replace(b'\xff\0', b'\xff')):b}"
    blocks = np.zeros((len(block_components), 64))
    prev_dc = [0] * len(tables)
    bit_pos = 1
    for block, component in enumerate(block_components):
        coeff_index = 0
        while coeff_index < 64:
            for length, symbols in tables[component][coeff_index > 0]:
                if (
                    symbol := symbols.get(bits[bit_pos : bit_pos + length])
                ) is not None:
                    break
            else:
                raise ValueError("the JPEG image is damaged")
            size, value = symbol & 15, 0
            bit_pos += length + size
            if size:
                value = int(bits[bit_pos - size : bit_pos], 2)
                value -= 0 if value >> (size - 1) else (1 << size) - 1
            if not coeff_index:
                _require_supported(symbol <= 11)
                value = prev_dc[component] = prev_dc[component] + value
            elif not size and symbol != 0xF0:
                break
            coeff_index += symbol >> 4
            blocks[block, coeff_index] = value
            coeff_index += 1
    _require_supported(0 <= len(bits) - bit_pos < 8)
    return [
        blocks[np.equal(block_components, component)]
        for component in range(len(tables))
    ]


def _reconstruct_plane(
    blocks: np.ndarray,
    quant_table: np.ndarray,
    mcu_rows: int,
    v_factor: int = 1,
    h_factor: int = 1,
) -> np.ndarray:
    """Dequantize a component's blocks, apply the inverse DCT and assemble the sample plane.

    Each minimum coded unit (MCU) holds ``v_factor`` by ``h_factor`` blocks of the component.
    """
    coefficients = (blocks * quant_table).take(_FROM_ZIGZAG, axis=1).reshape(-1, 8, 8)
    column_pass = np.floor(_COSINES @ coefficients * 4 + 0.5).reshape(-1, 8)
    samples = np.floor(column_pass @ _COSINES.T / 32 + 128.5).clip(0, 255)
    mcus = samples.reshape(mcu_rows, -1, v_factor, h_factor, 8, 8)
    return mcus.transpose(0, 2, 4, 1, 3, 5).reshape(mcu_rows * v_factor * 8, -1)


def _upsample_2x(rows: np.ndarray) -> np.ndarray:
    """Double the row count, weighting the two nearest input rows 3:1 without normalizing."""
    padded = np.concatenate([rows[:1], rows, rows[-1:]])
    pairs = np.stack([3 * rows + padded[:-2], 3 * rows + padded[2:]], axis=1)
    return pairs.reshape(-1, *rows.shape[1:])
