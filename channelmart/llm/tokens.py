"""Encode texts as token ids using a ``tokenizers`` definition file.

Ids are stored in binary columns as little-endian unsigned 32-bit integers, which avoids
per-element processing in Spark. Read them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from channelmart.llm.batches import from_byte_buffer, to_byte_buffer, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
END_ID = 0
# Each call scans the word cache once, so use large batches to amortise the cost.
BYTES_PER_CALL = 8 * 2**20

_REMEMBERED_WORDS = 700_000
_WORDS_PER_TEXT = 128
_SPACE = ord(" ")
# Leading bytes of UTF-8 characters that cannot be whitespace.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition. It is later broadcast, so executors do not need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def broadcast_encoder(
    spark: SparkSession, definition: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter that reuses one encoder and its word cache across a Python worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # A worker caches a broadcast value for as long as its tasks use it.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts as token ids without adding special tokens, then appends an end id.

    A byte-level tokenizer always starts a token at a space that precedes a visible character. For
    these tokenizers, texts are split there and each distinct word is encoded once, which is several
    times faster and produces the same ids. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pa.scalar(np.array([end_id], ID_TYPE).tobytes(), pa.large_binary())
        self._cuts_at_spaces = _cuts_at_spaces(json.loads(definition))
        self._words = self._word_ids = pa.array([], pa.large_binary())

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        # A byte-level token's string representation has one character per byte.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        if self._cuts_at_spaces:
            ids = self._encode_by_words(texts)
            pa.default_memory_pool().release_unused()
        else:
            encoded = [self._ids([text]).tobytes() for text in texts.to_pylist()]
            ids = pa.array(encoded, pa.large_binary())
        return pc.binary_join_element_wise(
            ids, self._end, pa.scalar(b"", pa.large_binary())
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        is_split_point = _find_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        words = pc.dictionary_encode(from_byte_buffer(data, split_points))
        ids, word_offsets = to_byte_buffer(
            self._recalled(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(
            ids, word_offsets[np.searchsorted(split_points, text_offsets)]
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # Look up cached words in the smaller input to avoid building a hash table of the cache.
        positions = pc.index_in(self._words, words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._each_of(words.take(misses))
        ids = pa.concat_arrays([self._word_ids.filter(positions.is_valid()), new_ids])
        # Frequent words tend to appear first, so fill the cache once and never evict.
        if free_slots := _REMEMBERED_WORDS - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, words.take(misses[:free_slots])]
            )
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids[:free_slots]])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _each_of(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids using token byte lengths."""
        data, offsets = to_byte_buffer(words)
        can_concat = _find_split_points(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        can_concat[::_WORDS_PER_TEXT] = False
        ids = self._ids(
            from_byte_buffer(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        return from_byte_buffer(
            ids, np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(ids), ID_TYPE)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(data)``, where a space precedes a visible character."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (data[:-1] == _SPACE) & _IS_VISIBLE[data[1:]]
    return is_split_point


def _cuts_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["model"].get("type") == "BPE"
        and not any(
            definition["model"].get(option)
            for option in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and all(
            token["content"].isascii()
            and not (token["lstrip"] or token["rstrip"] or " " in token["content"])
            for token in definition["added_tokens"]
        )
    )
