"""Exact counts of frequent phrases (n-grams) in a corpus, with one counting pass and one shuffle.

Each task inserts a sliding window of words into a HAT-trie, keyed by language first. A phrase's
count is then the sum over a subtree. A full trie is spilled as one sorted run per prefix
partition, and the runs of each partition are merged and summed.

A fixed-size vocabulary of common words has the same ids in every task. Each run stores its other
words in a local dictionary, numbered in byte order, so it stays sorted when a merge remaps the ids.
Words are never identified by hash, and no shared state grows with the corpus.

Subtrees at depth ``max_words - 1`` are spilled whole, and the nodes above them as totals only. This
avoids skew: phrases that start with a very frequent word or bigram are spread over all partitions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    mix_hashes,
    slice_text_batches,
)
from channelmart.llm.columns import text_or_empty
from channelmart.llm.hat_trie import ID_TYPE, Node
from channelmart.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# Breaks are phrase boundaries. Blanks only separate the words within a phrase.
_BREAKS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
# Translation table that lowercases A to Z and maps breaks to periods and blanks to spaces.
_PLAIN = bytes.maketrans(
    _BREAKS + _BLANKS, b"." * len(_BREAKS) + b" " * len(_BLANKS)
).lower()
# Delimits the words in a run's dictionary. This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"
# Longer runs are split. These limits ensure that every id in a run fits in _ID_BYTES.
_KEYS_PER_RUN, _COMMON_WORDS = 2**15, 2**17
_ID_BYTES, _COUNT_BYTES = 3, 5

_CONTAINERS_PER_TRIE = 8
_TEXT_BYTES_PER_PHRASE = 4
_PARTITIONS_PER_TASK = 2
_SLICE_BYTES = 2**20
_SAMPLE_BYTES = 32 * 2**20
_LARGEST_SAMPLE_SHARE = 0.2


class _PhraseCounts(NamedTuple):
    """Dictionary-encoded phrase counts. A key is a language id, word ids and zero padding.

    Id ``n`` maps to ``words[n - 1]``: the common words first, then the others in byte order.
    """

    words: pa.Array
    keys: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> _PhraseCounts:
        return _PhraseCounts(
            self.words, self.keys.take(indices, axis=0), self.counts[indices]
        )

    def sorted(self) -> _PhraseCounts:
        """Sort by key using a radix sort."""
        radix_digits = [
            (ids >> shift).astype(np.uint16)
            for ids in self.keys.T[::-1]
            for shift in (0, 16)
        ]
        return self.take(np.lexsort(radix_digits))

    def merged(self) -> _PhraseCounts:
        """Sort by key using a merge sort that takes advantage of already sorted runs."""
        key_width = self.keys.shape[1] * ID_TYPE.itemsize
        byte_keys = self.keys.astype(ID_TYPE.newbyteorder(">"), order="C").view(
            f"S{key_width}"
        )
        return self.take(np.argsort(byte_keys.ravel(), kind="stable"))

    def totals(self, prefix_length: int) -> _PhraseCounts:
        """Sum counts by language and the first ``prefix_length`` words. Keys must be sorted."""
        is_group_start = np.arange(len(self.keys)) == 0
        for ids in self.keys.T[: prefix_length + 1]:
            is_group_start[1:] |= ids[1:] != ids[:-1]
        group_starts = np.flatnonzero(is_group_start)
        prefixes = self.keys.take(group_starts, axis=0)
        prefixes[:, prefix_length + 1 :] = 0
        return _PhraseCounts(
            self.words, prefixes, np.add.reduceat(self.counts, group_starts)
        )

    def at_least(self, min_words: int) -> _PhraseCounts:
        """Return the phrases with at least ``min_words`` words."""
        return self.take(np.flatnonzero(self.keys[:, min_words]))


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 1,
    phrases_in_memory: int = 2**19,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``size`` and ``count`` for phrases of up to ``max_words`` words.

    Texts are split on sentence punctuation, commas and line breaks, then tokenized on spaces and
    tabs. A to Z are lowercased. Overlapping occurrences all count, and phrases that occur fewer than
    ``min_count`` times in a language are dropped. The empty phrase holds the total word count.

    ``phrases_in_memory`` sizes tries and partitions, at about 400 bytes per phrase, and does not
    affect the result. Increase it for a large corpus to avoid short runs.

    Null texts have no words, null languages become ``und``, and duplicate rows are each counted.
    Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    if min(max_words, min_count) < 1 or phrases_in_memory < 2 * _CONTAINERS_PER_TRIE:
        raise ValueError(
            "max_words and min_count must be positive, and phrases_in_memory from 16"
        )
    language = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_partitions = math.ceil(text_bytes / _TEXT_BYTES_PER_PHRASE / phrases_in_memory)
    num_tasks = max(
        get_shuffle_partitions(documents),
        math.ceil(min_partitions / _PARTITIONS_PER_TASK),
    )
    num_partitions = num_tasks * _PARTITIONS_PER_TASK

    texts = documents.select(language, text_or_empty())
    common_words_bc = documents.sparkSession.sparkContext.broadcast(
        _common_words(texts, text_bytes)
    )

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window_counts in _count_windows(
            batches, common_words_bc.value, max_words, phrases_in_memory
        ):
            yield from _build_partition_runs(
                window_counts, len(common_words_bc.value), num_partitions
            )

    def aggregate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in _merge_partitions(
            batches, common_words_bc.value, 2 * phrases_in_memory
        ):
            for phrases in (merged.totals(max_words - 1), merged.at_least(max_words)):
                yield _decode_phrases(
                    phrases.take(np.flatnonzero(phrases.counts >= min_count))
                )
            pa.default_memory_pool().release_unused()

    level_schema = ", ".join(f"{name} binary" for name in _level_names(max_words + 1))
    runs = texts.mapInArrow(
        spill_runs, f"partition bigint, words binary, counts binary, {level_schema}"
    )
    task_id = (F.col("partition") % num_tasks).cast("int")
    shuffled_runs = runs.repartitionById(num_tasks, task_id).sortWithinPartitions(
        "partition"
    )
    return shuffled_runs.mapInArrow(
        aggregate_runs, "lang string, phrase string, size int, count bigint"
    )


def _common_words(texts: DataFrame, text_bytes: int) -> pa.Array:
    """Return the most frequent words in a sample. The choice affects run size, not correctness."""
    sample = texts.sample(
        min(_SAMPLE_BYTES / max(text_bytes, 1), _LARGEST_SAMPLE_SHARE), seed=0
    )
    words = F.split(
        F.concat_ws(" ", "lang", F.lower("text")), f"[{(_BREAKS + _BLANKS).decode()}]"
    )
    short_words = sample.select(F.explode(words).alias("word")).filter(
        F.octet_length("word") < 32
    )
    ranked = (
        short_words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), F.length("word"), "word")
    )
    return (
        ranked.limit(_COMMON_WORDS)
        .toArrow()["word"]
        .combine_chunks()
        .cast(pa.large_binary())
    )


def _level_names(num_levels: int) -> list[str]:
    return [f"ids_{level}" for level in range(num_levels)]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each word, its row index, and the word count from it (inclusive) to the next break."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts, pa.scalar("", texts.type), ".")
    )
    data = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
    is_break = data == ord(".")
    in_word = ~is_break & (data != ord(" "))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    segment_ends = np.searchsorted(starts, np.flatnonzero(is_break))
    words_remaining = np.repeat(
        segment_ends, np.diff(segment_ends, prepend=0)
    ) - np.arange(len(starts))
    return (
        from_byte_buffer(data[in_word], sizes_to_offsets(ends - starts)),
        rows,
        words_remaining,
    )


def _count_windows(
    batches: Iterable[pa.RecordBatch],
    common_words: pa.Array,
    max_words: int,
    max_keys: int,
) -> Iterator[_PhraseCounts]:
    """Count sliding word windows in a trie, flushing sorted counts at about ``max_keys`` keys."""
    capacity = max_keys // _CONTAINERS_PER_TRIE
    trie, word_to_id = Node(max_words + 1, capacity), defaultdict(count(1).__next__)

    def encode_words(words: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(word_to_id.__getitem__, distinct), ID_TYPE)[
            encoded.indices.to_numpy()
        ]

    def export_counts() -> _PhraseCounts:
        seen_words = pa.array(list(word_to_id), pa.large_binary())
        new_ids = (
            pc.index_in(seen_words, common_words).fill_null(-1).to_numpy() + 1
        ).astype(ID_TYPE)
        is_local = new_ids == 0
        vocabulary, new_ids[is_local] = _build_vocabulary(
            common_words, seen_words.filter(is_local)
        )
        keys, counts = trie.entries()
        return _PhraseCounts(vocabulary, np.pad(new_ids, (1, 0))[keys], counts)

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words, rows, words_remaining = _split_words(batch["text"])
        for start in range(0, len(words), capacity):
            chunk = slice(start, start + capacity)
            word_ids = np.pad(
                encode_words(words[start : chunk.stop + max_words]), (0, max_words)
            )
            columns = [encode_words(batch["lang"][rows[start] : rows[chunk][-1] + 1])]
            columns[0] = columns[0][rows[chunk] - rows[start]]
            size = len(columns[0])
            columns += [
                word_ids[n : n + size] * (words_remaining[chunk] > n)
                for n in range(max_words)
            ]
            trie.add(np.column_stack(columns), np.ones(size, np.int64))
            if trie.size > max_keys - capacity:
                window_counts = export_counts()
                trie, word_to_id = Node(max_words + 1, capacity), defaultdict(
                    count(1).__next__
                )
                yield window_counts.sorted()
    if trie.size:
        yield export_counts().sorted()


def _build_vocabulary(
    common_words: pa.Array, local_words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the combined vocabulary and the ids of ``local_words``, which may have duplicates."""
    encoded = pc.dictionary_encode(local_words)
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ids = np.empty(len(order), ID_TYPE)
    ids[order] = np.arange(len(order)) + len(common_words) + 1
    vocabulary = pa.concat_arrays([common_words, encoded.dictionary.take(order)])
    return vocabulary, ids[encoded.indices.to_numpy()]


def _build_partition_runs(
    window_counts: _PhraseCounts, num_common: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs partitioned by prefix hash: node totals per level, then the deepest subtrees."""
    local_words = window_counts.words[num_common:].to_numpy(zero_copy_only=False)
    local_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, local_words), np.uint64)
    word_hashes = np.concatenate(
        [np.arange(num_common + 1, dtype=np.uint64), local_hashes]
    )
    max_depth = window_counts.keys.shape[1] - 2
    for depth in range(max_depth + 1):
        level_counts = (
            window_counts.totals(depth) if depth < max_depth else window_counts
        ).at_least(depth)
        hashes = np.zeros(len(level_counts.keys), np.uint64)
        for ids in level_counts.keys.T[: depth + 1]:
            hashes = mix_hashes(hashes + word_hashes[ids])
        partition_ids = (hashes % np.uint64(num_partitions)).astype(
            np.min_scalar_type(num_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        for start in range(0, len(order), _KEYS_PER_RUN):
            rows = order[start : start + _KEYS_PER_RUN]
            yield _encode_runs(
                level_counts.take(rows),
                num_common,
                partition_ids[rows].astype(np.int64),
            )


def _encode_runs(
    phrase_counts: _PhraseCounts, num_common: int, partition_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize each partition's run as one row with its local dictionary, counts and ids."""
    is_run_start = np.diff(partition_ids, prepend=-1) > 0
    run_ids = np.cumsum(is_run_start) - 1
    offsets = np.append(np.flatnonzero(is_run_start), len(partition_ids))
    keys = phrase_counts.keys.copy()
    stride = len(phrase_counts.words) + 1
    rows, levels = np.nonzero(keys > num_common)
    run_word_ids, inverse = np.unique(
        run_ids[rows] * stride + keys[rows, levels], return_inverse=True
    )
    word_offsets = sizes_to_offsets(
        np.bincount(run_word_ids // stride, minlength=run_ids[-1] + 1)
    )
    keys[rows, levels] = num_common + 1 + inverse - word_offsets[run_ids[rows]]

    local_words = pa.LargeListArray.from_arrays(
        word_offsets, phrase_counts.words.take(run_word_ids % stride - 1)
    )
    columns = [
        pc.binary_join(local_words, pa.scalar(_SEPARATOR, pa.large_binary())),
        _pack_integers(phrase_counts.counts, _COUNT_BYTES, offsets),
        *(_pack_integers(ids, _ID_BYTES, offsets) for ids in keys.T),
    ]
    names = ["partition", "words", "counts", *_level_names(keys.shape[1])]
    return pa.record_batch(
        [partition_ids[is_run_start], *(c.cast(pa.binary()) for c in columns)], names
    )


def _pack_integers(
    values: np.ndarray, byte_width: int, offsets: np.ndarray
) -> pa.Array:
    """Pack the low ``byte_width`` bytes of each integer into one binary value per offset range."""
    low_bytes = values.astype("<i8").view("S8").astype(f"S{byte_width}")
    return from_byte_buffer(low_bytes.view(np.uint8), offsets * byte_width)


def _unpack_integers(packed: pa.Array, byte_width: int) -> np.ndarray:
    return to_byte_buffer(packed)[0].view(f"S{byte_width}").astype("S8").view("<i8")


def _merge_partitions(
    batches: Iterable[pa.RecordBatch], common_words: pa.Array, max_keys: int
) -> Iterator[_PhraseCounts]:
    """Yield the merged counts of each partition. The input runs must be sorted by partition.

    Runs are merged whenever the buffer exceeds ``max_keys``, so duplicate keys do not accumulate.
    """
    for _, slices in groupby(
        _split_by_partition(batches), lambda runs: runs["partition"][0].as_py()
    ):
        merged, buffer, num_buffered_keys = None, [], 0
        for runs in slices:
            if num_buffered_keys > max_keys:
                merged = _merge_runs(merged, buffer, common_words)
                buffer = []
                num_buffered_keys = 0
            buffer.append(runs)
            num_buffered_keys += len(to_byte_buffer(runs["counts"])[0]) // _COUNT_BYTES
        yield _merge_runs(merged, buffer, common_words)


def _split_by_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, sizes = np.unique(batch["partition"].to_numpy(), return_counts=True)
        yield from map(batch.slice, sizes_to_offsets(sizes), sizes)


def _merge_runs(
    previous: _PhraseCounts | None,
    batches: list[pa.RecordBatch],
    common_words: pa.Array,
) -> _PhraseCounts:
    """Merge sorted runs with any previous sorted result, summing the counts of equal keys."""
    runs = pa.concat_batches(batches)
    num_common = len(common_words)
    run_words = pc.split_pattern(runs["words"].cast(pa.large_binary()), _SEPARATOR)
    local_words = run_words.flatten()
    run_sizes = pc.binary_length(runs["counts"]).to_numpy() // _COUNT_BYTES
    keys = np.column_stack(
        [_unpack_integers(ids, _ID_BYTES).astype(ID_TYPE) for ids in runs.columns[3:]]
    )
    counts = _unpack_integers(runs["counts"], _COUNT_BYTES)
    if previous:
        local_words = pa.concat_arrays([local_words, previous.words[num_common:]])
        keys = np.concatenate([keys, previous.keys])
        counts = np.append(counts, previous.counts)

    vocabulary, new_ids = _build_vocabulary(common_words, local_words)
    rows, levels = np.nonzero(keys > num_common)
    word_offsets = run_words.offsets.to_numpy()[
        np.searchsorted(np.cumsum(run_sizes), rows, side="right")
    ]
    keys[rows, levels] = new_ids[word_offsets + keys[rows, levels] - num_common - 1]
    return _PhraseCounts(vocabulary, keys, counts).merged().totals(keys.shape[1] - 1)


def _decode_phrases(phrase_counts: _PhraseCounts) -> pa.RecordBatch:
    ids = phrase_counts.keys[:, 1:]
    sizes = np.count_nonzero(ids, axis=1).astype(np.int32)
    words = phrase_counts.words.take(ids[ids > 0] - 1).cast(pa.utf8())
    phrases = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words), " "
    )
    languages = phrase_counts.words.take(phrase_counts.keys[:, 0] - 1).cast(pa.utf8())
    columns = [languages, phrases, sizes, phrase_counts.counts]
    return pa.record_batch(columns, ["lang", "phrase", "size", "count"])
