"""Inputs to the quality model: heuristic labeller votes and hashed text features."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from channelmart.llm.batches import EncodedWords, sizes_to_offsets, mix_hashes

BAD, ABSTAIN, GOOD = -1, 0, 1

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = (1 << bit for bit in range(6))
_CLASS_BITS = 6
_STOPS = ".!?…。።؟।"
_PAUSES = ",;:'\"()-¿¡«»„“”‘’–—、，፣"
_PHRASE_WORDS = 4
_FUNCTION_WORD_LENGTH = 3
# Longer than any real word or typical address. ASCII only, as some scripts use no spaces.
_LONG_WORD_THRESHOLD = 64


@dataclass(frozen=True)
class Labeller:
    """A labelling function that compares one signal with the ``good`` and ``bad`` thresholds.

    Both are inclusive, and it abstains in between. If ``bad < good``, lower values are worse.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self, signals: dict[str, np.ndarray], n_words: np.ndarray) -> np.ndarray:
        scaled_signal = (signals[self.signal] - self.good) / (self.bad - self.good)
        conditions = [n_words < self.min_words, scaled_signal <= 0, scaled_signal >= 1]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


# Each signal is a fraction of the text's words or characters, except variety, which is
# log(distinct words) / log(words). Phrase variety is the same ratio for phrases.
# Each type of defect triggers several labellers, since an uncorroborated vote is treated as wrong.
LABELLERS = (
    Labeller("with_symbols", good=0.05, bad=0.25, min_words=2),
    Labeller("plain", good=0.85, bad=0.65, min_words=3),
    Labeller("in_capitals", good=0.1, bad=0.4, min_words=3),
    Labeller("only_marks", good=0.1, bad=0.3, min_words=3),
    Labeller("without_letters", good=0.15, bad=0.4, min_words=30),
    Labeller("with_repeated_marks", good=0.03, bad=0.2, min_words=2),
    Labeller("like_the_last", good=0.05, bad=0.3, min_words=6),
    Labeller("like_the_second_last", good=0.08, bad=0.3, min_words=8),
    Labeller("variety", good=0.82, bad=0.72, min_words=8),
    Labeller("in_repeated_phrases", good=0.15, bad=0.45, min_words=12),
    Labeller("function_words", good=0.2, bad=0.08, min_words=30),
    Labeller("ending_sentences", good=0.02, bad=0.005, min_words=80),
    Labeller("phrase_variety", good=0.9, bad=0.7, min_words=24),
    Labeller("characters_in_overlong_words", good=0.1, bad=0.6),
    Labeller("characters_in_runs", good=0.1, bad=0.5),
    Labeller("characters_changing_class", good=0.1, bad=0.3),
)


class TextProfile:
    """Words, word shapes and quality signals for a batch of non-null texts."""

    def __init__(self, texts: pa.Array):
        self._words = words = EncodedWords(texts)
        self._hashes = words.hashes()
        self._shape, word_flags = _compute_word_shapes(words.vocabulary)
        self._follows = np.diff(words.rows, prepend=-1) == 0
        self.n_words = words.counts

        self.signals = {
            name: self._share(flags[words.codes]) for name, flags in word_flags.items()
        }
        n_phrases = np.maximum(words.counts - _PHRASE_WORDS + 1, 1)
        n_distinct_phrases = self._distinct(_PHRASE_WORDS)
        self.signals |= {
            "like_the_last": self._share(self._echoes(1)),
            "like_the_second_last": self._share(self._echoes(2)),
            "variety": np.log1p(self._distinct(1))
            / np.log1p(np.maximum(words.counts, 1)),
            "in_repeated_phrases": 1 - n_distinct_phrases / n_phrases,
            "phrase_variety": np.log1p(n_distinct_phrases) / np.log1p(n_phrases),
        }
        n_characters = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
        for name, counts in _count_long_word_characters(words.vocabulary).items():
            counts_per_text = np.bincount(words.rows, counts[words.codes], len(texts))
            self.signals[name] = counts_per_text / n_characters

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        votes = [labeller.vote(self.signals, self.n_words) for labeller in labellers]
        return np.column_stack(votes).astype(np.int8)

    def features(
        self, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text index, bucket, value) arrays for each feature group. Buckets may repeat.

        The groups are the relative frequencies of words, shapes and shape bigrams, and the signals.
        """
        rows = self._words.rows
        text_indices = np.arange(len(self.n_words))
        word_weights = (1 / np.maximum(self.n_words, 1))[rows]
        shapes = self._shape[self._words.codes]
        shape_bigrams = np.roll(shapes, 1) * self._follows << np.uint64(32) | shapes
        groups = [
            (rows, keys, word_weights) for keys in (self._hashes, shapes, shape_bigrams)
        ]
        groups += [
            (text_indices, np.zeros(len(text_indices), np.uint64), s)
            for s in self.signals.values()
        ]
        salts = mix_hashes(np.arange(1, len(groups) + 1, dtype=np.uint64))
        for salt, (group_rows, keys, values) in zip(salts, groups):
            yield group_rows, (mix_hashes(keys ^ salt) >> np.uint64(64 - bits)).view(
                np.int64
            ), values

    def _echoes(self, lag: int) -> np.ndarray:
        word_keys = self._hashes + self._words.rows.view(np.uint64)
        is_repeat = np.zeros(len(word_keys), bool)
        is_repeat[lag:] = word_keys[lag:] == word_keys[:-lag]
        return is_repeat

    def _distinct(self, n: int) -> np.ndarray:
        return np.array(
            [len(ngrams) for ngrams in self._words.ngram_sets(self._hashes, n)]
        )

    def _share(self, flags: np.ndarray) -> np.ndarray:
        n_flagged = np.bincount(self._words.rows[flags], minlength=len(self.n_words))
        return n_flagged / np.maximum(self.n_words, 1)


def _count_long_word_characters(vocabulary: list[str]) -> dict[str, np.ndarray]:
    """Count each overlong word's characters: total, in runs, and at base64-like class changes."""
    patterns = {
        "characters_in_overlong_words": r".+",
        "characters_in_runs": r"(.{1,4}?)\1{3,}+",
        "characters_changing_class": r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])",
    }
    counts = {name: np.zeros(len(vocabulary)) for name in patterns}
    for index in np.flatnonzero(
        np.fromiter(map(len, vocabulary), np.int64) >= _LONG_WORD_THRESHOLD
    ):
        if (word := vocabulary[index]).isascii():
            for name, pattern in patterns.items():
                counts[name][index] = len(word) - len(re.sub(pattern, "", word))
    return counts


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return _STOP if character in _STOPS else _PAUSE if character in _PAUSES else _SYMBOL


def _compute_word_shapes(
    vocabulary: list[str],
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each word's shape (its bit-packed character classes) and boolean feature flags."""
    lengths = np.fromiter(map(len, vocabulary), np.int64)
    code_points = np.frombuffer("".join(vocabulary).encode("utf-32-le"), np.int32)
    class_lookup = np.bincount(code_points)
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        _classify_character(chr(code_point)) for code_point in present.tolist()
    ]
    classes = class_lookup.astype(np.uint8)[code_points]
    starts = sizes_to_offsets(lengths)[:-1]
    ends = starts + lengths - 1
    class_mask = np.bitwise_or.reduceat(classes, starts)
    last_class = classes[ends]

    has_letters = class_mask & (_LOWER | _UPPER) > 0
    ends_in_punct = last_class & (_STOP | _PAUSE | _SYMBOL) > 0
    repeats_punct = (
        ends_in_punct & (lengths > 1) & (code_points[ends] == code_points[ends - 1])
    )
    is_uppercase = (class_mask & (_LOWER | _UPPER) == _UPPER) & (lengths > 1)
    is_punct_only = class_mask & (_LOWER | _UPPER | _DIGIT) == 0
    # Exclude words with digits: symbols in prices, phone numbers and addresses are legitimate.
    has_symbols = class_mask & (_SYMBOL | _DIGIT) == _SYMBOL
    is_plain = ~(is_punct_only | has_symbols | repeats_punct | is_uppercase)
    is_short = lengths <= _FUNCTION_WORD_LENGTH
    word_flags = {
        "with_symbols": has_symbols,
        "only_marks": is_punct_only,
        "plain": is_plain,
        "in_capitals": is_uppercase,
        "without_letters": ~has_letters,
        "with_repeated_marks": repeats_punct,
        "function_words": is_plain & has_letters & is_short,
        "ending_sentences": (last_class == _STOP) & ~repeats_punct,
    }
    shape = np.zeros(len(lengths), np.uint64)
    for field in (class_mask, classes[starts], last_class, repeats_punct, is_short):
        shape = shape << np.uint64(_CLASS_BITS) | field
    return shape, word_flags
