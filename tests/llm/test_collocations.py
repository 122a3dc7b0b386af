"""Test the trie, phrase counts and collocations against reference counts on synthetic text."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from channelmart.llm import collocations, phrase_counts, queries
from channelmart.llm.collocations import mine_collocations
from channelmart.llm.hat_trie import ID_TYPE, Node
from channelmart.llm.phrase_counts import count_phrases
from tests.compare import assert_matches_sql
from tests.helpers import settings, values
from tests.llm.corpus import make_documents, table, with_clashing_columns


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:end]] += 1
    return counts


def reference_collocations(rows, min_count, limit):
    counts = reference_ngram_counts(rows, 4)
    frequent_ngrams = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    padded_phrases = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, *words), count in frequent_ngrams.items()
    ]
    candidates = []
    for (lang, *words), count in frequent_ngrams.items():
        phrase = " ".join(words)
        superphrase_counts = [
            n
            for other_lang, text, n in padded_phrases
            if other_lang == lang and text != f" {phrase} " in text
        ]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        if 100 * max(superphrase_counts, default=0) < 80 * count:
            candidates.append(
                (
                    lang,
                    phrase,
                    count,
                    *weakest_split,
                    counts[lang,],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    ranks = Counter()
    for lang, *rest in sorted(
        candidates, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= limit:
            yield lang, ranks[lang], *rest


def random_rows(seed, count):
    rng = Random(seed)
    words = [
        "a",
        "A",
        "ab",
        "b",
        "É",
        "é",
        "💊",
        "￮",
        "a\x00",
        "x\xa0y",
        "new york",
        "ad hoc on",
    ]
    separators = [" "] * 30 + [*"\t.,;:!?\n\v\f\r", "  ", ""]

    def generate_text():
        n_words = rng.randint(0, 60)
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    return [
        (n, generate_text(), rng.choice(["en", "en", "a", "", "x y", None]))
        for n in range(count)
    ]


def tree_depth(node):
    return 1 + max(
        (tree_depth(c) for c in node.children if isinstance(c, Node)), default=0
    )


@pytest.mark.parametrize(("capacity", "depth"), [(2, 3), (100, 3), (100_000, 1)])
def test_trie_preserves_counts_across_bursts(capacity, depth):
    keys = (
        np.random.default_rng(1).zipf(1.4, (1_500 if capacity < 100 else 30_000, 3)) - 1
    ) % 999
    trie = Node(3, capacity)
    for batch in np.array_split(keys.astype(ID_TYPE), 7):
        trie.add(batch, np.ones(len(batch), np.int64))
    stored_keys, counts = trie.entries()
    assert trie.size == len(stored_keys) == len(np.unique(keys, axis=0))
    assert dict(zip(map(tuple, stored_keys.tolist()), counts)) == Counter(
        map(tuple, keys.tolist())
    )
    assert tree_depth(trie) == depth


@pytest.mark.parametrize(
    ("max_words", "min_count", "in_memory"),
    [(4, 1, 2**20), (4, 3, 256), (1, 1, 256), (6, 2, 512)],
)
def test_counts_are_exact_regardless_of_spill_threshold(
    spark, max_words, min_count, in_memory
):
    rows = random_rows(1, 120)
    counts_df = count_phrases(
        make_documents(spark, rows), max_words, min_count, in_memory
    )
    assert values(counts_df) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in reference_ngram_counts(rows, max_words).items()
        if count >= min_count
    )


def test_frequent_bigram_prefix_does_not_skew_partitions():
    text = ". ".join(f"of the w{n} v{n}" for n in range(20_000))
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    common = pa.array([b"the", b"w7"], pa.large_binary())
    [windows] = phrase_counts._count_windows([batch], common, 4, 2**20)
    partition_sizes = Counter()
    for run in pa.Table.from_batches(
        phrase_counts._build_partition_runs(windows, len(common), 16)
    ).to_pylist():
        partition_sizes[run["partition"]] += len(run["counts"])
    assert len(partition_sizes) == 16 and max(partition_sizes.values()) < 1.3 * min(
        partition_sizes.values()
    )


@pytest.mark.parametrize("common", [[], [b"b", b"en", b"unused", b"a"]])
def test_incrementally_merged_runs_match_reference_counts(common):
    rows = [(n, text, lang or "und") for n, text, lang in random_rows(3, 100)]
    batch = pa.record_batch(
        {"lang": [row[2] for row in rows], "text": [row[1] for row in rows]}
    )
    common = pa.array(common, pa.large_binary())
    spills = phrase_counts._count_windows([batch], common, 3, 256)
    runs = (
        run
        for windows in spills
        for run in phrase_counts._build_partition_runs(windows, len(common), 2)
    )
    sorted_batches = pa.Table.from_batches(runs).sort_by("partition").to_batches(5)
    actual = {
        (row["lang"], *filter(None, row["phrase"].split(" "))): row["count"]
        for merged in phrase_counts._merge_partitions(sorted_batches, common, 100)
        for counts in (merged.totals(2), merged.at_least(3))
        for row in phrase_counts._decode_phrases(counts).to_pylist()
    }
    assert actual == reference_ngram_counts(rows, 3)


def test_collocations_match_brute_force(spark):
    rows = random_rows(2, 300)
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        actual = values(
            mine_collocations(make_documents(spark, rows), min_count=4, limit=25)
        )
    assert actual == sorted(reference_collocations(rows, 4, 25))


def test_drops_phrase_when_superphrase_reaches_80_percent_of_its_count(spark):
    rows = [
        (1, "a b c. " * 8 + "a b. " * 2, "en"),
        (2, "a b c. " * 8 + "a b. " * 3, "de"),
    ]
    assert values(mine_collocations(make_documents(spark, rows), min_count=8)) == [
        ("de", 1, "a b", 11, 11, 11, 30, 1_000_000),
        ("de", 2, "a b c", 8, 11, 8, 30, 842_105),
        ("en", 1, "a b c", 8, 10, 8, 28, 888_888),
    ]


def test_score_is_exact_when_products_overflow_int64(spark, monkeypatch):
    x_count, y_count = 2**62, 2**62 + 1
    rows = [
        ("en", "", 0, 2**63 - 1),
        ("en", "x", 1, x_count),
        ("en", "y", 1, y_count),
        ("en", "x y", 2, x_count),
    ]
    counts_df = table(spark, "lang string, phrase string, size int, count bigint", rows)
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert values(mine_collocations(make_documents(spark, [])), "score") == [999_999]


def test_handles_edge_case_rows_long_text_and_clashing_columns(spark):
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        (3, " .\n", "de"),
        *[(None, "Ad hoc", None)] * 30,
    ]
    rows.append((4, "ha " * 700_000 + "the end. " * 30, "fr"))
    result_df = mine_collocations(with_clashing_columns(make_documents(spark, rows)))
    assert values(result_df, "lang", "rank", "phrase", "a", "n") == [
        ("fr", 1, "the end", 30, 700_060),
        ("fr", 2, "ha ha ha ha", 699_997, 700_060),
        ("und", 1, "ad hoc", 30, 60),
    ]
    assert mine_collocations(make_documents(spark, [])).isEmpty()


def test_phrase_collocations_match_sql_on_snapshot(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    result_df = queries.phrase_collocations(spark, snapshot_dir)
    assert (
        assert_matches_sql(result_df, queries.PHRASE_COLLOCATIONS_SQL, snapshot_dir) > 0
    )
