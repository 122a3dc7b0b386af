"""Compare the optimised analytics with brute-force references on adversarial inputs."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations, product
from random import Random
from unittest import mock

import pytest

from channelmart.analytics import competitors, fetches, prices, search, terms
from channelmart.operators.reports import filter_by_keyword
from channelmart.queries.prices import QUOTES_SQL
from channelmart.queries.snapshot import read_posts
from channelmart.tables import POST_EXPORTS, SAVED_SEARCHES
from tests.compare import run_sql
from tests.helpers import (
    NOW,
    make_df,
    collect_in_order,
    parquet_writes,
    plan_of,
    make_posts_from_texts,
    values,
)


def matches_by_regex(search_text, text):
    def fold_case(chars):
        return "".join(char.lower()[0] for char in chars)

    parts = re.findall(r"\\.|.", f"%{fold_case(search_text)}%", re.DOTALL)
    pattern = "".join(
        {"%": ".*", "_": "."}.get(part, re.escape(part[-1])) for part in parts
    )
    return bool(
        text.strip(" ") and re.fullmatch(pattern, fold_case(text.strip(" ")), re.DOTALL)
    )


@pytest.mark.parametrize("bytes_per_pass", [8_000, 2**20])
def test_saved_searches_match_reference_regex(spark, bytes_per_pass):
    rng = Random(1)
    alphabet = "aAbéÉΣİ💊%_\\\n. "
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(150)]
    patterns = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(200)]
    texts += ["x" * 50 + "y", "x" * 50 + "z"]
    patterns += ["x" * 40 + "y", "%%", "__"]
    searches_df = make_df(
        spark,
        SAVED_SEARCHES,
        ({"search_id": n, "search_text": s} for n, s in enumerate(patterns)),
    )
    result_df = search.search_matches(
        make_posts_from_texts(spark, *texts), searches_df, bytes_per_pass
    )
    assert values(result_df, "search_id", "raw_id") == [
        (search_id, raw_id)
        for search_id, search_text in enumerate(patterns)
        for raw_id, text in enumerate(texts, 1)
        if len(search_text) >= 2 and matches_by_regex(search_text, text)
    ]


def test_keyword_filter_matches_reference_regex(spark):
    texts = ["a.b", "a\nB", "50%", "50% off", "[a]{2}", "a\\b", "💊é", "aab"]
    posts_df = make_posts_from_texts(spark, *texts)
    for pattern in [
        "a_b",
        "a.b",
        "0\\",
        "5%\\%",
        "[%}",
        "a\\\\_",
        "_É",
        "a%a%b",
        "%%",
        "^a%",
    ]:
        expected = [
            n for n, text in enumerate(texts, 1) if matches_by_regex(pattern, text)
        ]
        assert (
            values(filter_by_keyword(posts_df, pattern), "raw_id") == expected
        ), pattern


def test_many_wildcards_do_not_backtrack(spark):
    posts_df = make_posts_from_texts(spark, "qqq" + "e" * 4_000, "e" * 4_000 + "qqq")
    pattern = "e%" * 10 + "qqq"
    searches_df = make_df(
        spark, SAVED_SEARCHES, [{"search_id": 1, "search_text": pattern}]
    )
    start_time = time.monotonic()
    assert values(filter_by_keyword(posts_df, pattern), "raw_id") == [2]
    assert values(search.search_matches(posts_df, searches_df), "raw_id") == [2]
    assert (
        time.monotonic() - start_time < 60
    )  # Catastrophic backtracking would take years.


def test_invalid_searches_are_reported(spark):
    rows = [
        (1, None, 5),
        (2, "💊", None),
        (3, "zinc", 101),
        (4, "zinc", None),
        (5, "  ", 100),
    ]
    invalid_df = search.invalid_searches(
        spark.createDataFrame(rows, SAVED_SEARCHES.ddl)
    )
    expected = [(1, "text_too_short"), (2, "text_too_short"), (3, "limit_out_of_range")]
    assert values(invalid_df, "search_id", "problem") == expected


def test_ranked_search_matches_whole_terms_anywhere_in_text(spark):
    posts_df = make_posts_from_texts(
        spark, "zincite", "word " * 50_000 + "zinc", "Zinc zinc", None
    )
    result_df = search.ranked_search(posts_df, ["ZINC"])
    assert collect_in_order(result_df, "result_rank", "raw_id") == [(1, 3), (2, 2)]


@pytest.mark.parametrize("tile", [3, 256])
def test_term_pairs_are_exact_for_any_tile_size(spark, tile):
    rng = Random(2)
    words = ["".join(letters) for letters in product("xyz", repeat=4)]
    topics = [rng.sample(words, 12) for _ in range(6)]
    baskets = [rng.sample(rng.choice(topics), rng.randint(1, 12)) for _ in range(150)]
    baskets += [words, *[topics[0]] * 20]
    term_counts = Counter(word for basket in baskets for word in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            term_counts[a],
            term_counts[b],
            n,
            n * len(baskets) / (term_counts[a] * term_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 10 and n * len(baskets) >= 2 * term_counts[a] * term_counts[b]
    ]
    posts_df = make_posts_from_texts(
        spark, None, "the", *(" ".join(basket * 2) for basket in baskets)
    )
    assert len(expected) > 20
    assert values(terms.term_pairs(posts_df, tile=tile)) == expected


def test_term_pairs_are_generated_and_shuffled_as_integer_ids(spark):
    posts_df = make_posts_from_texts(spark, *["zinc iron"] * 10, *["soap"] * 10)
    with parquet_writes() as written_dfs:
        pairs_df = terms.term_pairs(posts_df)
    plans = "\n".join(map(plan_of, [*written_dfs, pairs_df]))
    assert re.search(r"Exchange hashpartitioning\(term_a#\d+L, term_b#\d+L", plans)
    assert dict(written_dfs[-1].dtypes)["terms"] == "array<bigint>"
    assert values(pairs_df) == [("iron", "zinc", 10, 10, 10, 2.0)]


def test_term_pairs_count_duplicate_posts_and_skip_posts_without_terms(spark):
    posts_df = make_posts_from_texts(
        spark, *["Zinc, iron; zinc"] * 5, *["soap"] * 6, None, "", " ", "the 12"
    )
    duplicated_df = posts_df.union(posts_df)
    assert values(terms.term_pairs(duplicated_df)) == [
        ("iron", "zinc", 10, 10, 10, 2.2)
    ]
    assert values(terms.term_pairs(make_posts_from_texts(spark, None, "the"))) == []
    assert values(terms.term_pairs(posts_df.limit(0))) == []


def test_spelling_variants_have_edit_distance_one(spark):
    variants = ["aspiri", "aspirinn", "aspiron", "aspirrin", "sspirin", "xaspirin"]
    non_variants = ["apsirin", "aspirinxx", "spiri"]
    posts_df = make_posts_from_texts(
        spark, "aspirin " * 10, "aspiran " * 2, *variants, *non_variants
    )
    result_df = terms.term_spelling_variants(posts_df)
    assert values(result_df) == [(variant, "aspirin", 1, 10) for variant in variants]


def test_spelling_variants_of_long_words(spark):
    rng = Random(9)
    words = [
        "".join(rng.choices("abcdefgh", k=size)) for size in (63, 64, 65, 66, 100_001)
    ]
    expected = {
        (word[:pos] + inserted + word[pos + n_deleted :], word)
        for word in words
        for pos in (
            0,
            len(word) // 2 - 1,
            len(word) // 2,
            len(word) // 2 + 1,
            len(word) - 1,
        )
        for inserted, n_deleted in (("z", 0), ("z", 1), ("", 1))
    }
    posts_df = make_posts_from_texts(
        spark, *words * 10, *(variant for variant, _ in expected)
    )
    actual = collect_in_order(
        terms.term_spelling_variants(posts_df), "variant_term", "common_term"
    )
    assert len(set(actual) & expected) == len(actual) == len(expected)


@pytest.mark.usefixtures("group_route")
@pytest.mark.parametrize("fan_out", [3, 64])
def test_detects_deleted_posts_across_any_number_of_fetches(spark, fan_out):
    rng = Random(4)
    rows = [
        (
            channel,
            post_id,
            NOW + timedelta(hours=hour),
            NOW - timedelta(days=post_id // 2) if post_id else None,
        )
        for channel, hours in (("busy", 60), ("quiet", 3), ("once", 1))
        for hour in range(hours)
        for post_id in rng.sample(range(rng.choice([4, 40, 200])), 3)
    ]
    latest_rows = {row[:2]: row for row in rows}
    expected = []
    for channel, post_id, last_seen, posted_at in latest_rows.values():
        missing_times = [
            r[2]
            for r in rows
            if r[0] == channel
            and r[2] > last_seen
            and post_id
            and r[3]
            and r[3] < posted_at
        ]
        expected += (
            [(channel, post_id, last_seen, min(missing_times))] if missing_times else []
        )

    columns = ["channel_name", "message_id", "scraped_at", "message_date"]
    exports_df = make_df(
        spark, POST_EXPORTS, (dict(zip(columns, row, strict=True)) for row in rows * 2)
    )
    result_df = fetches.deleted_posts(exports_df, fan_out)
    assert values(result_df, *columns[:2], "last_seen", "missing_since") == sorted(
        expected
    )


def assert_near_optimal_neighbours(result_df, offers):
    product_sets = defaultdict(set)
    for channel, item in offers:
        product_sets[channel].add(item)
    similarities = defaultdict(list)
    for left, right in permutations(product_sets, 2):
        shared = len(product_sets[left] & product_sets[right])
        similarities[left].append(
            shared / (len(product_sets[left]) + len(product_sets[right]) - shared)
        )
    optimal_total = sum(
        s for scores in similarities.values() for s in sorted(scores)[-5:] if s >= 0.1
    )

    rows = values(result_df)
    for left, right, shared, similarity in rows:
        assert left != right
        assert shared == len(product_sets[left] & product_sets[right])
        assert (
            similarity == shared / len(product_sets[left] | product_sets[right]) >= 0.1
        )
    assert len(set(rows)) == len(rows)
    assert max(Counter(row[0] for row in rows).values()) <= 5
    assert sum(row[3] for row in rows) >= 0.9 * optimal_total


def test_similar_channels_are_near_optimal_on_snapshot(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.1"
    offers = [
        (quote["channel_name"], quote["product"])
        for quote in run_sql(QUOTES_SQL, snapshot_dir).to_pylist()
    ]
    result_df = competitors.similar_channels(
        prices.price_quotes(read_posts(spark, snapshot_dir))
    )
    assert_near_optimal_neighbours(result_df, offers)


def test_similar_channels_expands_candidate_search_as_needed(spark):
    rng = Random(6)
    offers = [
        (f"c{n}", f"p{item}")
        for n in range(200)
        for item in [0, *rng.sample(range(60), 5)]
    ]
    offers += [(f"copy{n}", item) for n in range(100) for item in ("p0", "p1")]
    quotes_df = spark.createDataFrame(offers, "channel_name string, product string")
    assert_near_optimal_neighbours(
        competitors.similar_channels(quotes_df, reach=1), offers
    )


def test_finds_dense_cluster_among_isolated_channels(spark):
    rng = Random(9)
    offers = [
        (f"lone{n}", item)
        for n in range(3_000)
        for item in range(100 + 9 * n, 110 + 9 * n)
    ]
    offers += [
        (f"dense{n}", item) for n in range(60) for item in rng.sample(range(30), 8)
    ]
    offers = [(channel, f"p{item}") for channel, item in offers]
    quotes_df = spark.createDataFrame(offers, "channel_name string, product string")
    result_df = competitors.similar_channels(quotes_df, reach=1, audited_channels=8)
    assert_near_optimal_neighbours(
        result_df, [o for o in offers if o[0].startswith("dense")]
    )


def random_offers(n_channels):
    rng = Random(4)
    sizes = (rng.randint(3, 9) for _ in range(n_channels))
    return [
        (f"c{n}", f"p{p}")
        for n, k in enumerate(sizes)
        for p in rng.sample(range(40), k)
    ]


@pytest.mark.parametrize("offers_per_block", [400, 10**6])
def test_similar_channels_are_exact_when_all_products_have_many_sellers(
    spark, monkeypatch, offers_per_block
):
    monkeypatch.setattr(
        competitors, "_OFFERS_PER_BLOCK", offers_per_block, raising=False
    )
    offers = random_offers(400)
    product_sets = defaultdict(set)
    for channel, item in offers:
        product_sets[channel].add(item)
    expected = []
    for source, items in product_sets.items():
        pairs = [
            (source, c, len(items & p), len(items & p) / len(items | p))
            for c, p in product_sets.items()
        ]
        candidates = [pair for pair in pairs if pair[1] != source and pair[3] >= 0.1]
        expected += sorted(candidates, key=lambda pair: (-pair[3], pair[1]))[:5]

    edge_case_rows = [(None, "p1"), (None, "p2"), ("c1", None), *offers[:9]]
    quotes_df = spark.createDataFrame(
        offers + edge_case_rows, "channel_name string, product string"
    )
    with mock.patch.object(
        competitors, "_meetings", wraps=competitors._meetings
    ) as pairs_spy:
        result_df = competitors.similar_channels(quotes_df, reach=1)
    assert values(result_df) == sorted(expected)
    # Only candidate pairs are shuffled as individual rows, so their count per offer must not grow.
    assert [call.args[-1] for call in pairs_spy.call_args_list] == [1]
