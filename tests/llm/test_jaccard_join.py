from __future__ import annotations

from collections import Counter
from itertools import chain, combinations

import pytest

from channelmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.helpers import values
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    prose,
    connected_components,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (6, "two words more"),
    ],
    *[(7, prose(7)), (7, prose(7)), (7, prose(8)), (None, prose(8)), (None, prose(9))],
]


def reference_jaccard_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    shingles = [
        set(zip(*(text.lower().split()[n:] for n in range(5)))) for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(chain.from_iterable(edges))
    return [
        (n, cluster_id, degrees[n])
        for n, cluster_id in enumerate(connected_components(len(texts), edges))
    ]


@pytest.fixture(scope="module")
def texts():
    variants = [apply_random_edits(prose(0, 200), n, 1 + n % 5) for n in range(60)]
    edit_chain = [prose(1, 200)]
    for n in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], n, 3))
    partial_overlaps = [f"{prose(100 + n, 30)} {prose(2, 90)}" for n in range(30)]
    threshold_cases = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "s t u v w x y",
        "s t u v w x y z",
    ]
    long_texts = [
        prose(3, 30_000),
        apply_random_edits(prose(3, 30_000), 0, 50),
        prose(3, 15_000),
    ]
    return [
        *variants,
        *variants[:5] * 3,
        *edit_chain[::-1],
        *partial_overlaps,
        *threshold_cases,
        *long_texts,
    ]


@pytest.mark.parametrize("block_texts", [1024, 7])
def test_clusters_and_edge_counts_match_brute_force(spark, texts, block_texts):
    result_df = jaccard_join(
        make_documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert values(result_df) == reference_jaccard_clusters(texts)


def test_deduplicates_cluster_spanning_many_blocks(spark, texts):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, enumerate(texts)), block_texts=2
    )
    assert values(deduplicated_df, "doc_id") == sorted(
        {cluster_id for _, cluster_id, _ in reference_jaccard_clusters(texts)}
    )


def test_assigns_clusters_to_edge_case_rows(spark):
    assert values(
        jaccard_join(with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)))
    ) == [
        *[(None, None, 0), (None, 7, 1), (1, 1, 2), (2, 1, 2), (3, 1, 2)],
        *[(4, 4, 1), (5, 4, 1), (6, 6, 0), (7, 7, 1), (7, 7, 1), (7, 7, 1)],
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    input_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS[n] for n in (0, 3, 5, 6, 8, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.999), (0.5, 0.9), (0.95, 0.9999)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    miss_prob = 1 - threshold**rows_per_band
    assert (
        1 - miss_prob ** (bands - 1) < recall <= 1 - miss_prob**bands
        and bands * rows_per_band <= 144
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=4).banding()
