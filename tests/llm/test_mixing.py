from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from channelmart.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from tests.helpers import collect_in_order, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    table,
    with_clashing_columns,
)

AVAILABLE = {"web/en/a": 10, "web/en/b": 1000, "web/de/a": 1000, "books/en/c": 300}


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        # A source's unfilled budget is redistributed only to its sibling.
        (MixtureConfig(tokens=400), [10, 90, 100, 200]),
        # A domain's unfilled budget is redistributed to the other domain.
        (MixtureConfig(tokens=1000), [10, 340, 350, 300]),
        (MixtureConfig(tokens=1000, max_epochs=1.5), [15, 260, 275, 450]),
        (
            MixtureConfig(
                tokens=101, lang_weights={"web/en": 0}, domain_weights={"web": 2}
            ),
            [0, 0, 67, 34],
        ),
        (MixtureConfig(share=5), [10, 1000, 1000, 300]),
    ],
)
def test_budgets_follow_weights_and_redistribute_shortfall_to_siblings(
    spark, recipe, expected
):
    rows = [(path.split("/"), tokens) for path, tokens in AVAILABLE.items()]
    budgets_df = allocate_leaf_budgets(
        table(spark, "path array<string>, available bigint", rows), recipe
    )
    actual = {
        "/".join(path): budget
        for path, budget in collect_in_order(budgets_df, "path", "budget")
    }
    assert actual == dict(zip(AVAILABLE, expected))


def test_budget_allocation_avoids_cross_join(spark, capsys):
    leaves_df = table(
        spark, "path array<string>, available bigint", [(["web", "en", "a"], 10)]
    )
    allocate_leaf_budgets(leaves_df, MixtureConfig()).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rows = [
        (n, "w " * (1 + n % 9), "en", "big" if n >= 18 else "small") for n in range(900)
    ]
    corpus_df = make_documents(spark, rows)
    recipe = MixtureConfig(tokens=400, max_epochs=3)

    def collect_sample(df, recipe) -> set[tuple]:
        return set(
            collect_in_order(
                mix_sources(df, recipe), "source", "epoch", "doc_id", "n_tokens"
            )
        )

    sample = collect_sample(corpus_df, recipe)
    for source in ("big", "small"):
        assert 200 <= sum(row[3] for row in sample if row[0] == source) < 209
    doc_counts = Counter(row[:2] for row in sample)
    assert (
        doc_counts["small", 0]
        == doc_counts["small", 1]
        == 18
        > doc_counts["small", 2]
        > 0
    )
    assert not doc_counts["big", 1]
    assert sample < collect_sample(
        corpus_df.repartition(7), replace(recipe, tokens=460)
    )
    assert sample != collect_sample(corpus_df, replace(recipe, seed=1))


def reference_budget_allocation(
    budget: float,
    leaf_capacities: dict[tuple, int],
    recipe: MixtureConfig,
    depth: int = 0,
) -> dict:
    """Return each leaf's budget, redistributing by weight until no child exceeds its capacity."""
    if depth == len(recipe.weights):
        return dict.fromkeys(leaf_capacities, budget)
    children, allocations = {}, {}
    for path, tokens in leaf_capacities.items():
        children.setdefault(path[depth], {})[path] = tokens
    capacities = {name: sum(leaves.values()) for name, leaves in children.items()}
    while weights := {
        n: recipe.weights[depth].get(n, 1) for n in children if n not in allocations
    }:
        tokens_per_weight = (budget - sum(allocations.values())) / sum(weights.values())
        targets = {name: tokens_per_weight * weight for name, weight in weights.items()}
        allocations |= {
            name: capacities[name]
            for name in targets
            if capacities[name] < targets[name]
        } or targets
    subtree_budgets = (
        reference_budget_allocation(allocations[name], leaves, recipe, depth + 1)
        for name, leaves in children.items()
    )
    return {
        path: tokens for subtree in subtree_budgets for path, tokens in subtree.items()
    }


def test_mixture_matches_reference_sampling_of_sorted_epochs(spark):
    domains = {"s0": "web", "s1": "web", "s2": "web", "s3": "books", "s4": "books"}
    recipe = MixtureConfig(
        domains, {"web": 3}, {"de": 2}, {"s0": 5}, tokens=1500, max_epochs=2
    )
    rows = [
        (n, "w " * (1 + n % 11), "en" if n % 4 else "de", f"s{int(n**0.5) // 4}")
        for n in range(400)
    ]
    corpus_df = make_documents(spark, rows)
    doc_hash = F.xxhash64("doc_id", "text")
    epoch_sort_keys = [
        F.xxhash64(F.lit(recipe.seed), F.lit(e).cast("bigint"), doc_hash)
        for e in range(2)
    ]
    candidates_by_leaf = {}
    for doc_id, text, lang, source, *hashes in corpus_df.select(
        "*", *epoch_sort_keys
    ).collect():
        candidates = candidates_by_leaf.setdefault((domains[source], lang, source), [])
        candidates += [
            (epoch, h % 2**64, doc_id, len(text.split()))
            for epoch, h in enumerate(hashes)
        ]
    leaf_capacities = {
        path: sum(n_tokens for *_, n_tokens in candidates)
        for path, candidates in candidates_by_leaf.items()
    }

    available = [(list(path), tokens // 2) for path, tokens in leaf_capacities.items()]
    budgets_df = allocate_leaf_budgets(
        table(spark, "path array<string>, available bigint", available), recipe
    )
    budgets = {
        tuple(path): budget
        for path, budget in collect_in_order(budgets_df, "path", "budget")
    }
    assert sum(budgets.values()) == recipe.tokens
    assert budgets == pytest.approx(
        reference_budget_allocation(recipe.tokens, leaf_capacities, recipe),
        abs=len(recipe.weights),
    )

    expected = []
    for path, remaining_budget in budgets.items():
        for epoch, _, doc_id, n_tokens in sorted(candidates_by_leaf[path]):
            if remaining_budget > 0:
                expected.append((doc_id, epoch))
            remaining_budget -= n_tokens
    assert values(mix_sources(corpus_df, recipe), "doc_id", "epoch") == sorted(expected)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, "en", "s"),
        (2, " ", "en", "s"),
        (3, "", "x", "x"),
    ]
    rows += [(4, "c", "en", "s"), (4, "c", "en", "s"), (5, "w " * 300_000, None, "s")]
    mixed_df = mix_sources(
        with_clashing_columns(make_documents(spark, rows)), MixtureConfig()
    )
    assert values(mixed_df, "doc_id", "epoch", "n_tokens", "domain", "path") == [
        (doc_id, 0, n_tokens, "other", "mine")
        for doc_id, n_tokens in [(None, 2), (4, 1), (4, 1), (5, 300_000)]
    ]
    assert_no_python_udfs(mixed_df)


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_documents(spark, []), MixtureConfig(tokens=10)).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig(source_weights={"a": -1})
