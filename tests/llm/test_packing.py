from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from channelmart.llm.bin_evolution import Island, lower_bound
from channelmart.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.helpers import collect_in_order, values
from tests.llm.corpus import make_documents, prose, table, with_clashing_columns
from tests.llm.test_tokens import TOKENIZER_DEFINITION, ids_of, unpacked

AWKWARD_SIZES = np.sort(np.random.default_rng(1).integers(20, 101, 240))


def make_pieces(spark, sizes):
    rows = [(n, 0, size) for n, size in enumerate(sizes)]
    return table(spark, "doc_id bigint, piece int, length bigint", rows)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask DP to minimize (bins, last bin load) per subset."""
    best_by_subset = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = [
            (*best_by_subset[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best_by_subset.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for bins, load, size in transitions
            )
        )
    return best_by_subset[-1][0]


def test_evolution_finds_optimum_for_small_inputs():
    n_improved = 0
    for seed in range(60):
        sizes = np.sort(np.random.default_rng(seed).integers(20, 61, 11))
        island = Island(sizes, 100, [0])
        initial_population = island.founders(4)
        optimum = optimal_bin_count(sizes.tolist(), 100)
        assert (
            island.lower_bound
            <= optimum
            == island.evolve(initial_population, 4, 90)[0].max() + 1
        )
        n_improved += initial_population[0].max() + 1 > optimum
    assert n_improved


def test_minimizes_sequence_count_when_best_fit_is_suboptimal(spark):
    sizes = [20, 30, 30, 30, 40, 50]
    assert Island(np.array(sizes), 100, [0]).founders(1)[0].max() + 1 == 3
    packed_df = pack_pieces(make_pieces(spark, sizes), 100)
    assert (
        len(set(values(packed_df, "sequence_id"))) == optimal_bin_count(sizes, 100) == 2
    )


def test_evolution_beats_best_fit_decreasing_and_stays_feasible():
    island = Island(AWKWARD_SIZES, 150, [0])
    initial_population = island.founders(4)
    best, *others = island.evolve(initial_population, 4, 300)
    assert island.lower_bound <= best.max() + 1 < initial_population[0].max() + 1
    for packing in (best, *others):
        loads = np.bincount(packing, AWKWARD_SIZES)
        assert loads.min() > 0 and loads.max() <= 150


@pytest.mark.parametrize(
    ("sizes", "bins"),
    [([5, 5, 5, 5], 2), ([6, 6, 6], 3), ([8, 8, 3], 3), ([10], 1), ([1], 1)],
)
def test_lower_bound_accounts_for_unusable_capacity(sizes, bins):
    assert lower_bound(np.array(sizes), 10) == bins


def test_packed_sequences_preserve_all_token_ids(spark):
    rows = [(n, prose(n, 1 + n % 40)) for n in range(150)]
    rows += [(None, "no id"), (200, None), (201, ""), (202, "twice"), (202, "twice")]
    rows += [(203, " a" * 63), (204, " a" * 64), (205, prose(0, 20_000))]
    pieces_df = tokenize_and_split(
        with_clashing_columns(make_documents(spark, rows)),
        TOKENIZER_DEFINITION,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, 64, EvolutionConfig(shard_pieces=300)).cache()
    sequences = dict(
        collect_in_order(assemble_sequences(packed_df), "sequence_id", "ids")
    )

    actual, expected = Counter(), Counter()
    for row in packed_df.collect():
        token_ids = unpacked(sequences[row.sequence_id])[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(token_ids)] += 1
    for doc_id, text in rows:
        token_ids = ids_of(text)
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            expected[
                doc_id,
                piece,
                max(end - 64, 0),
                tuple(token_ids[max(end - 64, 0) : end]),
            ] += 1
    packed_df.unpersist()
    assert actual == expected

    lengths = [len(unpacked(token_ids)) for token_ids in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(
        len(ids_of(text)) for _, text in rows
    )
    assert len(lengths) <= 1.01 * sum(lengths) / 64


def test_packing_is_independent_of_partitioning_and_beats_best_fit(spark):
    pieces_df = make_pieces(spark, AWKWARD_SIZES.tolist()).selectExpr(
        "*", "'x' AS offset", "1 AS row"
    )
    single_partition_rows, multi_partition_rows = (
        values(pack_pieces(pieces_df.repartition(n), 150)) for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    best_fit_bins = Island(AWKWARD_SIZES, 150, [0]).founders(1)[0].max() + 1
    assert (
        len({sequence_id for *_, sequence_id, _ in single_partition_rows})
        < best_fit_bins
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        pack_pieces(make_pieces(spark, [length]), 10)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(make_documents(spark, []), TOKENIZER_DEFINITION)
    ).isEmpty()
