"""Batched construction and search of one shard's Vamana graph (Subramanya et al., 2019).

The graph is built on unit vectors, for which one minus the inner product is half the squared
distance. ``edges`` holds one adjacency list per point, padded with ``NO_EDGE``.
"""

from __future__ import annotations

import numpy as np

NO_EDGE = -1

_BATCH_SIZE = 512
_NUM_ENTRY_POINTS = 64
# Small enough for the vectors of one search step to fit in the CPU cache.
_QUERIES_TOGETHER, _EXPANSIONS_PER_STEP = 64, 4
# A beam entry packs a score, a point id and an expanded flag, so a single sort orders the beam.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def edge_capacity(degree: int) -> int:
    """Return the maximum edges per point, including slack to avoid pruning after every insert."""
    return degree + degree // 2


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in growing batches. Points should be in random order.

    Beam search finds each point's candidate neighbours, which are pruned to at most ``degree``.
    Reverse edges are then added, and any point that exceeds its edge capacity is pruned again.
    """
    edges = np.full((len(points), edge_capacity(degree)), NO_EDGE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 2 + 1, _BATCH_SIZE), len(points)),
        )
        entry_points = np.arange(min(num_inserted, _NUM_ENTRY_POINTS))
        candidates = beam_search(
            points, edges, entry_points, points[new_ids], beam_width
        )
        edges[new_ids, :degree] = robust_prune(
            points, new_ids, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_ids, degree, alpha)
        num_inserted += len(new_ids)
    return edges


def find_entry_points(edges: np.ndarray) -> np.ndarray:
    """Return a mask of entry points: the first points inserted and any unreachable from them."""
    reachable = np.zeros(len(edges), bool)
    frontier = np.arange(min(len(edges), _NUM_ENTRY_POINTS))
    while len(frontier):
        reachable[frontier] = True
        targets = np.unique(edges[frontier])
        frontier = targets[(targets != NO_EDGE) & ~reachable[targets]]
    return ~reachable | (np.arange(len(edges)) < _NUM_ENTRY_POINTS)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` point ids by descending inner product.

    Queries run in lockstep: each step expands the best few unexpanded points in every beam, until
    none remain. Points that a query has already visited are not scored again.
    """
    if len(queries) > _QUERIES_TOGETHER:
        batches = np.array_split(queries, -(-len(queries) // _QUERIES_TOGETHER))
        return np.vstack(
            [
                beam_search(points, edges, entry_points, batch, beam_width)
                for batch in batches
            ]
        )

    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, NO_EDGE] = True
    visited, row_offsets = (
        visited.ravel(),
        np.arange(0, visited.size, visited.shape[1])[:, None],
    )
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    beams = _merge_beams(
        beams, _encode_beam_entries(queries @ points[entry_points].T, entry_points)
    )
    while not (beams & 1).all():
        discovered = []
        for _ in range(_EXPANSIONS_PER_STEP):
            next_slots = (beams & 1).argmin(axis=1)
            rows = np.flatnonzero(beams[np.arange(len(beams)), next_slots] & 1 == 0)
            beams[rows, next_slots[rows]] |= 1
            flat_indices = (
                row_offsets[rows]
                + edges[_decode_point_ids(beams[rows, next_slots[rows]])]
            ).ravel()
            discovered.append(flat_indices[~visited[flat_indices]])
            visited[discovered[-1]] = True
        rows, neighbours = np.divmod(
            np.sort(np.concatenate(discovered)), len(points) + 1
        )
        counts = np.bincount(rows, minlength=len(queries))
        is_candidate = np.arange(counts.max()) < counts[:, None]
        candidates = np.zeros(is_candidate.shape, np.int64)
        candidates[is_candidate] = neighbours
        scores = np.matvec(points.take(candidates, axis=0), queries)
        beams = _merge_beams(
            beams,
            np.where(
                is_candidate, _encode_beam_entries(scores, candidates), _EMPTY_ENTRY
            ),
        )
    return np.where(beams == _EMPTY_ENTRY, NO_EDGE, _decode_point_ids(beams))


def robust_prune(
    points: np.ndarray,
    source_ids: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most ``degree`` directionally diverse neighbours for each source point.

    Candidates are visited nearest first and dropped if a selected neighbour is ``alpha`` times
    closer to them than the source is. A first pass with a factor of 1 reserves slots for long edges.
    """
    distances = 1 - np.matvec(points[candidates], points[source_ids])
    distances[candidates == NO_EDGE] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, axis=1)
    distances = np.take_along_axis(distances, order, axis=1)
    candidate_vectors = points[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    is_selected = np.zeros(candidates.shape, bool)
    num_selected = np.zeros(len(source_ids), int)
    min_distances = np.full(candidates.shape, np.inf, np.float32)
    for factor in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            is_diverse = factor * min_distances[:, rank] > distances[:, rank]
            rows = np.flatnonzero(
                is_diverse & ~is_selected[:, rank] & (num_selected < degree)
            )
            is_selected[rows, rank] = True
            num_selected[rows] += 1
            min_distances[rows, rank:] = np.minimum(
                min_distances[rows, rank:], pairwise_distances[rows, rank, rank:]
            )
    return _compact_edges(np.where(is_selected, candidates, NO_EDGE), degree)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    rows, columns = np.nonzero(edges[new_ids] != NO_EDGE)
    sources = new_ids[rows]
    targets = edges[new_ids[rows], columns]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    capacity = edges.shape[1]
    # A target of many new points receives its reverse edges in rounds of at most ``degree``.
    rounds, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    for round_index in range(rounds.max(initial=-1) + 1):
        in_round = rounds == round_index
        updated_ids, target_rows = np.unique(targets[in_round], return_inverse=True)
        reverse_edges = np.full((len(updated_ids), degree), NO_EDGE, np.int32)
        reverse_edges[target_rows, slots[in_round]] = sources[in_round]
        merged = _compact_edges(
            np.hstack([edges[updated_ids], reverse_edges]), capacity + degree
        )
        overflow_rows = np.flatnonzero(merged[:, capacity] != NO_EDGE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows = overflow_rows[start : start + _BATCH_SIZE]
            pruned = robust_prune(
                points, updated_ids[rows], merged[rows], degree, alpha
            )
            merged[rows] = _compact_edges(pruned, capacity + degree)
        edges[updated_ids] = merged[:, :capacity]


def _compact_edges(edges: np.ndarray, width: int) -> np.ndarray:
    """Left-align each row's edges and pad with ``NO_EDGE`` to ``width`` columns."""
    is_edge = edges != NO_EDGE
    packed = np.full((len(edges), width), NO_EDGE, np.int32)
    packed[np.arange(width) < is_edge.sum(axis=1)[:, None]] = edges[is_edge]
    return packed


def _encode_beam_entries(scores: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    # Float bit patterns sort as signed integers once the non-sign bits of negatives are flipped.
    bits = np.negative(scores, dtype=np.float32).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | point_ids << 1


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _merge_beams(beams: np.ndarray, new_entries: np.ndarray) -> np.ndarray:
    return np.sort(np.hstack([beams, new_entries]), axis=1)[:, : beams.shape[1]]
