"""Approximate nearest neighbour search by inner product over sharded, robust-pruned graphs.

Vectors are hash-partitioned by id into shards of bounded size, so neither labels nor duplicate
vectors cause skew. Each shard and query block is stored once. A task searches a range of shards
for a query block and keeps only a running top-k, which avoids shuffling the index or the per-shard
hits. The graph is only used for candidate generation; scores are exact.

Edges connect vectors with similar directions and are traversed by inner product. High-norm vectors
dominate most results, so vectors are grouped into bands whose norms are within a factor of two.
Each band has its own subgraph, so low-norm vectors cannot block the path to high-norm ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.blocks import BlockStore
from channelmart.llm.pruned_graph import (
    NO_EDGE,
    beam_search,
    build_graph,
    edge_capacity,
    find_entry_points,
)
from channelmart.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    to_lists,
    to_matrix,
    normalize_rows,
)
from channelmart.operators.ordering import top_per_group
from channelmart.session import materialize, get_shuffle_partitions

_QUERIES_PER_BLOCK = 8192
# Limits the work recomputed when a task fails.
_SHARDS_PER_TASK = 128
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})

# Maps (shard rows, shard vectors, query vectors) to the candidate row indices for each query.
CandidateGenerator = Callable[[pa.Table, np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: shard size limits, degree, beam width and pruning factor."""

    shard_vectors: int = 65_536
    degree: int = 32
    beam: int = 64
    alpha: float = 1.2
    seed: int = 0
    shard_bytes: int = 64 * 2**20

    def shards(self, count: int, dim: int) -> int:
        """Return the number of shards for ``count`` vectors of dimension ``dim``.

        More shards increase build parallelism, but every query must search all of them. Shard
        count and size therefore both grow with the square root of ``count``, until a shard reaches
        ``shard_vectors`` vectors or ``shard_bytes`` of double-precision data.
        """
        max_shard_size = max(min(self.shard_vectors, self.shard_bytes // (8 * dim)), 1)
        return max(
            math.ceil(math.sqrt(count / 1024)), math.ceil(count / max_shard_size), 1
        )


def build_index(
    embeddings: DataFrame, config: GraphConfig = GraphConfig()
) -> DataFrame:
    """Index all valid vectors, returning a plain table that can be saved and searched later.

    The columns are ``shard``, ``vec_id``, ``embedding``, ``point`` (the vector's node in the shard
    graph), and that node's ``edges`` and ``is_entry`` flag. Identical vectors share a node.

    Null, empty and zero vectors are dropped, as are those with a null or non-finite component or a
    null id. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. Extra columns are ignored, and empty input produces an empty index.
    """
    vectors = _filter_valid_vectors(embeddings)
    count, dim = get_count_and_dimension(vectors)
    num_shards = config.shards(count, dim)

    def index_shard(rows: pa.Table) -> pa.Table:
        matrix = to_matrix(rows["embedding"], dim)
        unique_vectors, point_ids = np.unique(matrix, axis=0, return_inverse=True)
        edges, is_entry = _build_graph(unique_vectors, config)
        return (
            rows.append_column("point", pa.array(point_ids, pa.int32()))
            .append_column(
                "edges", to_lists(edges[point_ids], edges[point_ids] != NO_EDGE)
            )
            .append_column("is_entry", pa.array(is_entry[point_ids]))
        )

    sharded = _deduplicate_by_id(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    schema = f"""
        vec_id bigint, embedding array<{element_type}>, shard int,
        point int, edges array<int>, is_entry boolean
    """
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    return materialize(by_shard.applyInArrow(index_shard, schema))


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, beam_width: int = 128
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    ``queries`` needs ``vec_id`` and ``embedding`` and is cleaned as in ``build_index``. The output
    has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner
    product. Ties are broken by smallest id, and a query never matches its own id. A larger
    ``beam_width`` improves recall.
    """

    def get_graph_candidates(
        rows: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> list[np.ndarray]:
        row_counts = np.bincount(rows["point"].to_numpy())
        offsets = np.cumsum(row_counts) - row_counts
        edge_lists = rows["edges"].take(offsets).combine_chunks()
        edges = to_matrix(
            edge_lists, np.diff(edge_lists.offsets).max(initial=1), NO_EDGE
        )
        entry_points = np.flatnonzero(rows["is_entry"].to_numpy()[offsets])
        points = (vectors[offsets] / np.abs(vectors).max()).astype(np.float32)
        unit_queries = normalize_rows(query_vectors).astype(np.float32)
        neighbours = beam_search(
            points, edges, entry_points, unit_queries, max(beam_width, k + 1)
        )
        # Duplicates tie, so only their k smallest ids can rank. Take one extra for a self-match.
        limits = np.minimum(row_counts, k + 1)
        return [
            _concat_ranges(offsets[ids], limits[ids])
            for ids in (row[row != NO_EDGE] for row in neighbours)
        ]

    return _search_index(index, queries, k, get_graph_candidates)


def exact_search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by brute force, as ground truth for ``search``."""

    def get_all_candidates(
        rows: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> list[np.ndarray]:
        return [np.arange(len(rows))] * len(query_vectors)

    return _search_index(index, queries, k, get_all_candidates)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _search_index(
    index: DataFrame, queries: DataFrame, k: int, get_candidates: CandidateGenerator
) -> DataFrame:
    queries = _filter_valid_vectors(queries)
    num_queries, query_dim = get_count_and_dimension(queries)
    last_shard, index_dim = index.agg(
        F.max("shard"), F.max(F.size("embedding"))
    ).first()
    num_shards = (last_shard or 0) + 1
    dim = max(query_dim, index_dim or 1)
    num_blocks = max(math.ceil(num_queries / _QUERIES_PER_BLOCK), 1)
    query_blocks = _deduplicate_by_id(queries).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_store = BlockStore.store(
        query_blocks.repartitionById(num_blocks, "block"), "block"
    )
    index_store = BlockStore.store(index, "shard")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            divmod(pair_id, num_shards)
            for batch in batches
            for pair_id in batch["id"].to_pylist()
        )
        for block, block_pairs in groupby(pairs, itemgetter(0)):
            query_rows = query_store.read(block).sort_by("vec_id")
            top_hits = _HITS.empty_table()
            for _, shard in block_pairs:
                shard_hits = _search_shard(
                    index_store.read(shard), query_rows, dim, k, get_candidates
                )
                top_hits = _top_k_hits(pa.concat_tables([top_hits, shard_hits]), k)
            yield from top_hits.to_batches()

    num_pairs = num_blocks * num_shards
    num_tasks = max(
        min(get_shuffle_partitions(index), num_pairs),
        math.ceil(num_pairs / _SHARDS_PER_TASK),
    )
    hits = index.sparkSession.range(num_pairs, numPartitions=num_tasks).mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score double"
    )
    ranked = top_per_group(
        hits, ["query_id"], [F.desc("score"), "vec_id"], k, rank_as="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    rows: pa.Table,
    query_rows: pa.Table,
    dim: int,
    k: int,
    get_candidates: CandidateGenerator,
) -> pa.Table:
    """Score one shard's candidates and return the top ``k`` hits for each query."""
    if not (len(rows) and len(query_rows)):
        return _HITS.empty_table()
    rows = rows.sort_by([("point", "ascending"), ("vec_id", "ascending")])
    ids = rows["vec_id"].to_numpy()
    query_ids = query_rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["embedding"], dim)
    query_vectors = to_matrix(query_rows["embedding"], dim)
    hits = []
    for query_id, query, candidates in zip(
        query_ids, query_vectors, get_candidates(rows, vectors, query_vectors)
    ):
        eligible = candidates[ids[candidates] != query_id]
        scores = (vectors[eligible] * query).sum(axis=1)
        top_k = np.lexsort((ids[eligible], -scores))[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[eligible[top_k]], scores[top_k])
        )
    return pa.table([np.concatenate(column) for column in zip(*hits)], schema=_HITS)


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = hits.sort_by(sort_keys)
    query_ids = hits["query_id"].to_numpy()
    return hits.filter(np.arange(len(hits)) - query_ids.searchsorted(query_ids) < k)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid_vector())


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _build_graph(
    vectors: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build the adjacency lists and entry point mask for a shard's distinct vectors."""
    unit_vectors = normalize_rows(vectors)
    log_norms = np.log2(np.vecdot(vectors, unit_vectors))
    bands = np.floor(log_norms.max() - log_norms)
    edges = np.full((len(vectors), edge_capacity(config.degree)), NO_EDGE, np.int32)
    is_entry = np.zeros(len(vectors), bool)
    for band in np.unique(bands):
        members = np.random.default_rng(config.seed).permutation(
            np.flatnonzero(bands == band)
        )
        points = unit_vectors[members].astype(np.float32)
        local_edges = build_graph(points, config.degree, config.beam, config.alpha)
        edges[members] = np.where(local_edges == NO_EDGE, NO_EDGE, members[local_edges])
        is_entry[members] = find_entry_points(local_edges)
    return edges, is_entry


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
