"""Find near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash LSH generates candidate pairs, which are verified against the full n-gram hash sets. Pairs
are never materialized as rows. Texts that share buckets are grouped into blocks, and each text is
shuffled once per block containing a candidate, regardless of how many candidates it contains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    mix_hashes,
    slice_text_batches,
)
from channelmart.llm.columns import text_or_empty
from channelmart.llm.links import (
    LinkAccumulator,
    label_components,
    distinct_nodes,
    link_classes,
    compare_tiles,
)
from channelmart.operators.skew import join_lookup
from channelmart.session import configure, materialize

# Up to this many blocks, self-joining a group is cheaper than a second pass over the texts.
_MAX_SINGLE_PASS_BLOCKS = 8
_NGRAMS_PER_PRODUCT = 2048
_TYPICAL_NGRAMS_PER_TEXT = 512
_SIGNATURE_SCHEMA = """
    row struct<doc_id: bigint, text_hash: bigint>, digest binary, size bigint, bands array<bigint>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings: n-gram size, Jaccard threshold and target recall at that threshold."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_join(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 1024,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if their Jaccard similarity meets the threshold. ``n_links`` is the number
    of other rows linked to a row, and ``class_id`` is the smallest id in its connected component.
    Texts are lowercased and split on whitespace. A text with too few words forms a single n-gram.
    Null and blank texts are duplicates of each other, as are identical rows. Rows with a null id
    can be linked but never supply the ``class_id``. Extra columns are ignored, and empty input
    produces an empty result.

    A block holds about ``block_texts`` texts, fewer if they are long. This does not affect results.
    """
    clusters = _find_duplicate_classes(documents, config, block_texts, every_link=True)
    return clusters.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated. Link counts are not
    needed, so the cost of a large near-duplicate cluster is linear in its size.
    """
    clusters = _find_duplicate_classes(documents, config, block_texts, every_link=False)
    row_counts = clusters.groupBy("component", "content.row").count()
    sort_key = F.struct(F.col("row.doc_id").isNull(), "row", "count")
    representatives = row_counts.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    retained_keys = materialize(representatives.select("first.row", "first.count"))

    keyed = documents.select(_row_key(), F.struct("*").alias("document"))
    deduplicated = keyed.join(retained_keys, "row", "semi")
    if not retained_keys.filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["row"])
    return deduplicated.select("document.*")


def _row_key() -> Column:
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias(
        "row"
    )


def _find_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig,
    block_texts: int,
    *,
    every_link: bool,
) -> DataFrame:
    configure(documents.sparkSession)
    hasher = _MinHasher(config)
    texts = documents.select(_row_key(), text_or_empty())
    rows = materialize(texts.mapInArrow(hasher.sign, _SIGNATURE_SCHEMA)).select(
        F.col("row.doc_id").alias("id"),
        "digest",
        F.struct("row", "size", "bands").alias("content"),
    )
    nodes = distinct_nodes(rows)
    assignments, split_groups = _in_blocks(nodes, block_texts)

    def verify(candidate_blocks: DataFrame) -> DataFrame:
        other_blocks = F.collect_set("other_block").alias("other_blocks")
        routes = candidate_blocks.groupBy("node", "block").agg(other_blocks)
        routes = materialize(
            routes.join(nodes.select("node", "row", "copies", "bands"), "node")
        )
        candidates = texts.join(routes.select("row"), "row", "semi").dropDuplicates(
            ["row"]
        )
        replicated = candidates.join(routes, "row").withColumn(
            "other_block", F.explode("other_blocks")
        )
        return compare_tiles(replicated.drop("row", "other_blocks"), hasher.verify)

    if (
        every_link
        or split_groups.filter(F.col("blocks") > _MAX_SINGLE_PASS_BLOCKS).isEmpty()
    ):
        return link_classes(rows, nodes, verify(_meetings(assignments, assignments)))
    return link_classes(rows, nodes, _spanning_links(assignments, verify))


def _in_blocks(nodes: DataFrame, block_texts: int) -> tuple[DataFrame, DataFrame]:
    """Assign nodes that share an LSH bucket to blocks.

    Nodes are grouped by anchor, the smallest node in any of their buckets, and each group is
    hash-partitioned into blocks according to its size. Returns the (``node``, ``block``,
    ``bucket``) assignments and the number of ``blocks`` for each group that was split.
    """
    weight = F.greatest(F.lit(1), F.col("size") / _TYPICAL_NGRAMS_PER_TEXT).alias(
        "weight"
    )
    entries = nodes.select("node", weight, F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n")
    )
    collisions = materialize(
        join_lookup(entries, buckets.filter("n > 1").drop("n"), ["bucket"])
    )

    anchored = materialize(
        collisions.groupBy("node", "weight").agg(
            F.min("anchor").alias("anchor"), F.collect_list("bucket").alias("buckets")
        )
    )
    split_groups = anchored.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / block_texts).alias("blocks")
    )
    split_groups = materialize(split_groups.filter("blocks > 1"))
    salt = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    assignments = anchored.join(split_groups, "anchor", "left").select(
        "node",
        F.xxhash64("anchor", salt).alias("block"),
        F.explode("buckets").alias("bucket"),
    )
    return assignments, split_groups


def _meetings(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each probe node with every ``other_block`` where a different node shares its bucket."""
    node_bounds = [F.min("node").alias("first_host"), F.max("node").alias("last_host")]
    bucket_blocks = targets.groupBy("bucket", F.col("block").alias("other_block")).agg(
        *node_bounds
    )
    matched = join_lookup(probes, bucket_blocks, ["bucket"])
    return matched.filter("first_host != node OR last_host != node").select(
        "node", "block", "other_block"
    )


def _spanning_links(
    assignments: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find enough links to recover the connected components without self-joining large groups.

    The first pass compares every node in a bucket with the bucket's largest block, which merges
    most of a group into one component. The second pass compares only the nodes outside the
    bucket's largest component with the rest of the bucket.
    """

    def verify_against_all(subset: DataFrame) -> DataFrame:
        return verify(
            _meetings(subset, assignments).union(_meetings(assignments, subset))
        )

    def get_bucket_mode(df: DataFrame, column: str) -> DataFrame:
        counts = df.groupBy("bucket", column).count()
        return counts.groupBy("bucket").agg(F.max_by(column, "count").alias(column))

    seed_nodes = join_lookup(
        assignments, get_bucket_mode(assignments, "block"), ["bucket", "block"], "semi"
    )
    initial_links = verify_against_all(seed_nodes)
    labelled = assignments.join(label_components(initial_links), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    remaining = join_lookup(
        labelled,
        get_bucket_mode(labelled, "component"),
        ["bucket", "component"],
        "anti",
    )
    return initial_links.union(verify_against_all(remaining))


class _MinHasher:
    def __init__(self, config: SimilarityConfig):
        self._similarity = config
        shape = config.banding()
        rng = np.random.default_rng(config.seed)
        self._multipliers = rng.integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's signature: its n-gram set digest, set size and LSH band hashes."""
        for batch in slice_text_batches(batches):
            ngram_sets = self._sets(batch["text"])
            bands = self._bands(ngram_sets)
            offsets = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
            signatures = {
                "row": batch["row"],
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets]
                ),
                "size": pa.array([len(ngrams) for ngrams in ngram_sets]),
                "bands": pa.ListArray.from_arrays(offsets, bands.ravel()),
            }
            yield pa.record_batch(signatures)

    def verify(self, tile: pa.Table, accumulator: LinkAccumulator) -> None:
        """Record a link for each pair in a tile that shares a band and meets the threshold."""
        block = tile["block"].to_numpy()
        other_block = tile["other_block"].to_numpy()
        left = np.flatnonzero(block <= other_block)
        right = np.flatnonzero(block >= other_block)
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        is_candidate = np.zeros((len(left), len(right)), bool)
        for left_band, right_band in zip(bands[left].T, bands[right].T):
            is_candidate |= left_band[:, None] == right_band
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if block[0] == other_block[0] else is_candidate
        )

        ngram_sets = self._sets(tile["text"].combine_chunks())
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        overlaps = _count_shared_ngrams(ngram_sets, left, right)[left_idx, right_idx]
        left_idx = left[left_idx]
        right_idx = right[right_idx]
        is_similar = (
            overlaps / (sizes[left_idx] + sizes[right_idx] - overlaps)
            >= self._similarity.threshold
        )
        accumulator.add(left_idx[is_similar], right_idx[is_similar])

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = EncodedWords(texts)
        return words.ngram_sets(words.hashes(), self._similarity.words)

    def _bands(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        padded_sets = [
            ngrams if len(ngrams) else np.zeros(1, np.uint64) for ngrams in ngram_sets
        ]
        starts = sizes_to_offsets([len(ngrams) for ngrams in padded_sets])[:-1]
        ngrams = np.concatenate(padded_sets).astype(np.uint32)
        permuted = np.empty_like(ngrams)
        bands = np.tile(
            np.arange(len(self._multipliers), dtype=np.uint64), (len(ngram_sets), 1)
        )
        for band, multipliers in zip(bands.T, self._multipliers):
            for multiplier in multipliers:
                np.multiply(ngrams, multiplier, out=permuted)
                band[:] = mix_hashes(band + np.minimum.reduceat(permuted, starts))
        return bands.view(np.int64)


def _count_shared_ngrams(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` n-gram sets.

    Computed as a product of binary incidence matrices, one chunk of columns at a time. Only
    n-grams that occur more than once are included, so a set's overlap with itself may be too low.
    """
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    set_ids = np.repeat(np.arange(len(ngram_sets)), list(map(len, ngram_sets)))[order]
    is_repeat = np.concatenate([[False], ngrams[1:] == ngrams[:-1], [False]])[
        : len(ngrams) + 1
    ]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)))
    num_chunks = math.ceil((columns.max(initial=-1) + 1) / _NGRAMS_PER_PRODUCT)
    bounds = np.searchsorted(columns, np.arange(num_chunks + 1) * _NGRAMS_PER_PRODUCT)
    for start, end in pairwise(bounds):
        chunk_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(ngram_sets), chunk_columns[-1] + 1), np.float32)
        incidence[set_ids[start:end], chunk_columns] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
