"""Find each channel's closest competitors by the Jaccard similarity of their priced products.

An all-pairs comparison of a popular product's sellers would be quadratic. Similar product sets
must have similar sizes, so each product's sellers are sorted by set size, with identical sets
adjacent, and paired only within a sliding window. Frequent candidate pairs are then scored exactly.

To estimate the missed similarity, a sample of the channels whose results could still improve is
searched exhaustively. Unless the upper bound on that estimate is small, all such channels are. The
exhaustive search counts shared products within each task, one pair of blocks at a time, so only
product sets and the top pairs are shuffled.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.operators.ordering import OrderedGroups, top_per_group
from channelmart.operators.skew import join_lookup
from channelmart.session import (
    materialize,
    pickle_module_by_value,
    get_shuffle_partitions,
)

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)

_PAIR = ["channel_name", "size", "neighbour", "neighbour_size"]
# Each task holds two blocks of product sets in memory.
_OFFERS_PER_BLOCK = 2_000_000


def similar_channels(
    quotes: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.1,
    *,
    recall: float = 0.9,
    audited_channels: int = 192,
    reach: int = 16,
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours per channel.

    ``shared_products`` and ``similarity`` are exact. With high confidence, the total similarity is
    at least ``recall`` times the optimal total.
    """

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return materialize(
            _top_neighbours(pairs.filter(F.col("similarity") >= min_similarity), limit)
        )

    offers = materialize(quotes.select("channel_name", "product").distinct())
    num_blocks = _choose_block_count(offers)
    product_sets = materialize(_ranges(offers))
    offers = offers.join(
        product_sets.select("channel_name", "size", "digest"), "channel_name"
    )
    sellers = OrderedGroups(offers, ["product"], ["size", "digest", "channel_name"])
    channels = product_sets.filter(
        F.isnotnull("channel_name") & (F.col("ceiling") >= min_similarity)
    )

    def search_exhaustively(subset: DataFrame, num_query_blocks: int) -> DataFrame:
        queries = subset.withColumn(
            "floor", F.greatest("weakest", F.lit(min_similarity))
        )
        return select_nearest(
            _search_blocks(queries, num_query_blocks, channels, num_blocks, limit)
        )

    candidates = _score_shared_products(_meetings(sellers, offers, channels, reach))
    matches = select_nearest(
        _score_pairs_exactly(_top_neighbours(candidates, limit + reach), channels)
    )
    improvable = materialize(_find_improvable_channels(channels, matches, limit, reach))

    if num_improvable := improvable.count():
        sample_order = F.xxhash64("channel_name", F.lit(reach))
        sample = improvable.orderBy(sample_order).limit(audited_channels)
        max_missed = _missed_similarity_upper_bound(
            sample, search_exhaustively(sample, 1), num_improvable, limit
        )
        total_similarity = matches.agg(F.sum("similarity")).first()[0] or 0.0
        log.info(
            "a reach of %d finds %.2f and lacks at most %.2f",
            reach,
            total_similarity,
            max_missed,
        )
        if total_similarity < recall * (total_similarity + max_missed) - 1e-9:
            optimal_matches = matches.join(improvable, "channel_name", "anti")
            matches = optimal_matches.unionByName(
                search_exhaustively(improvable, num_blocks)
            )
    return matches.select("channel_name", "neighbour", "shared_products", "similarity")


def _ranges(offers: DataFrame) -> DataFrame:
    """Build each channel's product set.

    ``most_sellers`` is the highest seller count among its ``products``, and ``ceiling`` is an
    upper bound on its similarity to any other channel.
    """
    seller_counts = offers.groupBy("product").agg(F.count("*").alias("sellers"))
    return (
        join_lookup(offers, seller_counts, ["product"])
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("size"),
            # Skip single-seller products, which cannot appear in an intersection.
            F.sort_array(
                F.collect_list(F.expr("if(sellers > 1, product, NULL)"))
            ).alias("products"),
            F.max("sellers").alias("most_sellers"),
        )
        .withColumns(
            {
                "digest": F.xxhash64("products"),
                "ceiling": F.size("products") / F.col("size"),
            }
        )
    )


def _meetings(
    sellers: OrderedGroups, offers: DataFrame, asking: DataFrame, reach: int
) -> DataFrame:
    """Generate candidate pairs for the query channels in ``asking``.

    For each product, emit a row for every other seller within ``reach`` rows in the sort order.
    """
    seller = F.struct(
        F.col("channel_name").alias("neighbour"), F.col("size").alias("neighbour_size")
    )
    with_neighbours = sellers.annotate(
        offers,
        lambda window: {
            "near": F.collect_list(seller).over(window.rowsBetween(-reach, reach))
        },
        reach=reach,
    )
    # Repartition before exploding so that one shuffle serves both counting and ranking the pairs.
    by_channel = with_neighbours.repartition(
        get_shuffle_partitions(offers), "channel_name"
    )
    candidates = by_channel.join(asking, "channel_name", "semi").select(
        "channel_name", "size", F.inline("near")
    )
    return candidates.filter("channel_name != neighbour")


def _score_pairs_exactly(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the exact shared product count and Jaccard similarity of each pair."""
    product_sets = channels.select("channel_name", "products")
    joined = pairs.join(product_sets, "channel_name").join(
        product_sets.toDF("neighbour", "theirs"), "neighbour"
    )
    shared_count = F.size(F.array_intersect("products", "theirs")).cast("bigint")
    return _with_similarity(
        joined.select(*_PAIR, shared_count.alias("shared_products"))
    )


def _find_improvable_channels(
    channels: DataFrame, matches: DataFrame, limit: int, reach: int
) -> DataFrame:
    """Return the channels for which the windowed search may have missed better neighbours.

    ``mass`` is the total similarity of a channel's current matches.
    """
    kth_similarity = F.when(F.count("*") == limit, F.min("similarity")).alias("weakest")
    stats = matches.groupBy("channel_name").agg(
        F.sum("similarity").alias("mass"), kth_similarity
    )
    return (
        channels.select("channel_name", "size", "products", "most_sellers", "ceiling")
        .join(stats, "channel_name", "left")
        .fillna(0.0)
        .filter(
            (F.col("most_sellers") > reach + 1) & (F.col("weakest") < F.col("ceiling"))
        )
    )


def _missed_similarity_upper_bound(
    sample: DataFrame, exact_matches: DataFrame, num_improvable: int, limit: int
) -> float:
    """Return an upper confidence bound on the total similarity missed by improvable channels.

    The bound adds two standard errors to the sample mean, plus an allowance for channels that
    missed all their neighbours but are too rare to appear in the sample (the rule of three).
    """
    optimal_totals = exact_matches.groupBy("channel_name").agg(
        F.sum("similarity").alias("best")
    )
    gain = F.zeroifnull("best") - F.col("mass")
    joined = sample.join(optimal_totals, "channel_name", "left")
    sample_size, mean, stddev = joined.agg(
        F.count("*"), F.avg(gain), F.stddev_pop(gain)
    ).first()
    if not sample_size:
        return 0.0
    error_margin = 2 * stddev / math.sqrt(sample_size) + 3 * limit / sample_size
    return num_improvable * mean + (num_improvable - sample_size) * error_margin


def _choose_block_count(offers: DataFrame) -> int:
    """Return the smallest block count that uses every core and fits in memory.

    Each additional block increases the shuffle size.
    """
    cores = offers.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(math.sqrt(2 * cores), offers.count() / _OFFERS_PER_BLOCK))


def _search_blocks(
    asking: DataFrame,
    num_query_blocks: int,
    channels: DataFrame,
    num_blocks: int,
    limit: int,
) -> DataFrame:
    """Find the top neighbours in every candidate block for each query channel in ``asking``.

    A query channel's ``floor`` is its minimum similarity threshold.
    """

    def assign_block(count: int) -> Column:
        return F.pmod(F.hash("channel_name"), F.lit(count))

    def explode_blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cols = ["channel_name", "size", "products"]
    queries = asking.select(
        *cols,
        "floor",
        assign_block(num_query_blocks).alias("y"),
        explode_blocks(num_blocks).alias("x"),
    )
    candidates = channels.select(
        *cols,
        explode_blocks(num_query_blocks).alias("y"),
        assign_block(num_blocks).alias("x"),
    )
    tiles = queries.unionByName(candidates, allowMissingColumns=True).select(
        *cols, "floor", (F.col("y") * num_blocks + F.col("x")).alias("tile")
    )
    schema_template = channels.select(
        "channel_name", "size", "channel_name", "size", "size"
    )
    schema = schema_template.toDF(*_PAIR, "shared_products").schema.toNullable()
    by_tile = tiles.repartitionById(num_query_blocks * num_blocks, "tile").groupBy(
        "tile"
    )
    return _with_similarity(
        by_tile.applyInArrow(lambda tile: _top_neighbours_in_tile(tile, limit), schema)
    )


def _top_neighbours_in_tile(tile: pa.Table, limit: int) -> pa.Table:
    """Match each query channel (non-null ``floor``) to its top candidates (null ``floor``)."""
    tile = tile.sort_by("channel_name")  # Break ties by channel name.
    names = tile["channel_name"].combine_chunks()
    product_sets = tile["products"].combine_chunks()
    sizes = tile["size"].to_numpy()
    thresholds = tile["floor"].to_numpy()
    channel_ids = names.dictionary_encode().indices.to_numpy()
    product_ids = product_sets.flatten().dictionary_encode().indices.to_numpy()
    parent_rows = pc.list_parent_indices(product_sets).to_numpy().astype(np.int32)
    offer_offsets = np.searchsorted(parent_rows, np.arange(len(tile) + 1))

    candidate_offers = np.flatnonzero(np.isnan(thresholds)[parent_rows])
    candidate_offers = candidate_offers[
        np.argsort(product_ids[candidate_offers], kind="stable")
    ]
    sellers = parent_rows[candidate_offers]
    seller_offsets = np.searchsorted(
        product_ids[candidate_offers], np.arange(product_ids.max(initial=0) + 2)
    )

    query_rows = np.flatnonzero(~np.isnan(thresholds))
    neighbours, counts = np.zeros((2, len(query_rows), min(limit, len(tile))), np.int64)
    for i, row in enumerate(query_rows):
        query_products = product_ids[offer_offsets[row] : offer_offsets[row + 1]]
        spans = zip(
            seller_offsets[query_products].tolist(),
            seller_offsets[query_products + 1].tolist(),
            strict=True,
        )
        cooccurrences = np.concatenate(
            [sellers[:0], *(sellers[start:end] for start, end in spans)]
        )
        candidates, shared_counts = np.unique(cooccurrences, return_counts=True)
        similarity = shared_counts / (sizes[row] + sizes[candidates] - shared_counts)
        eligible = np.flatnonzero(similarity >= thresholds[row])
        eligible = eligible[channel_ids[candidates[eligible]] != channel_ids[row]]
        top = eligible[np.argsort(-similarity[eligible], kind="stable")[:limit]]
        neighbours[i, : len(top)], counts[i, : len(top)] = (
            candidates[top],
            shared_counts[top],
        )

    match_indices = counts.nonzero()
    left = query_rows[match_indices[0]]
    right = neighbours[match_indices]
    pairs = [
        names.take(left),
        sizes[left],
        names.take(right),
        sizes[right],
        counts[match_indices],
    ]
    return pa.table(pairs, [*_PAIR, "shared_products"])


def _score_shared_products(cooccurrences: DataFrame) -> DataFrame:
    """Score candidate pairs from one input row per observed shared product."""
    return _with_similarity(
        cooccurrences.groupBy(*_PAIR).agg(F.count("*").alias("shared_products"))
    )


def _with_similarity(pairs: DataFrame) -> DataFrame:
    shared_count = F.col("shared_products")
    return pairs.withColumn(
        "similarity",
        shared_count / (F.col("size") + F.col("neighbour_size") - shared_count),
    )


def _top_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        pairs, ["channel_name"], [F.desc("similarity"), "neighbour"], limit
    )
