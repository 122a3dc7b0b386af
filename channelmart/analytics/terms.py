"""Term analytics: weekly trends, TF-IDF, co-occurrence and spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmart.functions.text import distinct_terms, within_one_edit
from channelmart.functions.times import utc_day
from channelmart.operators.ordering import top_per_group, with_position
from channelmart.operators.reports import mention_counts
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize, get_shuffle_partitions

_LONG_WORD_LENGTH = 64


def trending_terms(posts: DataFrame, limit: int = 10, min_posts: int = 3) -> DataFrame:
    """Return each week's top terms by week-over-week growth in post count."""
    weekly = (
        posts.withColumn("week_start", F.trunc(utc_day("message_date"), "week"))
        .select(
            "week_start", F.explode(distinct_terms(F.col("message_text"))).alias("term")
        )
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("posts"))
    )
    prev_week = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current = F.col("posts")
    previous = F.col("previous_posts")
    trending = (
        weekly.withColumn(
            "previous_posts", F.coalesce(F.sum(current).over(prev_week), F.lit(0))
        )
        .filter((current >= min_posts) & (current > previous))
        .withColumn("growth", (current + 1) / (previous + 1))
    )
    order = [F.desc("growth"), F.desc("posts"), "term"]
    return top_per_group(trending, ["week_start"], order, limit, "term_rank").select(
        "week_start", "term_rank", "term", "posts", "previous_posts", "growth"
    )


def channel_distinctive_terms(posts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each channel's top terms by TF-IDF, treating each channel as one document."""
    term_freqs = materialize(mention_counts(posts, "channel_name"))
    num_docs = term_freqs.select("channel_name").distinct().count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("channel_count"))
    stats = join_lookup(
        term_freqs, doc_freqs.filter(F.col("channel_count") < num_docs), ["term"]
    )
    tf_idf = F.col("mention_count") * F.log(num_docs / F.col("channel_count"))
    order = [F.round("score", 6).desc(), "term"]
    scored = stats.withColumn("score", tf_idf)
    top_terms = top_per_group(scored, ["channel_name"], order, limit, "term_rank")
    return top_terms.select(
        "channel_name", "term_rank", "term", "mention_count", "channel_count", "score"
    )


def term_pairs(
    posts: DataFrame, min_posts: int = 10, min_lift: int = 2, tile: int = 256
) -> DataFrame:
    """Find term pairs that co-occur in at least ``min_posts`` posts with lift >= ``min_lift``.

    Candidates are pruned early, but the result is exact. Posts with identical term sets are
    deduplicated into one weighted basket. Terms in fewer than ``min_posts`` posts, or in more than
    1 / ``min_lift`` of all posts, cannot qualify and are removed before pairs are generated.

    String arrays are expensive to shuffle, so baskets are encoded first as a single string and
    then as alphabetically ordered term IDs. Only the frequent pairs are decoded back to terms.
    """
    key = F.array_join(F.sort_array(distinct_terms(F.col("message_text"))), " ").alias(
        "line"
    )
    term_sets = posts.groupBy(key).agg(F.count("*").alias("weight"))
    baskets = term_sets.select(
        "weight", F.split(F.nullif("line", F.lit("")), " ").alias("terms")
    )
    baskets = materialize(baskets.withColumn("basket", F.monotonically_increasing_id()))
    total_posts = (
        baskets.filter(F.size("terms") > 0).agg(F.sum("weight")).first()[0] or 0
    )

    basket_terms = baskets.select("basket", "weight", F.explode("terms").alias("term"))
    doc_freqs = basket_terms.groupBy("term").agg(F.sum("weight").alias("posts"))
    vocabulary = doc_freqs.filter(
        F.col("posts").between(min_posts, total_posts // min_lift)
    )
    vocabulary = with_position(vocabulary, ["term"], "number")
    pruned_baskets = (
        basket_terms.join(vocabulary, "term")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("number")).alias("terms"))
    )

    pairs = (
        _frequent_pairs(
            materialize(pruned_baskets.filter(F.size("terms") > 1)), min_posts, tile
        )
        .toDF("number_a", "number_b", "posts_both")
        .join(vocabulary.toDF("term_a", "posts_a", "number_a"), "number_a")
        .join(vocabulary.toDF("term_b", "posts_b", "number_b"), "number_b")
    )
    observed = F.col("posts_both").cast("decimal(18,0)") * total_posts
    expected = F.col("posts_a").cast("decimal(18,0)") * F.col("posts_b").cast(
        "decimal(18,0)"
    )
    lift = observed.cast("double") / expected.cast("double")
    return pairs.filter(observed >= min_lift * expected).select(
        "term_a", "term_b", "posts_a", "posts_b", "posts_both", lift.alias("lift")
    )


def _frequent_pairs(baskets: DataFrame, min_posts: int, tile: int) -> DataFrame:
    """Return the term pairs found in at least ``min_posts`` posts, with their support counts.

    The largest baskets skip pair generation as long as their total weight is below ``min_posts``.
    Any frequent pair must also occur in another basket, so their weights can be added by lookup.
    """
    largest_baskets = baskets.filter(F.size("terms") > tile).orderBy(
        F.size("terms").desc()
    )
    skipped_ids, skipped_posts = [], 0
    for basket_id, weight in largest_baskets.select("basket", "weight").take(min_posts):
        if skipped_posts + weight < min_posts:
            skipped_ids.append(basket_id)
            skipped_posts += weight

    is_skipped = F.col("basket").isin(skipped_ids)
    support = F.col("posts_both")
    pairs = _co_occurrences(baskets.filter(~is_skipped), tile).filter(
        support + skipped_posts >= min_posts
    )
    if not skipped_ids:
        return pairs
    exploded = baskets.filter(is_skipped).withColumn("term", F.explode("terms"))
    lookup = materialize(
        exploded.groupBy("term").agg(F.collect_list(F.struct("basket", "weight")))
    )
    weights = F.array_intersect("with_a", "with_b")["weight"]
    total_support = F.coalesce(
        F.aggregate(weights, support, lambda acc, x: acc + x), support
    )
    return (
        pairs.join(lookup.toDF("term_a", "with_a"), "term_a", "left")
        .join(lookup.toDF("term_b", "with_b"), "term_b", "left")
        .select("term_a", "term_b", total_support.alias("posts_both"))
        .filter(support >= min_posts)
    )


def _co_occurrences(baskets: DataFrame, tile: int) -> DataFrame:
    """Sum basket weights for each term pair, using map-side partial aggregation.

    Large baskets are split into tiles of at most ``tile`` by ``tile`` terms and repartitioned
    across the cluster, so no single row or task has to generate all of a basket's pairs.
    """
    size = F.size("terms")
    small = baskets.filter(size <= tile).select(
        "weight", "terms", F.col("terms").alias("others")
    )
    tiled = (
        baskets.filter(size > tile)
        .withColumn("row", F.explode(F.sequence(F.lit(1), size, F.lit(tile))))
        .withColumn("column", F.explode(F.sequence("row", size, F.lit(tile))))
        .select(
            "weight", F.slice("terms", "row", tile), F.slice("terms", "column", tile)
        )
    )
    return (
        small.union(tiled)
        .repartition(get_shuffle_partitions(baskets))
        .select("weight", "others", F.explode("terms").alias("term_a"))
        .select("weight", "term_a", F.explode("others").alias("term_b"))
        .filter("term_a < term_b")
        .groupBy("term_a", "term_b")
        .agg(F.sum("weight").alias("posts_both"))
    )


def term_spelling_variants(
    posts: DataFrame, min_length: int = 6, ratio: int = 10
) -> DataFrame:
    """Map each term to the most common term one edit away and at least ``ratio`` times as frequent.

    Terms are joined on blocking keys built by masking one position. At most 27 terms share a key:
    one for each letter in that position, plus the term with that letter deleted.
    """
    counts = materialize(mention_counts(posts).filter(F.length("term") >= min_length))
    keyed = counts.withColumn("key", F.explode(_blocking_keys(F.col("term"))))
    variants = keyed.toDF("variant_term", "variant_mentions", "key")
    # Force a sort-merge join: Spark's size estimate ignores explode, so it broadcasts too eagerly.
    common = keyed.toDF("common_term", "common_mentions", "key").hint("merge")
    matches = variants.join(
        common.filter(F.col("common_mentions") >= ratio), "key"
    ).filter(
        (F.col("common_mentions") >= ratio * F.col("variant_mentions"))
        & (F.col("common_term") != F.col("variant_term"))
        & within_one_edit(F.col("variant_term"), F.col("common_term"))
    )
    best = top_per_group(
        matches, ["variant_term"], [F.desc("common_mentions"), "common_term"], 1
    )
    return best.select(
        "variant_term", "common_term", "variant_mentions", "common_mentions"
    )


def _blocking_keys(term: Column) -> Column:
    """Build hashed blocking keys such that any two terms one edit apart share at least one."""
    encoded = term.cast("binary")
    length = F.octet_length(term)

    def hash_masked(pos: Column) -> Column:
        prefix = F.substr(encoded, F.lit(1), pos)
        return F.array(
            *(F.xxhash64(pos, prefix, F.substr(encoded, pos + skip)) for skip in (1, 2))
        )

    masked = F.flatten(F.transform(F.sequence(F.lit(0), length), hash_masked))
    # Masking is quadratic in term length, so very long terms are keyed by their halves instead:
    # a single edit leaves one half intact. Terms exactly at the threshold get both kinds of key.
    sizes = [F.shiftright(length - delta, 1) for delta in (0, 1)]
    halves = F.array(
        *(F.xxhash64(fn(term, size)) for size in sizes for fn in (F.left, F.right))
    )
    keys = [
        F.when(length <= _LONG_WORD_LENGTH, masked),
        F.when(length >= _LONG_WORD_LENGTH, halves),
    ]
    return F.array_distinct(F.flatten(F.array_compact(F.array(*keys))))
