"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.text import distinct_terms
from channelmart.functions.times import utc_day
from channelmart.operators.marts import channel_type
from channelmart.operators.reports import tokenize
from channelmart.tables import Table

MONTHLY_SUMMARIES = Table(
    "monthly_summaries",
    {
        "month": "date",
        "posts": "bigint",
        "term_sketch": "binary",
        "channel_sketch": "binary",
    },
)

# 2**14 registers take at most 16 KB and give a standard error below 1 percent.
_HLL_BITS = 14
_MERGE_BUCKETS = 64


def monthly_summaries(posts: DataFrame) -> DataFrame:
    """Compute the post count and HyperLogLog sketches of terms and channels per UTC month."""
    posts_with_month = posts.withColumn(
        "month", F.trunc(utc_day("message_date"), "month")
    )
    terms = F.posexplode_outer(distinct_terms(F.col("message_text"))).alias(
        "place", "term"
    )
    is_first_row_of_post = F.coalesce("place", F.lit(0)) == 0
    # Hash channel names first, because HLL sketches ignore empty strings.
    channel_hash = F.when(is_first_row_of_post, F.xxhash64("channel_name"))
    return (
        posts_with_month.select("month", "channel_name", terms)
        .groupBy("month")
        .agg(
            F.count_if(is_first_row_of_post).alias("posts"),
            F.hll_sketch_agg("term", _HLL_BITS).alias("term_sketch"),
            F.hll_sketch_agg(channel_hash, _HLL_BITS).alias("channel_sketch"),
        )
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Roll up post counts and estimated distinct terms and channels by month, year and ``all``."""
    month = F.date_format("month", "yyyy-MM")
    year = F.date_format("month", "yyyy")
    periods = F.array(month, year, F.lit("all"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union_agg("term_sketch")).alias(
                "distinct_terms"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("channel_sketch")).alias(
                "distinct_channels"
            ),
        )
    )


def view_quantiles(posts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 views per channel, within the given relative rank error."""
    quantiles = F.percentile_approx(
        "views", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return posts.groupBy("channel_name").agg(
        F.count("*").alias("posts"),
        quantiles[0].alias("p50_views"),
        quantiles[1].alias("p90_views"),
        quantiles[2].alias("p99_views"),
        F.max("views").alias("max_views"),
    )


def frequent_terms(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy-hitter terms for each channel type using a frequent-items sketch.

    Every term with at least ``min_share`` of a type's mentions is returned, and none with less than
    half of that. The sketch error is at most 3.5 / ``max_items`` of the mentions, which is under a
    quarter of ``min_share``, so a threshold of 0.75 * ``min_share`` satisfies both guarantees.
    """
    max_items = math.ceil(16 / min_share)
    threshold = 0.75 * min_share
    # Channel type has low cardinality, so salt the key and merge the task sketches in two stages.
    salted = channel_type(posts).withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    )
    partial_sketches = (
        tokenize(salted)
        .groupBy("channel_type", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_items})").alias("sketch"),
            F.count("*").alias("mentions"),
        )
    )
    merged_sketches = partial_sketches.groupBy("channel_type").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    top_terms = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged_sketches.select(
        "channel_type",
        F.inline(top_terms).alias("term", "estimated_mentions"),
        "total_mentions",
    )
    return estimates.filter(
        F.col("estimated_mentions") >= threshold * F.col("total_mentions")
    )
