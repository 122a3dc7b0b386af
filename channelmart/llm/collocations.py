"""Collocation mining: find phrases whose parts rarely occur apart, e.g. names and boilerplate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.llm.phrase_counts import count_phrases
from channelmart.operators.ordering import top_per_group
from channelmart.session import configure, materialize, get_shuffle_partitions

# Maximum score, reached when a phrase's parts only ever occur together.
TOP_SCORE = 1_000_000

_PHRASE = ["lang", "phrase"]
# Maximum number of partial top-k lists merged by a single task.
_LISTS_PER_TASK = 16


def mine_collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    limit: int = 2_000,
) -> DataFrame:
    """Rank the top ``limit`` collocations of 2 to ``max_words`` words for each language.

    Each phrase whose count ``a`` is at least ``min_count`` is split in two at every word boundary.
    ``score`` is the minimum Dice coefficient over those splits, in millionths rounded down. ``l``
    and ``r`` are the counts of that split's left and right parts (the first split wins ties), and
    ``n`` is the language's total word count. A phrase is dropped if a longer frequent phrase
    contains it and occurs at least ``nested_percent`` percent as often. ``rank`` orders phrases by
    descending score, then descending count, then byte order.

    See ``count_phrases`` for tokenization and the handling of nulls, duplicate rows, long texts
    and extra columns. Languages with no frequent phrases produce no rows.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    configure(documents.sparkSession)
    counts = materialize(count_phrases(documents, max_words, min_count))
    candidates = counts.filter("size > 1").select(
        *_PHRASE,
        "size",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    scored = _score_weakest_splits(
        _drop_nested_phrases(candidates, max_words, nested_percent), counts
    )
    word_totals = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    ranked = _rank_top_phrases(scored, limit).join(word_totals, "lang")
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


def _slice_phrase(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal so that multiplication stays exact."""
    return F.col(name).cast("decimal(20,0)")


def _drop_nested_phrases(
    candidates: DataFrame, max_words: int, nested_percent: int
) -> DataFrame:
    subphrases = [
        F.when(
            F.col("size") >= max(start + length, length + 1),
            _slice_phrase(start + 1, length),
        )
        for length in range(2, max_words)
        for start in range(max_words - length + 1)
    ]
    if not subphrases:
        return candidates
    subphrase = F.explode(F.array_compact(F.array(*subphrases))).alias("phrase")
    parent_counts = (
        candidates.select("lang", subphrase, "a")
        .groupBy(*_PHRASE)
        .agg(F.max("a").alias("b"))
    )
    is_standalone = F.isnull("b") | (
        _widen_count("b") * 100 < _widen_count("a") * nested_percent
    )
    return (
        candidates.join(parent_counts, _PHRASE, "left").filter(is_standalone).drop("b")
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase by the minimum Dice coefficient over its two-way splits.

    Every part of a frequent phrase is also frequent, so the inner joins on ``counts`` drop no rows.
    """
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    ).select(
        *_PHRASE,
        "a",
        "cut",
        _slice_phrase(1, split_pos).alias("l_part"),
        _slice_phrase(split_pos + 1, F.col("size")).alias("r_part"),
    )
    for side in "lr":
        part_counts = counts.select(*_PHRASE, "count").toDF(
            "lang", f"{side}_part", side
        )
        splits = splits.join(part_counts, ["lang", f"{side}_part"])
    score = F.call_function(
        "div",
        _widen_count("a") * (2 * TOP_SCORE),
        _widen_count("l") + _widen_count("r"),
    )
    weakest_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        splits.groupBy(*_PHRASE, "a")
        .agg(weakest_split)
        .select(*_PHRASE, "a", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, limit: int) -> DataFrame:
    """Rank with a salted, multi-stage top-k, since the data may be skewed towards one language."""
    sort_keys = [F.desc("score"), F.desc("a"), "phrase"]
    num_salts = get_shuffle_partitions(scored)
    scored = scored.withColumn("heat", F.pmod(F.xxhash64("phrase"), F.lit(num_salts)))
    while num_salts > 1:
        scored = top_per_group(scored, ["lang", "heat"], sort_keys, limit)
        num_salts = math.ceil(num_salts / _LISTS_PER_TASK)
        scored = scored.withColumn("heat", F.col("heat") % num_salts)
    return top_per_group(scored, ["lang"], sort_keys, limit, "rank")
