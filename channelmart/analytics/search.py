"""Batch keyword search and BM25 relevance ranking."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from channelmart.defaults import MAX_REPORT_ROWS, MIN_SEARCH_LENGTH, SEARCH_RESULTS
from channelmart.functions.patterns import (
    fold_case,
    is_substring_pattern,
    like_pattern,
    like_to_regex,
    longest_literal,
)
from channelmart.functions.text import terms
from channelmart.operators.ordering import top_per_group
from channelmart.operators.reports import newest_first
from channelmart.operators.unions import union_all
from channelmart.session import materialize

log = logging.getLogger(__name__)

POST_COLUMNS = ["raw_id", "channel_name", "message_id", "message_date"]

_ANCHOR_SIZES = [0, 1, 3, 8]
# Up to this many searches, brute-force matching is faster than joining on anchors.
_FEW_SEARCHES = 256
_BYTES_PER_PASS = 32 * 2**20
_BYTES_PER_SEARCH = 100

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


def search_matches(
    posts: DataFrame, searches: DataFrame, bytes_per_pass: int = _BYTES_PER_PASS
) -> DataFrame:
    """Return one row per matching (search, post) pair, skipping searches that are too short.

    Small sets of searches are evaluated against every post. For larger sets, each search gets an
    anchor: a byte n-gram that all its matches contain, used as a join key to find candidate posts.
    These searches are broadcast in batches of bounded estimated size. Both strategies match
    map-side, so post text is never shuffled.
    """
    pattern = like_pattern(F.col("search_text"))
    valid_searches = searches.filter(_has_usable_text()).select(
        "search_id",
        longest_literal(pattern).alias("literal"),
        F.when(~is_substring_pattern(pattern), like_to_regex(pattern)).alias("regex"),
    )
    size = F.array_max(
        F.filter(F.lit(_ANCHOR_SIZES), lambda n: n <= F.octet_length("literal"))
    )
    anchored = valid_searches.withColumn(
        "anchor", F.substr(F.col("literal").cast("binary"), F.lit(1), size)
    )
    row_bytes = F.octet_length(F.concat_ws("", "literal", "regex")) + _BYTES_PER_SEARCH
    count, total, sizes = anchored.agg(
        F.count("*"), F.sum(row_bytes), F.collect_set(size)
    ).first()
    num_batches = math.ceil((total or 1) / bytes_per_pass)
    texts = posts.filter(F.col("message_text").isNotNull()).select(
        *POST_COLUMNS, fold_case(F.col("message_text")).alias("text")
    )
    if count <= _FEW_SEARCHES and num_batches == 1:
        return materialize(_match_by_brute_force(texts, valid_searches))

    def extract_anchors(offset: Column) -> Column:
        # Wildcard-only searches have an empty anchor, so emit that once per post.
        ngrams = [F.substr("bytes", offset + 1, F.lit(n)) for n in sizes if n]
        return F.array(F.when(offset == 0, F.lit(b"")), *ngrams)

    post_anchors = (
        # Pad with 0xFF, which never occurs in UTF-8, so trailing anchors have their full length.
        texts.withColumn(
            "bytes", F.concat(F.col("text").cast("binary"), F.lit(b"\xff" * 8))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.octet_length("text"))))
        .withColumn("anchor", F.explode(extract_anchors(F.col("start"))))
    )
    # Match only an anchor's first occurrence. The predicate uses the search-side copy of the
    # anchor; otherwise Spark would push it below the join and evaluate it at every byte offset.
    anchored = anchored.withColumn("sought", F.col("anchor").cast("string"))
    before_anchor = F.expr("substring_index(text, sought, 1)")
    is_first_occurrence = F.octet_length(before_anchor) == F.col("start")
    is_match = is_first_occurrence & _matches_search(F.col("literal"), F.col("regex"))

    def match_batch(batch_id: int) -> DataFrame:
        search_batch = anchored.filter(
            F.pmod(F.hash("search_id"), F.lit(num_batches)) == batch_id
        )
        matches = post_anchors.join(F.broadcast(search_batch), "anchor").filter(
            is_match
        )
        return materialize(matches.select("search_id", *POST_COLUMNS))

    return union_all(map(match_batch, range(num_batches)))


def _matches_search(literal: Column, regex: Column) -> Column:
    return F.contains("text", literal) & (regex.isNull() | F.rlike("text", regex))


def _match_by_brute_force(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Evaluate every search against every post.

    Plain keywords share one expression. Each regex is passed as a literal so it is compiled once.
    """
    search_rows = searches.collect()
    keywords_json = json.dumps(
        [search.asDict() for search in search_rows if search.regex is None]
    )
    keyword_matches = F.filter(
        F.from_json(F.lit(keywords_json), ArrayType(searches.schema)),
        lambda search: F.contains("text", search["literal"]),
    )
    regex_exprs = [
        F.when(_matches_search(F.lit(literal), F.lit(regex)), search_id)
        for search_id, literal, regex in search_rows
        if regex is not None
    ]
    regex_match_ids = F.array(*regex_exprs).cast(
        ArrayType(searches.schema["search_id"].dataType)
    )
    search_ids = F.array_compact(
        F.concat(keyword_matches["search_id"], regex_match_ids)
    )
    return texts.select(F.explode(search_ids).alias("search_id"), *POST_COLUMNS)


def invalid_searches(searches: DataFrame) -> DataFrame:
    """Return the saved searches that fail validation, with the reason in ``problem``."""
    return searches.withColumn("problem", _validation_error()).dropna(subset="problem")


def saved_search_results(posts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the latest matches for each valid search, along with its total match count."""
    for reason, count in (
        invalid_searches(searches).groupBy("problem").count().collect()
    ):
        log.warning("skipping %d saved searches: %s", count, reason)
    valid_searches = searches.filter(_validation_error().isNull())
    matches = search_matches(posts, valid_searches)
    latest = top_per_group(
        matches, ["search_id"], newest_first(), MAX_REPORT_ROWS, "result_rank"
    )
    match_counts = matches.groupBy("search_id").agg(F.count("*").alias("total_matches"))
    return (
        latest.join(match_counts, "search_id")
        .join(valid_searches, "search_id")
        .filter(
            F.col("result_rank") <= F.coalesce("max_results", F.lit(SEARCH_RESULTS))
        )
        .select("search_id", "result_rank", *POST_COLUMNS, "total_matches")
    )


def _has_usable_text() -> Column:
    return F.coalesce(F.length("search_text") >= MIN_SEARCH_LENGTH, F.lit(False))


def _validation_error() -> Column:
    bad_limit = ~F.col("max_results").between(1, MAX_REPORT_ROWS)
    return F.when(~_has_usable_text(), "text_too_short").when(
        bad_limit, "limit_out_of_range"
    )


def ranked_search(
    posts: DataFrame, search_terms: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the top posts by BM25 score, matching whole terms. Only aggregates are shuffled."""
    query_terms = list(dict.fromkeys(term.lower() for term in search_terms))
    if not query_terms:
        raise ValueError("a ranked search needs at least one term")
    text = F.col("message_text")
    doc_length = F.size("terms")
    term_freqs = [
        doc_length - F.size(F.array_remove("terms", term)) for term in query_terms
    ]

    corpus = posts.filter(text.isNotNull()).select(terms(text).alias("terms"))
    num_docs, total_length, *doc_freqs = corpus.agg(
        F.count_if(doc_length > 0),
        F.sum(doc_length),
        *(F.count_if(tf > 0) for tf in term_freqs),
    ).first()
    avg_doc_length = total_length / num_docs if num_docs else 1.0
    length_norm = _K1 * (1 - _B + _B * doc_length / avg_doc_length)
    term_scores = [
        F.log(F.lit(1 + (num_docs - n + 0.5) / (n + 0.5)))
        * (_K1 + 1)
        * tf
        / (tf + length_norm)
        for n, tf in zip(doc_freqs, term_freqs, strict=True)
    ]

    candidates = posts.filter(
        reduce(or_, (F.lower(text).contains(term) for term in query_terms))
    )
    scored = candidates.withColumn("terms", terms(text))
    scored = scored.select(*POST_COLUMNS, reduce(add, term_scores).alias("score"))
    # Posts that contain a term only as a substring score 0. Filter them out after the limit,
    # since an earlier filter would be pushed down and tokenize each text several times.
    is_match = F.col("score") > 0
    order = [
        is_match.desc(),
        F.round("score", 6).desc(),
        F.desc("message_date"),
        "raw_id",
    ]
    top_posts = scored.orderBy(*order).limit(limit).filter(is_match)
    return top_posts.select(
        F.row_number().over(Window.orderBy(*order)).alias("result_rank"), "*"
    )
