"""Text search and term analysis queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import search, terms
from channelmart.queries.snapshot import (
    POSTS_SQL,
    TERMS_SQL,
    Source,
    read,
    read_texts,
    sql_list,
)
from channelmart.tables import SAVED_SEARCHES

SEARCH_TERMS = ("vitamin", "zinc", "syrup")

SEARCH_MATCHES_SQL = rf"""
SELECT search_id, raw_id, channel_name, message_id, message_date
FROM saved_searches JOIN ({POSTS_SQL})
  ON lower(message_text) LIKE ('%' || lower(search_text) || '%') ESCAPE '\'
WHERE length(search_text) >= 2
"""


def saved_search_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest matching posts for each saved search."""
    searches = read(spark, source, SAVED_SEARCHES)
    return search.saved_search_results(read_texts(spark, source), searches)


SAVED_SEARCH_RESULTS_SQL = f"""
SELECT search_id,
       (row_number() OVER (one_search ORDER BY message_date DESC, channel_name, message_id, raw_id)
       )::INT AS result_rank,
       raw_id, channel_name, message_id, message_date, count(*) OVER one_search AS total_matches
FROM ({SEARCH_MATCHES_SQL}) JOIN saved_searches USING (search_id)
WHERE coalesce(max_results, 20) BETWEEN 1 AND 100
WINDOW one_search AS (PARTITION BY search_id) QUALIFY result_rank <= coalesce(max_results, 20)
"""


def ranked_search(
    spark: SparkSession, source: Source, search_terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return the top 20 posts for ``search_terms``, ranked by BM25 score."""
    return search.ranked_search(read_texts(spark, source), search_terms)


RANKED_SEARCH_SQL = f"""
WITH terms AS ({TERMS_SQL}), lengths AS (
    SELECT raw_id, count(*) AS size, avg(size) OVER () AS mean_size, count(*) OVER () AS documents
    FROM terms GROUP BY raw_id
), uses AS (
    SELECT raw_id, channel_name, message_id, message_date, term, count(*) AS f,
           count(*) OVER (PARTITION BY term) AS n
    FROM terms WHERE term IN ({sql_list(SEARCH_TERMS)}) GROUP BY 1, 2, 3, 4, 5
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, message_date DESC, raw_id))::INT
           AS result_rank, *
FROM (
    SELECT raw_id, channel_name, message_id, message_date,
           sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM uses JOIN lengths USING (raw_id) GROUP BY ALL
) QUALIFY result_rank <= 20
"""


def trending_terms(
    spark: SparkSession, source: Source, limit: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return each week's top ``limit`` terms by week-over-week growth."""
    return terms.trending_terms(read_texts(spark, source), limit, min_posts)


TRENDING_TERMS_SQL = f"""
WITH weekly AS (
    SELECT date_trunc('week', message_date)::DATE AS week_start, term,
           count(DISTINCT raw_id) AS posts
    FROM ({TERMS_SQL}) GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.posts, 0) AS previous_posts,
           (this.posts + 1) / (previous_posts + 1) AS growth
    FROM weekly this LEFT JOIN weekly earlier
      ON earlier.term = this.term AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, posts DESC, term))::INT
           AS term_rank,
       term, posts, previous_posts, growth
FROM compared WHERE posts >= 3 AND posts > previous_posts QUALIFY term_rank <= 10
"""


def channel_distinctive_terms(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return each channel's top ``limit`` terms by TF-IDF score."""
    return terms.channel_distinctive_terms(read_texts(spark, source), limit)


CHANNEL_DISTINCTIVE_TERMS_SQL = f"""
WITH usage AS (
    SELECT channel_name, term, count(*) AS mention_count,
           count(*) OVER (PARTITION BY term) AS channel_count,
           count(DISTINCT channel_name) OVER () AS channels,
           mention_count * ln(channels / channel_count) AS score
    FROM ({TERMS_SQL}) GROUP BY channel_name, term
)
SELECT channel_name,
       (row_number() OVER (PARTITION BY channel_name ORDER BY round(score, 6) DESC, term))::INT
           AS term_rank,
       term, mention_count, channel_count, score
FROM usage WHERE channel_count < channels QUALIFY term_rank <= 5
"""


def term_pairs(
    spark: SparkSession, source: Source, min_posts: int = 10, min_lift: int = 2
) -> DataFrame:
    """Return co-occurring term pairs that meet the minimum post count and lift."""
    return terms.term_pairs(read_texts(spark, source), min_posts, min_lift)


TERM_PAIRS_SQL = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS posts, count(DISTINCT raw_id) OVER () AS total
    FROM (SELECT DISTINCT raw_id, term FROM ({TERMS_SQL}))
)
SELECT a.term AS term_a, b.term AS term_b, a.posts AS posts_a, b.posts AS posts_b,
       count(*) AS posts_both, count(*) * max(a.total) / (a.posts * b.posts) AS lift
FROM entries a JOIN entries b ON a.raw_id = b.raw_id AND a.term < b.term
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10 AND count(*) * max(a.total) >= 2 * a.posts * b.posts
"""


def term_spelling_variants(
    spark: SparkSession, source: Source, min_length: int = 6, ratio: int = 10
) -> DataFrame:
    """Map likely misspelled terms to their common spelling."""
    return terms.term_spelling_variants(read_texts(spark, source), min_length, ratio)


TERM_SPELLING_VARIANTS_SQL = f"""
WITH counts AS (SELECT term, count(*) AS n FROM ({TERMS_SQL}) WHERE length(term) >= 6 GROUP BY ALL)
SELECT rare.term AS variant_term, usual.term AS common_term,
       rare.n AS variant_mentions, usual.n AS common_mentions
FROM counts rare JOIN counts usual
  ON usual.n >= 10 * rare.n AND levenshtein(rare.term, usual.term) = 1
QUALIFY row_number() OVER (PARTITION BY rare.term ORDER BY usual.n DESC, usual.term) = 1
"""
