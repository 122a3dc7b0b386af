"""Bag-of-words vectors that use feature hashing to bound their size without dropping terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.text import distinct_terms

# The number of hash buckets is fixed, regardless of vocabulary size.
_NUM_HASH_BUCKETS = 2**16


def bag_of_words() -> Column:
    """Return a post's distinct terms as ``terms``, or an empty array if it has no text."""
    return distinct_terms(F.coalesce("message_text", F.lit(""))).alias("terms")


def bucket_of(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(_NUM_HASH_BUCKETS)).cast("string")


def encode(df: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector counting each bucket of ``vocab`` in the row's ``buckets``."""
    return CountVectorizerModel.from_vocabulary(
        list(vocab), "buckets", "features"
    ).transform(df)
