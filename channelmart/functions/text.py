"""Extract terms, handles and prices from post text, and infer channel types from their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.defaults import CHANNEL_RULES, STOPWORDS

# Matches an amount such as 1,250.50 followed by the currency. The lookbehind and possessive
# quantifiers ensure each digit sequence is tried only once, keeping the search linear.
_PRICE_PATTERN = r"(?<![0-9,]),*+([0-9][0-9,]*+(?:\.[0-9]{1,2})?) ?etb"


def blank_to_null(text: Column) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and line breaks are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def words(text: Column) -> Column:
    """Tokenize lowercased text into words of three or more letters (a-z), including stopwords."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), 0)


def terms(text: Column, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Tokenize text and remove stopwords, preserving order and duplicates."""
    return F.filter(words(text), lambda word: ~word.isin(*stopwords))


def distinct_terms(text: Column, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Return distinct non-stopword tokens in order of first occurrence."""
    return F.array_except(words(text), F.lit(list(stopwords)).cast("array<string>"))


def first_term(text: Column, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Return the first non-stopword token, or null."""
    return F.get(terms(text, stopwords), 0)


def within_one_edit(left: Column, right: Column) -> Column:
    """Check if two terms differ by at most one insertion, deletion or substitution.

    Spark's ``levenshtein`` is quadratic in the length even with a threshold. This finds the common
    prefix by binary search, skips one byte of the longer term (or of both if their lengths are
    equal), and compares the remaining suffixes.
    """
    a, b = left.cast("binary"), right.cast("binary")

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        step = F.pow(2, exponent).cast("int")
        in_bounds = prefix_len + step <= F.least(F.length(a), F.length(b))
        is_match = F.substr(a, prefix_len + 1, step) == F.substr(
            b, prefix_len + 1, step
        )
        return F.when(in_bounds & is_match, prefix_len + step).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        skip_a = F.length(a) >= F.length(b)
        skip_b = F.length(b) >= F.length(a)
        suffix_a = F.substr(a, prefix_len + 1 + skip_a.cast("int"))
        return suffix_a == F.substr(b, prefix_len + 1 + skip_b.cast("int"))

    return F.aggregate(
        F.sequence(F.lit(29), F.lit(0)), F.lit(0), extend_prefix, suffixes_match
    )


def extract_handles(text: Column) -> Column:
    """Extract distinct @handles, lowercased and without the leading @."""
    handles = F.regexp_extract_all(text, F.lit("@([A-Za-z0-9_]+)"), 1)
    return F.array_distinct(F.transform(handles, lambda handle: F.lower(handle)))


def first_price(line: Column) -> Column:
    """Return the first ETB amount in an already lowercased line, or null."""
    amount = F.replace(F.regexp_extract(line, _PRICE_PATTERN, 1), F.lit(","))
    return amount.try_cast("decimal(12,2)")


def type_by_name(
    name: Column, rules: Sequence[tuple[str, str]] = CHANNEL_RULES
) -> Column:
    """Return the type of the first rule whose keyword occurs in the lowercased name, or null."""
    lower_name = F.lower(name)
    matches = [
        F.when(lower_name.contains(keyword), type_name) for keyword, type_name in rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))
