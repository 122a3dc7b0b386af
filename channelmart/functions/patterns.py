"""Keyword search using LIKE patterns.

In search text, ``%`` matches zero or more characters, ``_`` matches exactly one, and a backslash
escapes the next character. Matching is case-insensitive but accent-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """Lowercase each character independently of its context.

    ``lower`` alone expands a dotted capital I to two characters and maps sigma based on its
    position in the word, so a substring could fail to match its source text.
    """
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def like_pattern(search_text: Column) -> Column:
    """Build a LIKE pattern that matches case-folded text containing ``search_text``.

    Backslashes before non-special characters are removed because Spark rejects them.
    """
    pattern = F.concat(F.lit("%"), fold_case(search_text), F.lit("%"))
    return F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex that never backtracks across a ``%``.

    Each segment between two ``%`` is an atomic group that takes its leftmost match, leaving the
    most text for later segments. Spark's LIKE tries all combinations, which takes time exponential
    in the number of ``%`` wildcards.
    """
    for char in "\\%_":
        pattern = F.replace(pattern, F.lit(f"\\{char}"), F.lit(f"\\x{ord(char):02x}"))
    pattern = F.regexp_replace(pattern, r"[.^$*+?()\[\]{}|]", r"\\$0")
    pattern = F.replace(
        F.replace(pattern, F.lit("_"), F.lit(".")), F.lit("%"), F.lit(")(?>.*?")
    )
    anchored_regex = F.concat(F.lit(r"(?s)\A(?>"), pattern, F.lit(r"\z)"))
    return F.replace(anchored_regex, F.lit(r"(?>.*?\z)"))


def matches_like(text: Column, pattern: Column) -> Column:
    """Evaluate ``text LIKE pattern`` for a constant pattern, in time linear in the text length."""
    substring_match = F.when(is_substring_pattern(pattern), F.like(text, pattern))
    return substring_match.otherwise(F.rlike(text, like_to_regex(pattern)))


def longest_literal(pattern: Column) -> Column:
    """Return the pattern's longest wildcard-free substring, which every match must contain."""
    literals = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:\\.|[^%_\\])*+"), 0)
    longest = F.array_max(
        F.transform(
            literals, lambda s: F.struct(F.length(s).alias("size"), s.alias("text"))
        )
    )
    return F.regexp_replace(longest["text"], r"(?s)\\(.)", "$1")


def is_substring_pattern(pattern: Column) -> Column:
    """Check if the pattern is a plain substring search of the form ``%literal%``."""
    return pattern.rlike(r"(?s)^%(?:\\.|[^%_\\])*+%\z")
