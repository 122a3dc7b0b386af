"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. Ordered rules are then matched against the sequence of ids. The scan is a single Spark
expression over the whole text and needs no shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.llm import license_rules
from channelmart.llm.columns import nested_literal, text_or_empty
from channelmart.llm.license_rules import CATEGORIES, DeclarationPatterns, Rule

UNRECOGNIZED = "Unrecognized"

# Terminal punctuation before whitespace (except in abbreviations), a colon at the end of a line, or
# a line without words. Other line breaks are not boundaries, since notices may be hard-wrapped.
SENTENCE_END_PATTERN = (
    r"[.!?:\n](?:(?<=[.!?])(?<!\bv\.|\binc\.|\bltd\.|\bcorp\.)[\"')]?(?:\s|\z)"
    r"|(?<=:)\h*+\R|(?<=\n)[^\p{L}\p{N}\n]*+\n)"
)
_UNKNOWN, _TAKEN, _OTHER = "?", "|", "is:other"
_MAX_UNKNOWN_GAP = 2


@dataclass(frozen=True)
class Catalogue:
    """Sentence patterns by id, prefilter keywords, ordered rules and declaration patterns.

    A sentence can only match if it contains at least one of the keywords.
    """

    sentences: Mapping[str, str] = field(
        default_factory=license_rules.SENTENCE_PATTERNS.copy
    )
    keywords: Sequence[str] = license_rules.KEYWORDS
    rules: Sequence[Rule] = license_rules.RULES
    declarations: DeclarationPatterns = license_rules.DECLARATIONS


def scan_licenses(
    documents: DataFrame, catalogue: Catalogue = Catalogue()
) -> DataFrame:
    """Scan ``text`` and add a ``license_scan`` struct: ``licenses``, ``category``, ``sentences``.

    Licences are deduplicated and listed in rule order. If a sentence grants several, joined by
    "and" or "or", all are reported. Up to two unknown sentences may separate consecutive sentences
    of a rule. Unknown licences, additional terms on a known licence, and known sentences that match
    no rule are reported as ``Unrecognized``. The category is the most restrictive that applies, or
    ``none`` if there is no notice, including for null or empty text. ``sentences`` lists the
    matched sentence ids as evidence.

    Each row is scanned independently and without truncation, so null ids and duplicate rows need no
    special handling. Other columns are preserved, but an existing ``license_scan`` is replaced.
    Empty input gives an empty result.
    """
    lowered = F.replace(F.lower(text_or_empty()), F.lit("licenc"), F.lit("licens"))
    sentences = F.filter(
        F.split(lowered, SENTENCE_END_PATTERN), lambda s: s.rlike(r"\p{L}")
    )
    sequence = F.array_join(F.transform(sentences, lambda s: _ids(s, catalogue)), "")
    return documents.withColumn(
        "license_scan", let(sequence, lambda s: _apply_rules(s, catalogue.rules))
    )


def as_regex(pattern: str) -> str:
    """Convert a catalogue pattern to a regular expression that matches whole words only."""
    return rf"(?sm)(?<!\S)(?:{pattern})(?!\S)".replace(" ", r"\s")


def _ids(sentence: Column, catalogue: Catalogue) -> Column:
    """Encode a sentence as one ``<id>`` per matching pattern, in text order, or ``?`` if none.

    Headers and copyright lines have no terminal punctuation, so they merge with the next sentence.
    Patterns can therefore match at any position, after any number of lines or words.
    """

    def encode_matches(normalized: Column) -> Column:
        matches = F.concat(
            _find_patterns(normalized, catalogue.sentences),
            _find_granted_licenses(normalized, catalogue),
        )
        return F.regexp_replace(
            F.array_join(F.sort_array(matches)["id"], ""), r"\A\z", _UNKNOWN
        )

    words = F.regexp_replace(sentence, r"(?<=[0-9])\+", " or later ")
    # Also strip non-BMP letters, which Spark would count twice in match positions.
    words = F.regexp_replace(words, r"[[^\p{L}\p{N}\n]\x{10000}-\x{10FFFF}]+", " ")
    normalized = F.btrim(F.regexp_replace(words, r" ?\n\s*", "\n"), F.lit(" \n"))
    has_keyword = reduce(operator.or_, map(sentence.contains, catalogue.keywords))
    return F.when(has_keyword, let(normalized, encode_matches)).otherwise(_UNKNOWN)


def _match_marker(position: Column, name: str) -> Column:
    return F.struct(position.alias("place"), F.lit(f"<{name}>").alias("id"))


def _find_patterns(
    text: Column, patterns: Mapping[str, str], offset: Column | int = 0
) -> Column:
    """Return each matching pattern's position (``place``), shifted by ``offset``, and ``id``."""
    markers = [
        _match_marker(F.regexp_instr(text, F.lit(as_regex(p))), name)
        for name, p in patterns.items()
    ]
    matches = F.filter(F.array(*markers), lambda marker: marker["place"] > 0)
    return F.transform(
        matches, lambda marker: marker.withField("place", marker["place"] + offset)
    )


def _find_granted_licenses(normalized: Column, catalogue: Catalogue) -> Column:
    """Return the licences named after a grant clause, in the same format as ``_find_patterns``."""
    patterns = catalogue.declarations

    def parse_grant(start: Column) -> Column:
        def flag_unrecognized(clause: Column, matches: Column) -> Column:
            is_unrecognized = F.when(
                F.size(matches) > 0, clause.rlike(as_regex(patterns.other_terms))
            )
            is_unrecognized = is_unrecognized.otherwise(
                clause.rlike(as_regex(patterns.other_name))
            )
            return F.when(
                is_unrecognized, F.array_append(matches, _match_marker(start, _OTHER))
            ).otherwise(matches)

        def find_license_names(clause: Column) -> Column:
            return let(
                _find_patterns(clause, patterns.names, start),
                lambda matches: flag_unrecognized(clause, matches),
            )

        is_granted = (start > 0) & ~F.left(normalized, start - 1).rlike(
            as_regex(patterns.denial)
        )
        return F.when(
            is_granted, let(F.substr(normalized, start), find_license_names)
        ).otherwise(F.array())

    return let(F.regexp_instr(normalized, F.lit(as_regex(patterns.grant))), parse_grant)


def _apply_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    gap_pattern = f"{re.escape(_UNKNOWN)}{{0,{_MAX_UNKNOWN_GAP}}}"
    rule_table = [
        {
            "pattern": gap_pattern.join(
                re.escape(f"<{name}>") for name in rule.sentences
            ),
            "license": rule.license,
            "rank": CATEGORIES.index(rule.category),
        }
        for rule in rules
    ]
    rule_table.append(
        {
            "pattern": "<",
            "license": UNRECOGNIZED,
            "rank": CATEGORIES.index("unrecognized"),
        }
    )

    def make_state(remaining: Column, licenses: Column, rank: Column) -> Column:
        return F.struct(
            remaining.alias("rest"), licenses.alias("licenses"), rank.alias("rank")
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            F.regexp_replace(acc["rest"], rule["pattern"], F.lit(_TAKEN)),
            F.array_union(acc["licenses"], F.array(rule["license"])),
            F.least(acc["rank"], rule["rank"]),
        )
        return F.when(F.rlike(acc["rest"], rule["pattern"]), updated).otherwise(acc)

    ordered_rules = nested_literal(
        rule_table, "array<struct<pattern: string, license: string, rank: int>>"
    )
    return F.aggregate(
        F.when(sequence.contains("<"), ordered_rules).otherwise(F.array()),
        make_state(
            sequence, F.array().cast("array<string>"), F.lit(len(CATEGORIES) - 1)
        ),
        apply_rule,
        lambda acc: F.struct(
            acc["licenses"].alias("licenses"),
            nested_literal(CATEGORIES, "array<string>")[acc["rank"]].alias("category"),
            F.regexp_extract_all(sequence, F.lit("<([^>]+)>")).alias("sentences"),
        ),
    )
