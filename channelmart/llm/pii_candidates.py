"""Candidate span generation and feature extraction for PII detection.

Every pattern runs in time linear in the text length. Repeated groups are possessive or bounded, as
Java's matcher would otherwise recurse once per repetition and overflow the stack on long numbers.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.llm.columns import prefix_scan

_CONTEXT_CHARS = 32
_LIST_SEPARATOR_PATTERN = (
    r"\A(?:[,;]?+\s++(?:and|or|und|oder|et|ou)\s++|\h*+[,;\r\n]\s*+)\z"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"\A(?>{octet}\.){{3}}{octet}\z")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates of one PII kind.

    ``clues`` is a substring prefilter: the regex is skipped for texts that contain none of them.
    If ``clues`` is empty, it is skipped for texts that contain no digit.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()


# Formats that count as PII regardless of context, provided they pass validation.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", clues=("+",)),
)

# High-recall patterns that overlap each other and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        clues=("at]", "at)", "dot]", "dot)", " dot "),
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "local_phone", r"[(\d](?<![\w+].)\d{1,4}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\w)"
    ),
    CandidateGenerator("national_id", r"\d(?<![\w-].)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    CandidateGenerator(
        "account", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator("account", r"\d(?<![\w+].)(?:[ -]?\d){7,18}(?!\w)"),
    CandidateGenerator("birth_date", r"\d(?<!\w.)\d{0,3}[./-]\d\d?[./-]\d{2,4}(?!\w)"),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}"
    ),
    CandidateGenerator("secret", r"A[KS]IA[A-Z\d]{16}(?!\w)", ("AKIA", "ASIA")),
    CandidateGenerator(
        "secret", r"""(?<=[=:]|[=:] |[=:]["']|[=:] ["'])[^\s"',;]{6,}+""", ("=", ":")
    ),
    CandidateGenerator(
        "secret", r"""(?<=assword is |asswort ist )[^\s"',;]{6,}+""", ("asswor",)
    ),
    CandidateGenerator("url_login", r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", ("://",)),
    CandidateGenerator(
        "private_key",
        r"-----BEGIN [A-Z\d ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z\d ]++-----|(?:\s++[\w+/=]{16,}+)*+)",
        clues=("PRIVATE KEY",),
    ),
)

# Context keywords that precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "spelled_email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ipv6": "ip|ipv6|address|host|client|from",
    "local_phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono",
    "national_id": "ssn|social security|national id|tax id|passport|ausweis|passeport|dni",
    "account": "iban|account|acct|card|visa|mastercard|konto|karte|compte|carte|cuenta|tarjeta",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacimiento",
    "secret": "password|passwd|pwd|passwort|mot de passe|contraseña|secret|token|key|apikey|bearer",
    "url_login": "https?|ftp|ssh|postgres|postgresql|mysql|mongodb|redis|amqp",
    "private_key": "key|pem",
}
NON_PII_CUES = (
    "order|invoice|isbn|sku|ref|serial|tracking|ticket|version|build|commit|sha|sha1|sha256|md5"
    "|checksum|hash|uuid|price|total|population|published|updated|pages?|pp|model|item|part"
)

BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
KINDS = (*BASE_KINDS, *CUES)

# Format features: the match count of each of these patterns in a candidate's value.
_FORMAT_PATTERNS = (
    *(
        r"(?s).",
        r"\d",
        "[A-Z]",
        "[a-z]",
        r"[\W_]",
        r"\d+",
        " ",
        r"\.",
        "-",
        "/",
        ":",
        r"[\[(]",
    ),
    *(r"\A0", r"\A\d{3}\D", r"\D\d{4}\z", r"\A\p{XDigit}++\z", "::", r"\bdot\b"),
    r"\A(?:19|20)\d\d\D|\D(?:19|20)\d\d\z",
    r"\A(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)",
    r"\A(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)\d\d",
)


def find_candidates(
    text: Column, has_digit: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return each match's ``start``, ``end``, ``kind``, ``value`` and surrounding context.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap
    lengths. ``kind`` is an index into ``KINDS``. All items in a list share the first item's left
    context, since that is where the cue appears.
    """

    def extract_matches(generator: CandidateGenerator) -> Column:
        def with_gaps(values: Column) -> Column:
            kind = F.lit(KINDS.index(generator.kind))
            gaps = F.split(text, generator.pattern)
            matches = F.struct(
                kind.alias("kind"), values.alias("values"), gaps.alias("gaps")
            )
            return F.when(F.size(values) > 0, matches)

        prefilters = [text.contains(substring) for substring in generator.clues] or [
            has_digit
        ]
        values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        return F.when(reduce(operator.or_, prefilters), let(values, with_gaps))

    def locate_matches(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def to_state(value: Column, i: Column) -> Column:
            is_first_item = (i == 0) | ~gaps[i].rlike(_LIST_SEPARATOR_PATTERN)
            left_context = F.when(
                is_first_item, F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            )
            return _scan_state(F.length(gaps[i]) + F.length(value), left_context)

        def merge_states(acc: Column, state: Column) -> Column:
            return _scan_state(
                acc["end"] + state["end"], F.coalesce(state["lead"], acc["lead"])
            )

        def build_candidate(state: Column, i: Column) -> Column:
            end = state["end"]
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                matches["kind"].alias("kind"),
                values[i].alias("value"),
                state["lead"].alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(
            prefix_scan(F.transform(values, to_state), merge_states), build_candidate
        )

    generator_matches = F.filter(
        F.array(*map(extract_matches, generators)), lambda matches: matches.isNotNull()
    )
    return F.flatten(F.transform(generator_matches, locate_matches))


def _scan_state(end: Column, left_context: Column) -> Column:
    return F.struct(end.alias("end"), left_context.alias("lead"))


def passes_check(candidate: Column) -> Column:
    """Return whether a base candidate passes the validator for its kind, if there is one."""
    validators = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
    results = [
        F.when(candidate["kind"] == KINDS.index(kind), validator(candidate["value"]))
        for kind, validator in validators.items()
    ]
    return F.coalesce(*results, F.lit(True))


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a loose candidate's kind, format and context."""
    value, before, after = (candidate[field] for field in ("value", "before", "after"))

    def is_preceded_by(cue_pattern: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    is_kind = {kind: candidate["kind"] == KINDS.index(kind) for kind in CUES}
    flags = [
        *is_kind.values(),
        reduce(
            operator.or_, (is_kind[kind] & is_preceded_by(CUES[kind]) for kind in CUES)
        ),
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"[\d+][ .,/)-]{0,2}\z") | after.rlike(r"\A[ .,/-]?\d"),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[$€£#] ?\z")
        | after.rlike(r"(?i)\A ?(?:[%€]|(?:usd|eur|km|kg|units)\b)"),
    ]
    counts = [F.regexp_count(value, F.lit(pattern)) for pattern in _FORMAT_PATTERNS]
    return F.array(*(feature.cast("double") for feature in flags + counts))
