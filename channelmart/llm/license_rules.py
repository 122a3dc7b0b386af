"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised text: lower case, alphanumeric tokens, "license" for "licence" and
"or later" for a plus after a version. A space in a pattern also matches a line break, and ``^`` and
``$`` match at every line. The phrases are taken from the public licence texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """Maps an ordered sequence of sentence ids to a licence, named by SPDX id if it has one."""

    license: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class DeclarationPatterns:
    """Patterns for sentences that grant licences by name.

    The last three are matched against the text from the start of the ``grant`` match onwards.
    """

    grant: str
    denial: str  # Negates a grant that follows it.
    names: Mapping[str, str]
    other_name: str  # Detects a grant of an unknown licence.
    other_terms: str  # Detects additional terms in a grant of a known licence.


# Ordered from most to least restrictive. A document gets the first category that applies, so
# unrecognised terms are never classified as permissive. Any grant overrides "all rights reserved".
CATEGORIES = (
    *("noncommercial", "no_derivatives", "copyleft", "unrecognized"),
    *("permissive", "public_domain", "proprietary", "none"),
)

_VERSION_PATTERN = "(?:version |v ?)?"
_OR_LATER_PATTERN = (
    "(?: 0)?(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
)
# Each family's title, and the date in the header of each version's full text.
_GNU_LICENSES = {
    "AGPL": ("affero general public", {"3.0": "19 november 2007"}),
    "LGPL": (
        "(?:lesser|library) general public",
        {"3.0": "29 june 2007", "2.1": "february 1999", "2.0": "june 1991"},
    ),
    "GPL": (
        "(?<!affero |lesser |library )general public",
        {"3.0": "29 june 2007", "2.0": "june 1991", "1.0": "february 1989"},
    ),
    "GFDL": ("free documentation", {"1.3": "3 november 2008", "1.2": "november 2002"}),
}
_CC_LICENSES = {
    "BY-NC-ND": ("noncommercial", "attribution non ?commercial no ?deriv(?:ative)?s"),
    "BY-NC-SA": ("noncommercial", "attribution non ?commercial share ?alike"),
    "BY-NC": ("noncommercial", "attribution non ?commercial"),
    "BY-ND": ("no_derivatives", "attribution no ?deriv(?:ative)?s"),
    "BY-SA": ("copyleft", "attribution share ?alike"),
    "BY": ("permissive", "attribution"),
}


def _version_to_regex(version: str) -> str:
    return version.replace(".0", "(?! [1-9] )(?! [1-9]$)").replace(".", " ")


def _gnu_name_patterns(family: str) -> list[tuple[str, str, str]]:
    title, versions = _GNU_LICENSES[family]
    name = f"(?:{title} license|{family.lower()})"
    separator = f" ?(?:as published by the free software foundation )?(?:either )?{_VERSION_PATTERN}"
    unversioned = (
        f"{name}(?!{separator}(?:{'|'.join(map(_version_to_regex, versions))}))"
    )
    return [
        (
            f"{family}-{version}-{suffix}",
            "copyleft",
            name + separator + _version_to_regex(version) + suffix_pattern,
        )
        for version in versions
        for suffix, suffix_pattern in [
            ("or-later", _OR_LATER_PATTERN),
            ("only", f"(?!{_OR_LATER_PATTERN})(?: 0)?(?: only)?"),
        ]
    ] + [(family, "copyleft", unversioned)]


def _cc_name_patterns(terms: str) -> list[tuple[str, str, str]]:
    category, title = _CC_LICENSES[terms]
    name = f"(?:creative commons|cc) (?:{title}|{terms.lower().replace('-', ' ')})"
    qualifiers = "(?:license )?[34] 0|nc|nd|sa|non ?commercial|no ?deriv|share ?alike"
    versioned = [
        (f"CC-{terms}-{v}.0", category, f"{name} (?:license )?{v} 0") for v in (3, 4)
    ]
    return [*versioned, (f"CC-{terms}", category, f"{name}(?! (?:{qualifiers}))")]


# Licences that a grant can name, as (id, category, name pattern). An unversioned id means that the
# grant specifies no known version.
_LICENSE_NAME_PATTERNS = [
    *(entry for family in _GNU_LICENSES for entry in _gnu_name_patterns(family)),
    *(entry for terms in _CC_LICENSES for entry in _cc_name_patterns(terms)),
    ("Apache-2.0", "permissive", f"apache (?:license )?{_VERSION_PATTERN}2"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl) {_VERSION_PATTERN}2"),
    ("MPL-1.1", "copyleft", f"(?:mozilla public license|mpl) {_VERSION_PATTERN}1 1"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("CC0-1.0", "public_domain", "(?:creative commons )?(?:cc0|cc zero)"),
    ("Unlicense", "public_domain", "unlicense"),
]
# Licences whose full text is identified by its header or first sentence.
_LICENSE_HEADER_PATTERNS = [
    *(
        (
            f"{family}-{v}",
            "copyleft",
            f"^gnu {title} license version {_version_to_regex(v)} {date}",
        )
        for family, (title, dates) in _GNU_LICENSES.items()
        for v, date in dates.items()
    ),
    *(
        (
            f"CC-{terms}-{v}.0",
            category,
            f"^(?:creative commons )?{title} {v} 0 {suffix_pattern}$",
        )
        for terms, (category, title) in _CC_LICENSES.items()
        for v, suffix_pattern in [
            (3, "unported"),
            (4, "international(?: public license)?"),
        ]
    ),
    ("Apache-2.0", "permissive", "^apache license version 2 0 january 2004"),
    ("MPL-2.0", "copyleft", "^mozilla public license version 2 0$"),
    ("MPL-1.1", "copyleft", "^mozilla public license version 1 1$"),
    ("Artistic-1.0", "copyleft", "^the artistic license$"),
    ("CC0-1.0", "public_domain", "^cc0 1 0 universal$"),
    (
        "Unlicense",
        "public_domain",
        "is free and unencumbered software released into the public",
    ),
]

_ANY_NAME_PATTERN = "|".join(pattern for _, _, pattern in _LICENSE_NAME_PATTERNS)
_GRANT_PATTERN = (
    "(?<!not |not be |not made |n t |never |no longer |a work made )"
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|source code form is subject to|spdx license identifier"
    f"|^license(?= (?:{_ANY_NAME_PATTERN}))"
)
# Words that can appear next to licence names in a grant line without changing the terms.
_FILLER_WORDS_PATTERN = (
    "the|an?|and|or|of|either|both|terms|conditions|gnu|licenses?|version|v|[0-9]+|international"
    r"|unported|universal|at your (?:option|choice)|with \S+ exception"
    r"|(?:see|https?|copyright)\b[^\n]*"
    r"|(?=you may not use this file except in compliance)[^\n]*"
)
_RESTRICTION_PATTERN = (
    "non ?commercial|commercial(?:ly)?|(?:use|purposes?) only|only (?:for|if|to|with)"
    "|except(?! in compliance)|unless|provided that|prohibited|forbidden|restrictions?"
)

DECLARATIONS = DeclarationPatterns(
    grant=_GRANT_PATTERN,
    denial="^(?:no (?:part|portion|section|file)s?|nothing|none of|neither)",
    names={
        f"is:{license}": f"(?<!not |not the |not under |not under the )(?:{pattern})"
        for license, _, pattern in _LICENSE_NAME_PATTERNS
    },
    other_name=r"\Aspdx|(?<!\A|the |this |that |such |same |a |any )license|commons",
    other_terms=(
        rf"\A(?:{_GRANT_PATTERN}) (?>(?:{_ANY_NAME_PATTERN}|{_FILLER_WORDS_PATTERN})(?:\x20|$)|(?<= and| or| the)\n)*+\S+"
        rf"|\A(?>(?:{_ANY_NAME_PATTERN})(?: |$)|(?!(?:{_RESTRICTION_PATTERN})(?!\S))\S+ )*+(?:{_RESTRICTION_PATTERN})"
    ),
)

SENTENCE_PATTERNS = {
    **{f"text:{license}": pattern for license, _, pattern in _LICENSE_HEADER_PATTERNS},
    "apache:copy": "you may obtain a copy of the license at",
    "apache:as-is": "unless required by applicable law or agreed to in writing software",
    "apache:see": "see the license for the specific language governing permissions",
    "mit:grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit:notice": "the above copyright notice and this permission notice (?:shall|including)",
    "mit:as-is": "the software is provided as is without warranty of any kind",
    "isc:grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc:as-is": "the software is provided as is and(?= .*disclaims? all warranties)",
    "bsd:grant": "redistribution and use in source and binary forms with or without modification",
    "bsd:source": "redistributions of source code must retain the",
    "bsd:binary": "redistributions in binary form must reproduce the",
    "bsd:advertising": "all advertising materials mentioning features or use of this",
    "bsd:endorse": "used to endorse or promote products derived from this software",
    "bsd:as-is": "this software is provided by(?= .*as is and any express or implied)",
    "reserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
}
# Prefilter: every grant and sentence above contains one of these keywords, so sentences without
# any of them skip regex matching.
KEYWORDS = (
    *(
        "licens",
        "under",
        "software",
        "permission",
        "redistribution",
        "attribution",
        "cc0",
    ),
    *("advertising", "reserv", "réserv", "vorbehalten"),
)

_BSD_CLAUSES = ("bsd:grant", "bsd:source", "bsd:binary")

# Rules are applied in order. Sentences consumed by one rule cannot match a later rule.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd:advertising", "bsd:endorse", "bsd:as-is"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd:endorse", "bsd:as-is")),
    Rule("BSD-2-Clause", "permissive", (*_BSD_CLAUSES, "bsd:as-is")),
    Rule("MIT", "permissive", ("mit:grant", "mit:notice", "mit:as-is")),
    Rule("MIT", "permissive", ("mit:grant", "mit:notice")),
    Rule("MIT-0", "permissive", ("mit:grant", "mit:as-is")),
    Rule("ISC", "permissive", ("isc:grant", "isc:as-is")),
    Rule(
        "Apache-2.0",
        "permissive",
        ("is:Apache-2.0", "apache:copy", "apache:as-is", "apache:see"),
    ),
    Rule("Apache-2.0", "permissive", ("is:Apache-2.0", "apache:copy")),
    *(
        Rule(license, category, (f"text:{license}",))
        for license, category, _ in _LICENSE_HEADER_PATTERNS
    ),
    *(
        Rule(license, category, (f"is:{license}",))
        for license, category, _ in _LICENSE_NAME_PATTERNS
    ),
    Rule("All-Rights-Reserved", "proprietary", ("reserved",)),
)
