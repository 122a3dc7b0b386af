from __future__ import annotations

from random import Random

import pytest
import regex

from channelmart.llm.license_rules import DECLARATIONS, RULES, SENTENCE_PATTERNS, Rule
from channelmart.llm.licenses import (
    SENTENCE_END_PATTERN,
    Catalogue,
    as_regex,
    scan_licenses,
)
from tests.helpers import collect_in_order, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    prose,
    with_clashing_columns,
)

# Abridged license notices with fictional copyright holders.
MIT = """Copyright (c) 2020 Jo Doe
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = [
    " * Copyright 1999 Example Inc. All rights reserved.",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.",
    " * 3. Neither the name of Example Inc. nor the names of its contributors\n *    may be used"
    " to endorse or promote products derived from this software.",
    " * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND\n * ANY EXPRESS OR IMPLIED WARRANTIES"
    " ARE DISCLAIMED.",
]
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.
# See the License for the specific language governing permissions and
# limitations under the License."""
GPL = """// Frob is free software; you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation; either version 2 of the License, or
// (at your option) any later version."""
COPYRIGHT_LINES = "".join(f"Copyright {year} Jo Doe\n" for year in range(1970, 2020))

CASES = {
    MIT: (["MIT"], "permissive"),
    APACHE: (["Apache-2.0"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "\n".join(BSD): (["BSD-3-Clause", "All-Rights-Reserved"], "permissive"),
    "\r\n".join(BSD[1:4] + BSD[5:]): (["BSD-2-Clause"], "permissive"),
    "\n".join(BSD[:0:-1]): (["Unrecognized"], "unrecognized"),
    MIT.replace("\n\n", "\n\nOne. Two. Three. "): (["Unrecognized"], "unrecognized"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "x | y\nReleased under the MIT Licence.\nLicensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Licensed under the Frobnitz Community License.": (
        ["Unrecognized"],
        "unrecognized",
    ),
    f"{prose(0, 200_000)}\nAll rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "I read about the MIT License and the GPL 3.": ([], "none"),
    COPYRIGHT_LINES + MIT: (["MIT"], "permissive"),
    COPYRIGHT_LINES + GPL: (["GPL-2.0-or-later"], "copyleft"),
    f"The text{' and the 𝔞 figures' * 14} are licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "noncommercial",
    ),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception)\nint x;": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT AND Frobnitz-1.0": (
        ["MIT", "Unrecognized"],
        "unrecognized",
    ),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "It is licensed under the MIT License and the GNU General Public License, version 3.": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "Released under the MIT License for non-commercial use only.": (
        ["MIT", "Unrecognized"],
        "unrecognized",
    ),
    "Released under the MIT License\nexcept for logos.": (
        ["MIT", "Unrecognized"],
        "unrecognized",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": (
        ["CC-BY-NC-4.0"],
        "noncommercial",
    ),
    "No part of this book is licensed under the MIT License.": ([], "none"),
    "Acme Inc. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the GPL.": (["GPL"], "copyleft"),
    "License: LGPLv2.1": (["LGPL-2.1-only"], "copyleft"),
    "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": (
        ["CC0-1.0"],
        "public_domain",
    ),
    "The rooms are available under certain conditions.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scans(spark):
    return dict(
        collect_in_order(
            scan_licenses(make_documents(spark, enumerate(CASES))),
            "doc_id",
            "license_scan",
        )
    )


@pytest.mark.parametrize(("number", "expected"), list(enumerate(CASES.values())))
def test_detects_licenses_and_category(scans, number, expected):
    assert (scans[number].licenses, scans[number].category) == expected


def reference_license_ids(sentence):
    def search(pattern, text):
        return regex.search(as_regex(pattern), text)

    lines = regex.sub(r"(?<=[0-9])\+", " or later ", sentence).split("\n")
    normalized = "\n".join(
        filter(None, (" ".join(regex.findall(r"[^\W_]+", line)) for line in lines))
    )
    matches = [
        (m.start(), name)
        for name, p in SENTENCE_PATTERNS.items()
        if (m := search(p, normalized))
    ]
    grant = search(DECLARATIONS.grant, normalized)
    if grant and not search(DECLARATIONS.denial, normalized[: grant.start()]):
        clause = normalized[grant.start() :]
        name_patterns = DECLARATIONS.names.items()
        name_matches = [
            (grant.start() + m.start(), name)
            for name, p in name_patterns
            if (m := search(p, clause))
        ]
        if search(
            DECLARATIONS.other_terms if name_matches else DECLARATIONS.other_name,
            clause,
        ):
            name_matches.append((grant.start(), "is:other"))
        matches += name_matches
    return "".join(f"<{name}>" for _, name in sorted(matches)) or "?"


def reference_licenses(text):
    normalized = text.lower().replace("licenc", "licens")
    sentences = regex.split(SENTENCE_END_PATTERN.replace(r"\z", r"\Z"), normalized)
    unmatched_tags = "".join(
        reference_license_ids(s) for s in sentences if any(map(str.isalpha, s))
    )
    for rule in RULES:
        unmatched_tags, n_matches = regex.subn(
            r"\??\??".join(f"<{name}>" for name in rule.sentences), "|", unmatched_tags
        )
        yield from [rule.license] * n_matches
    yield from ["Unrecognized"] * ("<" in unmatched_tags)


def test_shuffled_notices_match_reference(spark):
    rng = Random(0)
    notices = [text for text in CASES if text and len(text) < 1_000]
    fragments = [
        *notices,
        *(line for text in notices for line in text.split("\n")),
        prose(1, 9),
    ]
    texts = [rng.choice(" \n").join(rng.choices(fragments, k=4)) for _ in range(400)]
    scanned_df = scan_licenses(make_documents(spark, enumerate(texts)))
    for text, licenses in collect_in_order(scanned_df, "text", "license_scan.licenses"):
        assert licenses == list(dict.fromkeys(reference_licenses(text))), text


def test_supports_custom_catalogue(spark):
    custom_catalogue = Catalogue(
        {"a": "use it", "b": "do not sell it"},
        ["it"],
        [Rule("Own", "copyleft", ("a", "b"))],
    )
    scanned_df = scan_licenses(
        make_documents(spark, [(1, "Use it! Really. Do NOT sell it.")]),
        custom_catalogue,
    )
    assert tuple(scanned_df.first().license_scan) == (["Own"], "copyleft", ["a", "b"])


def test_preserves_null_ids_duplicates_and_extra_columns(spark):
    input_df = with_clashing_columns(
        make_documents(spark, [(None, MIT), (1, GPL), (1, GPL)])
    )
    actual = values(scan_licenses(input_df), "doc_id", "row", "license_scan.category")
    assert actual == [(None, "mine", "permissive"), *[(1, "mine", "copyleft")] * 2]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert_no_python_udfs(scan_licenses(input_df))
