"""Synthetic annotated sentences for training the span model when no real examples are available.

Each sentence consists of a prefix, a random value generated from a mask, and a suffix. In a mask,
``#`` is a digit, ``^`` an uppercase letter, ``~`` a lowercase letter, ``%`` a hexadecimal digit and
``*`` any alphanumeric character.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm.columns import nested_literal

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}
_PLAIN = ["", "It is ", "and then ", "Details: ", "see ", "Das ist ", "que le "]
_NON_PII_PREFIXES = [
    *(
        "Order ",
        "invoice no. ",
        "ISBN ",
        "SKU: ",
        "ref=",
        "serial number ",
        "Tracking: ",
    ),
    *(
        "version ",
        "commit ",
        "sha256: ",
        "checksum=",
        "Total: ",
        "published ",
        "updated on ",
    ),
]
_SUFFIXES = [
    "",
    " today.",
    ", thanks.",
    " and more",
    "\nNext line.",
    " und so weiter",
    ". Then",
]

_PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
]
_NUMBER_FORMATS = [
    "########",
    "#########",
    "##########",
    "0##########",
    "### ### ###",
    "0## #######",
]
_LONG_NUMBER_FORMATS = [
    "############",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
]
_DATE_FORMATS = ["19##-0#-1#", "20##-1#-0#", "1#/0#/19##", "2#.0#.19##", "#/#/##"]
_TOKEN_FORMATS = ["%" * 18, "%" * 32, "%" * 40, "%" * 64, "*" * 20, "*" * 32]
_PASSWORD_TEMPLATES = [
    "~~~~~~#",
    "^~~~~~##!",
    "********",
    "~~~~_~~~~##",
    "************",
]
_PRIVATE_KEY_TEMPLATES = [
    f"-----BEGIN {key_type}PRIVATE KEY-----" + ("\n" + "*" * 64) * num_lines + footer
    for key_type, num_lines in [("", 1), ("RSA ", 3), ("OPENSSH ", 2)]
    for footer in ("", f"\n****==\n-----END {key_type}PRIVATE KEY-----")
]

# Tuples of (kind, prefixes, masks). The kind is None for negative (non-PII) examples.
_CASES = [
    (
        "spelled_email",
        [*_PLAIN, "Email: ", "write to ", "contact "],
        [
            *("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~~.org", "~~~~#[at]~~~~.de"),
            *("~~~~~~ (at) ~~~~~~~ (dot) net", "~~~~~ at ~~~~~~ dot com"),
        ],
    ),
    (
        None,
        ["the dot ", "a dot com, "],
        ["look at ~~~~~.com", "hosted at ~~~.~~~~.org"],
    ),
    (
        "ipv6",
        [*_PLAIN, "IP ", "client "],
        [
            "2###:%%%:%%%%:%%%%:%%%:%%%%:%%%:%%%%",
            "2###:%%%::%%%%:%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
        ],
    ),
    (
        None,
        [*_PLAIN, "at ", "from "],
        ["1#:##:##", "#:##:##", "##:##:##:##", "#:#:#", "add::face"],
    ),
    ("local_phone", _PLAIN, _PHONE_FORMATS),
    (
        "local_phone",
        ["Phone: ", "call me on ", "Tel. ", "fax ", "Telefon "],
        _PHONE_FORMATS + _NUMBER_FORMATS,
    ),
    ("national_id", _PLAIN, ["###-##-####"]),
    (
        "national_id",
        ["SSN: ", "my social security number is ", "passport "],
        ["###-##-####", "#########", "### ## ####"],
    ),
    (
        "account",
        [*_PLAIN, "IBAN: ", "account "],
        [
            *(
                "DE## #### #### #### #### ##",
                "DE####################",
                "NL##^^^^##########",
            ),
            *("GB## ^^^^ #### #### #### ##", "FR## #### #### #### #### #### ###"),
        ],
    ),
    (
        None,
        _PLAIN + _NON_PII_PREFIXES,
        ["X^##^^^^####", "Q^########^^^^", "Z^## #### ####"],
    ),
    (
        "account",
        ["account number ", "Card: ", "Konto ", "my card is "],
        _NUMBER_FORMATS + _LONG_NUMBER_FORMATS,
    ),
    (
        "birth_date",
        ["born on ", "DOB: ", "date of birth ", "geboren am ", "né le "],
        _DATE_FORMATS,
    ),
    (
        "secret",
        [*_PLAIN, "key: ", "token="],
        [
            "AKIA^^#^^^^^#^^^^^^^",
            "AKIA" + "^" * 16,
            "ghp_#" + "*" * 35,
            "sk-#" + "*" * 31,
        ],
    ),
    (
        "secret",
        [
            "password=",
            "Password: ",
            'token = "',
            "api_key='",
            "DB_SECRET=",
            '"passwd": "',
        ],
        _TOKEN_FORMATS + _PASSWORD_TEMPLATES,
    ),
    (
        "secret",
        ["Bearer ", "the token is ", "API key "],
        ["#" + mask for mask in _TOKEN_FORMATS],
    ),
    (
        "secret",
        ["my password is ", "The password is ", "Das Passwort ist "],
        _PASSWORD_TEMPLATES,
    ),
    (
        None,
        ["my password is ", "The password is "],
        ["~~~~~~", "~~~~~~~~", "~~~~~~~~~."],
    ),
    (
        "url_login",
        ["https://", "see ftp://", "url=mysql://", "jdbc://", "at redis://"],
        [
            f"{user}:{password}"
            for user in ("", "~~~~~")
            for password in _PASSWORD_TEMPLATES + _TOKEN_FORMATS[:2]
        ],
    ),
    (
        "private_key",
        [*_PLAIN, *_NON_PII_PREFIXES, "key: ", "cat id.pem\n"],
        _PRIVATE_KEY_TEMPLATES,
    ),
    (None, _PLAIN + _NON_PII_PREFIXES, _NUMBER_FORMATS + _LONG_NUMBER_FORMATS),
    (None, _PLAIN + _NON_PII_PREFIXES, _DATE_FORMATS),
    (
        None,
        _PLAIN + _NON_PII_PREFIXES,
        [*_TOKEN_FORMATS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
    ),
    (
        None,
        _NON_PII_PREFIXES,
        ["###-###-####", "###-##-####", "978-#-###-#####-#", "#.##.####"],
    ),
    (
        None,
        _PLAIN,
        ["19##-20##", "## ### ###", "###.###.###.###", "## ## ## ## ## ##", "###.####"],
    ),
    (
        None,
        [*_PLAIN, "name=", 'type = "', "Note: ", "https:"],
        [*_PASSWORD_TEMPLATES, "//~~~.org/~~~~/#####"],
    ),
    (
        None,
        ["The key: ", "password: ", "token = ", "colour="],
        ["~~~~~~~~", "^~~~~~~", "get_~~~()"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 7000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows with ground-truth ``spans`` of ``kind``, ``start`` and ``end``.

    Sentences with the same ``template`` differ only in their random characters and suffix.
    """

    def random_index(size: Column, salt: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", salt), size).cast("int")

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_index(F.size(options), F.lit(salt))]

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            nested_literal(_ALPHABETS, "map<string, string>")[symbol], symbol
        )
        return F.substr(
            alphabet, random_index(F.length(alphabet), position) + 1, F.lit(1)
        )

    cases = nested_literal(
        [
            {"kind": kind, "leads": prefixes, "masks": masks}
            for kind, prefixes, masks in _CASES
        ],
        "array<struct<kind: string, leads: array<string>, masks: array<string>>>",
    )
    sampled_cases = spark.range(num_examples).withColumn(
        "case", random_choice(cases, "case")
    )
    mask = random_choice(F.col("case.masks"), "mask")
    sentence_parts = sampled_cases.select(
        "case.kind",
        random_choice(F.col("case.leads"), "lead").alias("lead"),
        mask.alias("mask"),
        F.array_join(F.transform(F.split(mask, ""), fill_placeholder), "").alias(
            "value"
        ),
        random_choice(nested_literal(_SUFFIXES, "array<string>"), "ending").alias(
            "ending"
        ),
    )
    closing_quote = F.regexp_extract("lead", "[\"']$", 0)
    terminator = F.when(F.col("kind") == "url_login", "@host/path").otherwise(
        closing_quote
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return sentence_parts.select(
        F.concat("lead", "value", terminator, "ending").alias("text"),
        F.concat("lead", "mask").alias("template"),
        F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
