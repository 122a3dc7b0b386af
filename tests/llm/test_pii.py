"""All addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import random
import re
from base64 import encodebytes

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmart.llm.boosting import fit_trees
from channelmart.llm.pii import find_personal_data, fit_span_model, redact_spans
from channelmart.llm.pii_candidates import BASE_KINDS
from channelmart.llm.pii_examples import generate_synthetic_examples
from tests.helpers import collect_in_order, plan_of, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    prose,
    table,
    with_clashing_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- _(é😀\n019",
    *(
        "a",
        "a@b.c",
        "1.2.3",
        ".4",
        "256",
        "0255",
        "10.0.0.1",
        "+1 (555) 010-0199",
        "555 0100",
    ),
    *("4111 1111 1111 1111", "4111111111111112", "378282246310005"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * d, 10)) for d in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (k, m)
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def redact(spark, model, texts) -> list[str | None]:
    spans_df = find_personal_data(make_documents(spark, enumerate(texts)), model)
    return [text for _, text in values(spans_df.select("doc_id", redact_spans()))]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(2000)]
    spans_df = find_personal_data(make_documents(spark, enumerate(texts)), model)
    for text, spans in collect_in_order(spans_df, "text", "spans"):
        assert [
            span[:3] for span in spans if span.kind in BASE_KINDS
        ] == reference_spans(text), text


def test_classifies_non_base_spans_by_format_and_context(spark, model):
    redactions = {
        "Try my mobile 07700900123 at night.": "Try my mobile <LOCAL_PHONE> at night.",
        "Ring (202) 555-0143 now": "Ring <LOCAL_PHONE> now",
        "Her SSN is 078-05-1120.": "Her SSN is <NATIONAL_ID>.",
        "Pay to DE89 3704 0044 0532 0130 00 please": "Pay to <ACCOUNT> please",
        "He was born 14.02.1987 in Bonn": "He was born <BIRTH_DATE> in Bonn",
        "ask jo.doe [at] example [dot] org": "ask <SPELLED_EMAIL>",
        "from 2001:db8:85a3::8a2e:370:7334 came": "from <IPV6> came",
        'set token = "0e70f4a6352c3ee64db3e2b7abc454bf" first': 'set token = "<SECRET>" first',
        "use password=hunter2x9 there": "use password=<SECRET> there",
    }
    non_pii = [
        *("Your order 07700900123 has shipped.", "It was published 14.02.1987 in Bonn"),
        *(
            "Fixed in commit 0e70f4a6352c3ee64db3e2b7abc454bf today",
            "We meet at 12:30:45 sharp",
        ),
        *("From 1939-1945 on, version 2.0.", "The key: patience", prose(0)),
    ]
    assert redact(spark, model, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_redacts_private_keys_credentials_and_all_list_items(spark, model):
    body = encodebytes(random.Random(0).randbytes(1_197)).decode()
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    redactions = {
        f"Here:\n{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}{end}\nBye": "Here:\n<PRIVATE_KEY>\nBye",
        f"{begin}\n{body}": "<PRIVATE_KEY>\n",
        "postgres://admin:s3cr3tPw9@localhost/db": "postgres://<URL_LOGIN>@localhost/db",
        "my password is hunter2x9": "my password is <SECRET>",
        "Phone: 07700900123, 07700900124 or 07700900125": (
            "Phone: <LOCAL_PHONE>, <LOCAL_PHONE> or <LOCAL_PHONE>"
        ),
        "SSN: 078051120; 078051121": "SSN: <NATIONAL_ID>; <NATIONAL_ID>",
    }
    non_pii = [
        "pages 100-200-3000",
        "Order 07700900123, 07700900124",
        "A password is required",
    ]
    assert redact(spark, model, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def precision_and_recall(examples_df, model) -> tuple[float, float]:
    spans_df = find_personal_data(
        examples_df.withColumnRenamed("spans", "truth"), model
    )
    rows = list(enumerate(spans_df.collect()))
    expected = {(n, *span) for n, row in rows for span in row.truth}
    predicted = {
        (n, *s[:3]) for n, row in rows for s in row.spans if s.kind not in BASE_KINDS
    }
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    precision, recall = precision_and_recall(
        generate_synthetic_examples(spark, 1500, seed=1), model
    )
    assert precision >= 0.95 and recall >= 0.9


def test_generalises_to_held_out_templates(spark, record_property):
    examples_df = generate_synthetic_examples(spark)
    is_held_out = F.crc32("template") % 5 == 0
    span_model = fit_span_model(examples_df.filter(~is_held_out))
    precision, recall = precision_and_recall(
        examples_df.filter(is_held_out), span_model
    )
    record_property("precision_and_recall", (precision, recall))
    assert precision >= 0.9 and recall >= 0.9


def test_redaction_counts_code_points_and_merges_overlaps(spark, model):
    texts = ["😀 a@b.co﻿語 10.0.0.1", "+378282246310005!", "a@1.2.3.4.org", None, ""]
    assert redact(spark, model, texts) == [
        "😀 <EMAIL>﻿語 <IP>",
        "<PHONE>!",
        "<EMAIL>",
        None,
        "",
    ]


def test_redacts_long_texts_in_linear_time(spark, model):
    non_pii = ["7" * 200_000, "x" * 200_000 + " @", "+1" + " " * 200_000]
    many_emails = "é a@b.co" * 20_000
    assert redact(spark, model, [*non_pii, many_emails]) == [
        *non_pii,
        "é <EMAIL>" * 20_000,
    ]


def test_preserves_nulls_duplicates_and_extra_columns(spark, model):
    docs_df = with_clashing_columns(
        make_documents(spark, [(None, "a@b.co"), (1, None), (1, None)])
    )
    result_df = find_personal_data(docs_df, model).select(
        "doc_id", "row", F.size("spans")
    )
    assert values(result_df) == [(None, "mine", 1), (1, "mine", 0), (1, "mine", 0)]
    assert find_personal_data(make_documents(spark, []), model).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles(spark, model):
    result_df = find_personal_data(generate_synthetic_examples(spark), model).select(
        redact_spans()
    )
    assert_no_python_udfs(result_df)
    assert "Exchange" not in plan_of(result_df)


def test_tree_margins_match_between_spark_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (300, 3)).astype(float)
    labels = (features[:, 0] > 4) ^ (features[:, 1] > 6)
    trees = fit_trees(features, labels, count=20, depth=3)
    df = table(spark, "n int, features array<double>", enumerate(features.tolist()))
    margins = [
        margin for _, margin in values(df.select("n", trees.margin(F.col("features"))))
    ]
    assert margins == pytest.approx(trees.margins(features))
    assert ((np.array(margins) > 0) == labels).all()
