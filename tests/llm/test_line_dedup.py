"""Test line deduplication against a reference implementation. All texts are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmart.llm import queries
from channelmart.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_matches_sql
from tests.helpers import settings, values
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents,
    with_clashing_columns,
)

FOOTER = "Subscribe to our newsletter"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows, min_documents, min_length):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_up_to", ["10MB", "-1"])
def test_random_texts_match_brute_force(spark, broadcast_up_to):
    rng = Random(4)
    alphabet = [*"abABéÉİ💊 \t\r\v\f\xa0\x1c", "\n", "\n", "\n"]
    rows = [
        (n % 350, "".join(rng.choices(alphabet, k=rng.randint(0, 40))))
        for n in range(400)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        actual = values(
            drop_repeated_lines(make_documents(spark, rows), 3, 2), *RESULT_COLUMNS
        )
    assert actual == sorted(reference_line_dedup(rows, 3, 2))
    assert sum(row[-1] for row in actual) > 100


def test_keeps_repeated_line_only_in_document_with_highest_id(spark):
    short_line = "nineteen characters"
    rows = [
        (1, f"one\n{FOOTER}\n{short_line}\n\t{FOOTER.upper()} \r\n"),
        (2, f"{FOOTER}\n{short_line}"),
        (9, f"{FOOTER}\n{short_line}\n{FOOTER}"),
        (3, FOOTER),
    ]
    deduplicated_df = drop_repeated_lines(make_documents(spark, rows))
    assert values(deduplicated_df, *RESULT_COLUMNS) == [
        (1, f"one\n{short_line}\n", 5, 2),
        (2, short_line, 2, 1),
        (3, "", 1, 1),
        (9, rows[2][1], 3, 0),
    ]
    assert_no_python_udfs(deduplicated_df)


def test_document_frequency_counts_distinct_doc_ids(spark):
    rows = [
        (1, f"{FOOTER}\n{FOOTER}\n{FOOTER}"),
        (2, FOOTER),
        (2, FOOTER),
        (None, FOOTER),
    ]
    assert (
        values(drop_repeated_lines(make_documents(spark, rows)), "n_dropped") == [0] * 4
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"x\n{FOOTER}"),
        *((n, FOOTER) for n in (3, 3, 4, 5)),
    ]
    input_df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "n_lines", F.lit("mine")
    )
    deduplicated_df = drop_repeated_lines(input_df)
    assert deduplicated_df.columns == [*input_df.columns, "n_dropped"]
    assert set(values(deduplicated_df, "row", "document", "position", "`a.b`")) == {
        ("mine",) * 4
    }
    assert values(deduplicated_df, *RESULT_COLUMNS) == [
        (None, "x", 2, 1),
        (1, None, 1, 0),
        (2, "", 1, 0),
        *((n, "", 1, 1) for n in (3, 3, 4)),
        (5, FOOTER, 1, 0),
    ]
    assert drop_repeated_lines(make_documents(spark, [])).isEmpty()


def test_deduplicates_long_document_without_truncation(spark):
    unique_lines = [
        f"a line that only this document has, number {n}" for n in range(100_000)
    ]
    rows = [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    deduplicated_df = drop_repeated_lines(make_documents(spark, rows)).filter(
        "doc_id = 1"
    )
    assert values(deduplicated_df, *RESULT_COLUMNS) == [
        (1, "\n".join(unique_lines), 199_999, 99_999)
    ]


def test_deduplicated_lines_match_sql_on_snapshot(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    result_df = queries.deduplicated_lines(spark, snapshot_dir)
    assert_matches_sql(result_df, queries.DEDUPLICATED_LINES_SQL, snapshot_dir)
    assert not result_df.filter("n_dropped > 0").isEmpty()
