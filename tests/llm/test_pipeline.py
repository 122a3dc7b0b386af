from __future__ import annotations

import hashlib
import zlib
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from channelmart.llm import queries
from channelmart.llm.tokens import ID_TYPE
from tests.helpers import Stopped, collect_in_order, values, write_tree
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    junk,
    prose,
    with_clashing_columns,
)
from tests.llm.test_pii import reference_spans
from tests.llm.test_tokens import ids_of


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


def unpack_sequences(sequences_df) -> list[tuple[int | None, int, list[int]]]:
    """Return (document ID, chunk index, token IDs) for every chunk in the packed sequences."""
    chunks = []
    for sequence in sequences_df.collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) <= 2048 and sequence.offsets[0] == 0
        token_lists = (
            tokens.tolist() for tokens in np.split(ids, sequence.offsets[1:])
        )
        chunks += zip(sequence.doc_ids, sequence.pieces, token_lists, strict=True)
    return sorted(chunks, key=lambda chunk: (chunk[0] is not None, chunk))


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path):
    clean = [
        *map(prose, range(100)),
        f"{prose(100)} Write to made.up@example.com soon.",
    ]
    texts = [
        *clean,
        prose(0),
        apply_random_edits(prose(1), 0, 1),
        *map(junk, range(24)),
        None,
        "",
    ]
    rows = [
        (n, text, ["en", "de", None][n % 3], f"src{n % 20}")
        for n, text in enumerate(texts)
    ]
    input_df = with_clashing_columns(make_documents(spark, [*rows, rows[5]]))
    input_df = input_df.withColumn("n_chars", F.length("text").cast("bigint"))
    input_df.write.parquet(f"{tmp_path}/documents.parquet")

    *upstream, last = corpus_pipeline.STAGES
    fail = mock.Mock(side_effect=Stopped)
    with mock.patch.object(corpus_pipeline, "STAGES", [*upstream, (last[0], fail)]):
        pytest.raises(
            Stopped, corpus_pipeline.run, spark, str(tmp_path), f"{tmp_path}/out"
        )
    write_tree(tmp_path / "out", {"packing/part-0.parquet": "half written"})
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*((n, fail) for n, _ in upstream), last]
    ):
        packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in upstream]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        values(df, "doc_id", "text") for df in stage_dfs
    )
    assert [doc_id for doc_id, _ in filtered] == sorted([*range(103), 5])
    assert deduplicated == list(enumerate(clean))
    assert redacted == [
        *deduplicated[:-1],
        (100, f"{prose(100)} Write to <EMAIL> soon."),
    ]
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(redacted) and len(set(mixed)) == len(mixed) >= 80
    assert unpack_sequences(packed_df) == [(n, 0, ids_of(text)) for n, text in mixed]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, name, stage):
    rows = [
        (None, prose(0)),
        (1, None),
        (2, ""),
        *[(3, prose(3))] * 2,
        (4, prose(4, 50_000)),
    ]
    result_df = stage(spark, with_clashing_columns(make_documents(spark, rows)), "")
    chunks = unpack_sequences(result_df) if name == "packing" else []
    ids = [doc_id for doc_id, _, _ in chunks] or values(result_df, "doc_id")
    counts = [ids.count(doc_id) for doc_id in (None, 3, 4)]
    match name:
        case "near_duplicates":
            assert counts == [1, 1, 1]
        case "personal_data":
            assert ids == [None, 1, 2, 3, 3, 4]
        case "mixing":
            assert counts[2] == 1 and counts[1] in (0, 2) and {1, 2}.isdisjoint(ids)
        case "packing":
            assert ids == [
                None,
                1,
                2,
                3,
                3,
                *[4] * -(-len(ids_of(rows[-1][1])) // 2048),
            ]
            assert [token for _, _, chunk in chunks[5:] for token in chunk] == ids_of(
                rows[-1][1]
            )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_query_checksums_match_reference_tokens_and_spans(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.001"
    texts = dict(
        collect_in_order(
            queries.read(spark, snapshot_dir, "documents"), "doc_id", "text"
        )
    )
    actual = values(
        queries.stored_tokens(spark, snapshot_dir), "doc_id", "n_tokens", "ids_crc32"
    )
    assert actual == [
        (n, len(ids_of(t)), crc32(ids_of(t))) for n, t in sorted(texts.items())
    ]
    for row in queries.personal_data(spark, snapshot_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert not texts
