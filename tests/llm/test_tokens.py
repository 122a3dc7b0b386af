from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelmart.llm import token_store
from channelmart.llm.token_store import read_token_store, write_token_store
from channelmart.llm.tokens import ID_TYPE, Encoder, read_tokenizer
from tests.helpers import collect_in_order
from tests.llm.corpus import make_documents, prose, with_clashing_columns

TOKENIZER_DEFINITION = read_tokenizer("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)
FRAGMENTS = [
    *"ab1'.é語😀\0 \n\t\x1c\x85\xa0 　",
    " ",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(ids_of, texts))


@pytest.mark.parametrize("remembered", [0, 25, 10_000])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, remembered):
    monkeypatch.setattr("channelmart.llm.tokens._REMEMBERED_WORDS", remembered)
    encoder = Encoder(TOKENIZER_DEFINITION)
    for texts in (
        [prose(0, 20)],
        [prose(1), ""],
        [prose(0, 20)],
        [""],
        [prose(2), prose(1)],
    ):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert list(map(unpacked, encoded)) == list(map(ids_of, texts))


def test_normalising_tokenizer_encodes_full_text():
    definition = read_tokenizer("word_bpe_49k.json")
    (encoded,) = Encoder(definition).encode(pa.array(["Some  MIXED text"])).to_pylist()
    assert unpacked(encoded) == ids_of(
        "Some  MIXED text", Tokenizer.from_str(definition)
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [(None, "no id"), (-5, None), (-4, ""), (-3, "a"), (-3, "b"), (-3, "b")]
    rows += [(n, prose(n, 40)) for n in range(400)] + [(2**40, prose(0, 300_000))]
    store_dir = tmp_path_factory.mktemp("store")
    write_token_store(
        with_clashing_columns(make_documents(spark, rows[::-1])),
        str(store_dir),
        TOKENIZER_DEFINITION,
    )
    return store_dir, rows


def test_store_round_trips_all_rows_in_doc_id_order(spark, stored):
    store_dir, rows = stored
    actual = collect_in_order(read_token_store(spark, str(store_dir)).orderBy("start"))
    expected = [ids_of(text) for _, text in rows]
    assert [doc_id for doc_id, _, _ in actual] == [doc_id for doc_id, _ in rows]
    assert [unpacked(ids) for _, _, ids in actual] == expected
    assert [start for _, start, _ in actual] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()


def test_reads_single_document_by_id(spark, stored):
    (ids,) = collect_in_order(
        read_token_store(spark, str(stored[0]), F.col("doc_id") == 7), "ids"
    )
    assert unpacked(ids) == ids_of(prose(7, 40))


def test_dictionary_improves_compression_of_short_documents(spark, stored):
    index_df = spark.read.parquet(f"{stored[0]}/documents").filter(
        "doc_id BETWEEN 0 AND 399"
    )
    payloads = (np.array(ids_of(prose(n, 40)), "<u2").tobytes() for n in range(400))
    assert sum(collect_in_order(index_df, "n_bytes")) < 0.9 * sum(
        len(zstandard.compress(p)) for p in payloads
    )


@pytest.mark.parametrize(
    ("texts", "words", "copies"), [(300, 900, 1), (1, 9_000, 1), (1, 9, 20_000)]
)
def test_trains_dictionary_on_long_or_duplicate_texts(
    spark, tmp_path, texts, words, copies
):
    rows = [(n, prose(n, words)) for n in range(texts)] * copies
    write_token_store(make_documents(spark, rows), str(tmp_path), TOKENIZER_DEFINITION)
    assert zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    ).dict_id()


def test_write_fails_if_store_exists(spark, stored):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, []), str(stored[0]), TOKENIZER_DEFINITION
        )


def test_read_rejects_mismatched_dictionary(spark, tmp_path):
    write_token_store(
        make_documents(spark, [(1, "one")]), str(tmp_path), TOKENIZER_DEFINITION
    )
    (tmp_path / "dictionary.zstd").write_bytes(b"something else")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), TOKENIZER_DEFINITION)
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_read_ignores_shards_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shard = token_store._write_shard

    def fail_first_task_attempt(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the task")

    monkeypatch.setattr(token_store, "_write_shard", fail_first_task_attempt)
    write_token_store(
        make_documents(spark, [(n, prose(n)) for n in range(4)]),
        str(tmp_path),
        TOKENIZER_DEFINITION,
    )
    actual = collect_in_order(
        read_token_store(spark, str(tmp_path)).orderBy("start"), "ids"
    )
    assert list(map(unpacked, actual)) == [ids_of(prose(n)) for n in range(4)]
    assert (
        len(list(tmp_path.glob("shards/*")))
        == 2 * spark.read.load(f"{tmp_path}/manifest").count()
    )
