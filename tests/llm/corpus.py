"""Synthetic documents and embeddings for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import plan_of

_SYLLABLES = "ba con de fu gi har ko lem ni por ra sit tu vel wo".split()
_FUNCTION_WORDS = "the of and a to in is it".split()
_CLASHING_COLUMNS = """
    row rank node block count path draw size p id digest shard document place position part
    spans keep epoch domain n_tokens offset sequence_id start length a.b
""".split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(2)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text, language, source) tuples; the last two are optional."""
    return table(spark, "doc_id bigint, text string, lang string, source string", rows)


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return table(spark, f"vec_id bigint, embedding array<{element_type}>", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.select("*", *(F.lit("mine").alias(name) for name in _CLASHING_COLUMNS))


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        punctuation = rng.choices(["", ",", "."], [16, 1, 3])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + punctuation

    return (
        " ".join(generate_word() for _ in range(words)).capitalize().rstrip(".,") + "."
    )


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:8] for _ in range(15)),
    ][seed % 4]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(keyword in plan_of(df) for keyword in ("Python", "Pandas", "Arrow"))
