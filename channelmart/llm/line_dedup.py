"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices.

Only line hashes and positions are shuffled to find duplicates. Counts are partially aggregated
before the shuffle and skewed joins can be split, so it is safe for a line to occur in every
document. Everything runs as Spark expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.llm.columns import text_or_empty
from channelmart.operators.skew import join_lookup
from channelmart.session import materialize

_WHITESPACE = " \t\n\v\f\r"
# Use two 64-bit hashes, because a single hash would have collisions at a few billion lines.
_LINE_KEY = ["line_high", "line_low"]
# Row join key. The text hash distinguishes rows that share an id, and wrapping both in a struct
# makes the join null-safe.
_ROW_COLUMN = "row"


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove repeated lines from each ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared ignoring surrounding whitespace and ASCII case. A
    line of at least ``min_length`` characters that occurs in at least ``min_documents`` documents
    is kept only in its owner, the document with the largest ``doc_id``, which retains every
    occurrence.

    All rows and other columns are preserved; existing ``n_lines`` and ``n_dropped`` columns are
    replaced. Null or empty text counts as one empty line, and text with no dropped lines is
    unchanged. Long texts are not truncated. Rows that share an id count as one document, and each
    keeps the lines owned by that id. Rows with a null id are not counted and never own a line, but
    still have repeated lines removed. Empty input gives an empty result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    rows = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(_ROW_COLUMN),
        F.struct("*").alias("document"),
    )
    lines = materialize(_hash_lines(rows, min_length))
    doc_id = F.col(f"{_ROW_COLUMN}.doc_id")
    repeated_lines = (
        lines.groupBy(*_LINE_KEY)
        .agg(F.count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("owner"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_positions = (
        join_lookup(lines, repeated_lines, _LINE_KEY)
        .filter(~doc_id.eqNullSafe(F.col("owner")))
        .groupBy(_ROW_COLUMN)
        .agg(F.collect_set("position").alias("dropped"))
    )
    cleaned = join_lookup(rows, dropped_positions, [_ROW_COLUMN], "left").select(
        _reassemble_document().alias("document")
    )
    return cleaned.select("document.*")


def _split_lines() -> Column:
    return F.split(text_or_empty("document.text"), "\n")


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hashes of each trimmed line of at least ``min_length`` characters."""
    lines = rows.select(
        _ROW_COLUMN, F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    line = F.col("line")
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    keyed = trimmed.filter(F.length(line) >= min_length).withColumn("key", key)
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEY)
    ]
    return keyed.select(_ROW_COLUMN, "position", *hashes)


def _reassemble_document() -> Column:
    """Rebuild ``document`` without the lines at the ``dropped`` positions, in linear time."""
    dropped = F.col("dropped")

    def rebuild(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        text = F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )
        return (
            F.col("document")
            .withField(
                "text", F.when(dropped.isNull(), F.col("document.text")).otherwise(text)
            )
            .withField("n_lines", F.size(lines).cast("bigint"))
            .withField("n_dropped", F.zeroifnull(F.array_size(dropped)).cast("bigint"))
        )

    return let(_split_lines(), rebuild)
