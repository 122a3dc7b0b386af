"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's documents and the snapshot directory. All but the
last preserve their input columns. The first stage rejects null or blank text, and each stage
handles edge cases as documented by its operator in ``channelmart.llm``.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import jaccard_join, mixing, packing, pii, quality, queries
from channelmart.llm.pii_examples import generate_synthetic_examples
from channelmart.llm.tokens import read_tokenizer
from channelmart.session import create_scratch_folder, short_lived_scratch
from channelmart.sources.folders import Folder

_FINISHED = "_FINISHED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents using weak labels, and drop those it rejects."""
    scored = quality.score_quality(
        _select_with_row_struct(docs, "text"), quality.fit_quality_model(docs)
    )
    return scored.filter("keep").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one. Texts are compared in full, without truncation.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` where the text changed.

    All rows are preserved, including duplicates and rows with a null id or text.
    """
    model = pii.fit_span_model(generate_synthetic_examples(spark))
    with_spans = pii.find_personal_data(_select_with_row_struct(docs, "text"), model)
    redacted = with_spans.select("document", pii.redact_spans().alias("text"))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_changed = F.col("text") != F.col("document.text")
        n_chars = F.when(text_changed, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return redacted.select(document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, capped at one epoch to avoid reintroducing duplicates.

    Null and empty texts are never sampled. A null language or source gets the default weight.
    """
    input_df = _select_with_row_struct(docs, "doc_id", "text", "lang", "source")
    return mixing.mix_sources(input_df, replace(queries.RECIPE, max_epochs=1)).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence of at most 2,048 token ids; see ``assemble_sequences``.

    Every row is packed; a null text yields only the EOS token. Only texts over the limit are split.
    """
    chunks = packing.tokenize_and_split(docs, read_tokenizer(queries.TOKENIZER))
    return packing.assemble_sequences(packing.pack_pieces(chunks))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the snapshot's documents, and return the final stage's output.

    Each stage is written to ``<output>/<stage>`` and read back by the next. Rerunning with the same
    ``output`` skips completed stages. Without ``output``, results are written to shared scratch
    space that lasts for the lifetime of the application.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = _resolve_stage_folder(spark, output, name)
        if not folder.exists():
            with short_lived_scratch():
                stage(spark, docs, sf_dir).write.parquet(folder.uri)
            folder.publish_text(_FINISHED, "")
        docs = spark.read.parquet(folder.uri)
    return docs


def _resolve_stage_folder(spark: SparkSession, output: str, name: str) -> Folder:
    """Return the stage's completed folder or the next unused one, skipping incomplete attempts."""
    folder_names = (
        f"{name}-{attempt}" if attempt > 1 else name for attempt in count(1)
    )
    folders = (Folder(spark, f"{output}/{folder_name}") for folder_name in folder_names)
    return next(
        folder for folder in folders if folder.has(_FINISHED) or not folder.exists()
    )


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator output cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("document"))
