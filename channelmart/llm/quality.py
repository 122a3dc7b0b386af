"""A weakly supervised document quality classifier.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each
labeller's accuracy from their agreement, and the resulting soft labels train a linear scorer over
hashed words and word shapes, which generalises to texts on which the labellers abstain.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.llm.batches import slice_by_bytes, slice_text_batches
from channelmart.llm.columns import text_or_empty
from channelmart.llm.label_model import LabelModel, fit_label_model, sigmoid
from channelmart.llm.quality_signals import LABELLERS, Labeller, TextProfile
from channelmart.llm.sampling import bounded_sample
from channelmart.llm.vectors import to_lists, to_matrix

_BUCKET_BITS = 15
_BATCH_SIZE = 64
_TRAINING_STEPS = 1200
_CORRUPTION_INTERVAL = 12
_LEARNING_RATE = 1.0
# Keeps Adagrad from giving a word that was seen once as much weight as a very frequent shape.
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        profile = TextProfile(texts)
        log_odds = np.full(len(texts), self.bias)
        for rows, buckets, values in profile.features(_BUCKET_BITS):
            log_odds += np.bincount(rows, self.weights[buckets] * values, len(texts))
        return np.where(profile.n_words > 0, sigmoid(log_odds), 0.0)


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_rows: int = 6000,
) -> QualityModel:
    """Fit the label model on every ``text``, and the scorer on at most ``training_rows`` rows.

    Only the counts of distinct vote patterns (at most ``3 ** len(labellers)``) and the sample's
    features are collected to the driver. About a twelfth of the sample is corrupted before
    labelling, so the scorer also learns types of low-quality text that the sample may lack.

    Duplicate rows count once per occurrence. Texts without words do not contribute to training,
    and a model with no training data scores 0.5.
    """

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"votes": to_lists(TextProfile(batch["text"]).votes(labellers))}
            )

    texts = documents.select("doc_id", text_or_empty())
    patterns = (
        texts.mapInArrow(compute_votes, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        to_matrix(patterns["votes"], len(labellers), 0), counts
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            profile = TextProfile(
                pa.array(map(_maybe_corrupt, batch["text"].to_pylist()), pa.utf8())
            )
            buckets, values = _build_sparse_features(profile)
            label = label_model.posterior(profile.votes(labellers))
            examples = {
                "draw": batch["draw"],
                "label": label,
                "buckets": buckets,
                "values": values,
            }
            yield pa.record_batch(examples).filter(profile.n_words > 0)

    schema = "draw double, label double, buckets array<smallint>, values array<float>"
    examples = bounded_sample(
        texts,
        training_rows,
        int(counts.sum()),
        lambda df: df.mapInArrow(build_examples, schema),
    )
    return QualityModel(label_model, *_fit_scorer(examples.toArrow().combine_chunks()))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``keep`` (true if the score is at least ``threshold``).

    A null or blank text scores 0. Each row is scored independently on its full text, so null ids
    and duplicate rows need no special handling. Existing columns with either name are
    overwritten, and all others are preserved.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(model.score(texts[chunk]) for chunk in slice_by_bytes(texts))]
            )
        )

    scored = documents.withColumn("quality_score", score(text_or_empty()))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def _maybe_corrupt(text: str) -> str:
    """Occasionally replace the text with base64 noise, a repeated character or a repeated prefix."""
    words = text.split()
    rng = Random(crc32(text.encode()))
    if not words or rng.randrange(_CORRUPTION_INTERVAL):
        return text
    repeated_prefix = " ".join(words[: rng.randint(4, 16)] * rng.randint(20, 60))
    blob = b64encode(rng.randbytes(3 * len(repeated_prefix))).decode()
    return rng.choice(
        [blob, rng.choice(rng.choice(words)) * len(repeated_prefix), repeated_prefix]
    )


def _build_sparse_features(profile: TextProfile) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct hash buckets and their summed feature values."""
    rows, buckets, values = map(np.concatenate, zip(*profile.features(_BUCKET_BITS)))
    unique_keys, inverse = np.unique(
        rows << _BUCKET_BITS | buckets, return_inverse=True
    )
    rows, buckets = np.divmod(unique_keys, 2**_BUCKET_BITS)
    offsets = np.searchsorted(rows, np.arange(len(profile.n_words) + 1)).astype(
        np.int32
    )
    return (
        pa.ListArray.from_arrays(offsets, buckets.astype(np.int16)),
        pa.ListArray.from_arrays(
            offsets, np.bincount(inverse, values).astype(np.float32)
        ),
    )


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with Adagrad. Expects shuffled examples."""
    batches = examples.to_batches(_BATCH_SIZE) if len(examples) else []
    weights = np.zeros(2**_BUCKET_BITS + 1)  # The last element is the bias.
    accumulator = np.full_like(weights, _INITIAL_ACCUMULATOR)
    for step in range(max(_TRAINING_STEPS, len(batches)) if batches else 0):
        batch = batches[step % len(batches)]
        buckets, values = (
            batch[name].flatten().to_numpy() for name in ("buckets", "values")
        )
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["buckets"]))
        log_odds = weights[-1] + np.bincount(
            rows, weights[buckets] * values, len(batch)
        )
        errors = (sigmoid(log_odds) - batch["label"].to_numpy()) / _BATCH_SIZE
        gradient = np.bincount(buckets, errors[rows] * values, len(weights))
        gradient[-1] = errors.sum()
        accumulator += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights[:-1].astype(np.float32), float(weights[-1])
