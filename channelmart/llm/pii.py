"""PII detection and redaction using only native Spark expressions, with no shuffle.

Emails, IP addresses, card numbers and international phone numbers are detected by rules alone.
For ambiguous kinds, loose patterns generate overlapping candidate spans, boosted trees score each
on its format and context, and a per-kind threshold calibrated on held-out examples filters them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.binding import let
from channelmart.llm.boosting import BoostedTrees, fit_calibration, fit_trees
from channelmart.llm.columns import nested_literal, prefix_scan, text_or_empty
from channelmart.llm.label_model import sigmoid
from channelmart.llm.pii_candidates import (
    BASE_GENERATORS,
    BASE_KINDS,
    KINDS,
    LOOSE_GENERATORS,
    find_candidates,
    features,
    passes_check,
)

_HELD_OUT_EVERY = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        margin = let(features(candidate), self.trees.margin)
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))


def fit_span_model(
    examples: DataFrame,
    target_precision: float = 0.97,
    max_candidates: int = 20_000,
    num_trees: int = 50,
    max_depth: int = 5,
) -> SpanModel:
    """Train on at most ``max_candidates`` candidates from texts with ground-truth ``spans``.

    A quarter of the texts is held out, grouped by ``template`` if that column exists. The held-out
    set is used to calibrate margins to probabilities and to choose, for each kind, the lowest
    threshold of at least 0.5 that meets ``target_precision``.
    """

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == F.col("c.start")) & (
            span["end"] == F.col("c.end")
        )
        return same_offsets & (span["kind"] == _kind_name(F.col("c")))

    candidates = let(
        text_or_empty(),
        lambda text: find_candidates(text, F.lit(True), LOOSE_GENERATORS),
    )
    labelled = examples.withColumn("c", F.explode_outer(candidates)).select(
        features(F.col("c")).alias("features"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False)),
        "c.kind",
        F.xxhash64("template" if "template" in examples.columns else "text").alias(
            "draw"
        ),
    )
    labelled_candidates = labelled.filter(F.col("kind").isNotNull())
    rows = (
        labelled_candidates.orderBy("draw", "features").limit(max_candidates).collect()
    )
    if not rows:
        raise ValueError("the examples hold no candidates to learn from")
    feature_matrix, labels, kinds, group_hashes = map(np.array, zip(*rows))
    held_out = (group_hashes % _HELD_OUT_EVERY == 0) & (group_hashes != group_hashes[0])

    model = fit_trees(
        feature_matrix[~held_out], labels[~held_out], num_trees, max_depth
    )
    margins, labels, kinds = (
        model.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind_id], labels[kinds == kind_id], target_precision
        )
        for kind_id, kind in enumerate(KINDS)
    }
    return SpanModel(model, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``probability`` of the PII in ``text``.

    Offsets are in code points, ends are exclusive, and spans are sorted by start, then in ``KINDS``
    order. Base-kind spans are always kept, even if they overlap. Any other span is dropped if it is
    contained in another; for identical offsets, the one with the higher probability is kept.

    Null or empty texts have no spans. Each row is scanned in full and independently, so null ids
    and duplicate rows need no special handling. An existing ``spans`` column is replaced and other
    columns are preserved. Empty input gives empty output.
    """

    def detect_in_text(text: Column) -> Column:
        return let(
            text.rlike("[0-9]"), lambda has_digit: _detect_spans(text, has_digit, model)
        )

    return documents.withColumn("spans", let(text_or_empty(), detect_in_text))


def redact_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span with a ``<KIND>`` placeholder. Overlapping spans share the first one's.

    A text with no spans, including a null text, is returned unchanged.
    """
    spans = F.col(spans_col)

    def redact(utf32_bytes: Column, max_ends: Column) -> Column:
        # UTF-32 allows constant-time offset lookups, whereas UTF-8 must be scanned from the start.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text_col))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_placeholder), ""), suffix
        )

    redacted = let(
        F.encode(text_or_empty(text_col), "UTF-32"),
        lambda utf32_bytes: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: redact(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(F.col(text_col))


def _kind_name(candidate: Column) -> Column:
    return nested_literal(KINDS, "array<string>")[candidate["kind"]]


def _detect_spans(text: Column, has_digit: Column, model: SpanModel) -> Column:
    def to_sortable_span(candidate: Column, probability: Column) -> Column:
        """Build a struct whose field order sorts a span before any spans it contains."""
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("negated_end"),
            (1 - probability).alias("doubt"),
            candidate["kind"].alias("kind"),
        )

    def drop_nested_spans(sorted_spans: Column) -> Column:
        def should_keep(running_min: Column, s: Column, i: Column) -> Column:
            return (
                (s["kind"] < len(BASE_KINDS))
                | (i == 0)
                | (s["negated_end"] < F.get(running_min, i - 1))
            )

        min_negated_ends = prefix_scan(sorted_spans["negated_end"], F.least)
        return let(
            min_negated_ends,
            lambda mins: F.filter(sorted_spans, lambda s, i: should_keep(mins, s, i)),
        )

    def compare_by_start_and_kind(left: Column, right: Column) -> Column:
        same_start = left["start"] == right["start"]
        return F.when(same_start, left["kind"] - right["kind"]).otherwise(
            left["start"] - right["start"]
        )

    def to_output_span(s: Column) -> Column:
        return F.struct(
            _kind_name(s).alias("kind"),
            s["start"].alias("start"),
            (-s["negated_end"]).alias("end"),
            (1 - s["doubt"]).alias("probability"),
        )

    valid_candidates = F.filter(
        find_candidates(text, has_digit, BASE_GENERATORS), passes_check
    )
    base_spans = F.transform(
        valid_candidates, lambda c: to_sortable_span(c, F.lit(1.0))
    )
    loose_candidates = find_candidates(text, has_digit, LOOSE_GENERATORS)
    scored_spans = F.transform(
        loose_candidates, lambda c: to_sortable_span(c, model.probability(c))
    )
    thresholds = nested_literal(
        [model.thresholds[kind] for kind in KINDS], "array<double>"
    )
    accepted_spans = F.filter(
        scored_spans, lambda s: 1 - s["doubt"] >= thresholds[s["kind"]]
    )
    resolved_spans = let(
        F.sort_array(F.concat(base_spans, accepted_spans)), drop_nested_spans
    )
    return F.transform(
        F.array_sort(resolved_spans, compare_by_start_and_kind), to_output_span
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 51):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            break
    return float(threshold)
