"""Predict a channel's type from its posts, for channels whose name matches no rule."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.defaults import CHANNEL_RULES, FALLBACK_CHANNEL_TYPE
from channelmart.functions.text import distinct_terms, type_by_name
from channelmart.operators.marts import Rules
from channelmart.session import materialize

_SMOOTHING = 0.5


def classify_channels(posts: DataFrame, rules: Rules = CHANNEL_RULES) -> DataFrame:
    """Return each channel's ``rule_type``, and the ``predicted_type`` with its ``probability``.

    The model is naive Bayes, trained on the terms of channels labelled by a name rule. It is just
    a table of counts, so leave-one-out evaluation needs no retraining: each labelled channel's own
    counts are subtracted when it is scored.
    """
    labels = list(
        dict.fromkeys([FALLBACK_CHANNEL_TYPE, *(label for _, label in rules)])
    )
    term_weights = materialize(
        posts.select(
            "channel_name", F.explode_outer(distinct_terms(F.col("message_text")))
        )
        .toDF("channel_name", "term")
        .groupBy("channel_name", "term")
        .agg(F.log1p(F.count("term")).alias("weight"))
        .withColumn("rule_type", type_by_name(F.col("channel_name"), rules))
    )

    def own_weight(label: str, weight_col: str = "weight") -> Column:
        return F.when(F.col("rule_type") == label, F.col(weight_col)).otherwise(0.0)

    counts = F.array(*(F.sum(own_weight(label)) for label in labels)).alias("uses")
    model = materialize(
        term_weights.dropna().groupBy("term").agg(counts, F.count("*").alias("users"))
    )
    vocab_size, *totals = model.agg(
        F.count("*"), *(F.sum(F.col("uses")[i]) for i in range(len(labels)))
    ).first()

    # A term counts as evidence only if another labelled channel uses it.
    other_channel_count = F.col("users") - F.col("rule_type").isNotNull().cast("int")
    evidence = F.when(other_channel_count > 0, F.col("weight")).otherwise(0.0)
    log_numerators = [
        F.zeroifnull(
            F.sum(evidence * F.log(F.col("uses")[i] - own_weight(label) + _SMOOTHING))
        )
        for i, label in enumerate(labels)
    ]
    channels = (
        term_weights.join(model, "term", "left")
        .groupBy("channel_name", "rule_type")
        .agg(
            F.array(*log_numerators).alias("fits"),
            F.sum(evidence).alias("evidence"),
            F.sum("weight").alias("length"),
            F.count_if(other_channel_count == 0).alias("own_terms"),
        )
    )
    pseudocounts = _SMOOTHING * (vocab_size + 1 - F.col("own_terms"))
    scores = [
        F.col("fits")[i]
        - F.col("evidence")
        * F.log((total or 0) - own_weight(label, "length") + pseudocounts)
        for i, (label, total) in enumerate(zip(labels, totals, strict=True))
    ]
    return _predict_most_likely_type(channels, labels, scores)


def _predict_most_likely_type(
    channels: DataFrame, labels: list[str], scores: list[Column]
) -> DataFrame:
    # Terms are far from independent, so scale the scores to stop the softmax saturating at 0 or 1.
    scaled_scores = F.array(
        *(score / F.sqrt(1 + F.col("evidence")) for score in scores)
    )
    max_score = F.array_max("scores")
    sum_exp = reduce(
        add, (F.exp(F.col("scores")[i] - max_score) for i in range(len(labels)))
    )
    best_label = F.element_at(
        F.lit(labels), F.array_position("scores", max_score).cast("int")
    )
    return channels.withColumn("scores", scaled_scores).select(
        "channel_name",
        "rule_type",
        best_label.alias("predicted_type"),
        (1 / sum_exp).alias("probability"),
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute the leave-one-out accuracy on the labelled channels of each type."""
    is_correct = (F.col("predicted_type") == F.col("rule_type")).cast("int")
    labelled = predictions.dropna(subset="rule_type").groupBy("rule_type")
    return labelled.agg(
        F.count("*").alias("channels"), F.avg(is_correct).alias("accuracy")
    )
