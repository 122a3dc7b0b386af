"""Predict a photo's category from its caption, for images that are missing or were never scored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.analytics.engagement import with_latest_category
from channelmart.defaults import IMAGE_CATEGORIES
from channelmart.functions.times import timestamp_literal
from channelmart.models.features import bag_of_words
from channelmart.session import materialize


def categorize_captions(
    posts: DataFrame, raw_detections: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on labelled photo posts before ``train_before`` and classify all other photo posts.

    The model is naive Bayes, stored as a table of counts with one row per term.
    """
    valid_detections = raw_detections.filter(
        F.col("image_category").isin(*IMAGE_CATEGORIES)
    )
    is_before_cutoff = F.col("message_date") < timestamp_literal(train_before)
    captions = materialize(
        with_latest_category(posts.filter("has_media"), valid_detections).select(
            "raw_id",
            "channel_name",
            "message_id",
            F.col("image_category").alias("known_category"),
            (is_before_cutoff & F.col("image_category").isNotNull()).alias(
                "is_training"
            ),
            bag_of_words(),
        )
    )
    training = captions.filter("is_training")
    to_score = captions.filter("NOT is_training")
    categories = sorted(IMAGE_CATEGORIES)
    counts = F.array(
        *(F.count_if(F.col("known_category") == name) for name in categories)
    )
    training_terms = training.select("known_category", F.explode("terms").alias("term"))
    model = materialize(training_terms.groupBy("term").agg(counts.alias("uses")))
    post_counts = training.agg(counts).first()[0]
    term_counts = [F.col("uses")[i] for i in range(len(categories))]
    vocab_size, *term_totals = model.agg(F.count("*"), *map(F.sum, term_counts)).first()

    def score_category(i: int) -> Column:
        log_likelihood = F.log(
            (term_counts[i] + 1) / max((term_totals[i] or 0) + vocab_size, 1)
        )
        # Decimal sums are order-independent, so identical captions get identical predictions.
        total_log_likelihood = F.zeroifnull(F.sum(log_likelihood.cast("decimal(8,6)")))
        return F.log(F.lit(post_counts[i])) + total_log_likelihood

    post_cols = ["raw_id", "channel_name", "message_id", "known_category"]
    scored = (
        to_score.select(*post_cols, F.explode_outer("terms").alias("term"))
        .join(model, "term", "left")
        .groupBy(*post_cols)
        .agg(F.array(*map(score_category, range(len(categories)))).alias("scores"))
    )
    best = F.get(
        F.lit(categories), F.array_position("scores", F.array_max("scores")) - 1
    )
    return scored.select(
        *post_cols, F.coalesce(best, F.lit("other")).alias("predicted_category")
    )


def caption_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of held-out labelled posts and the accuracy on them."""
    is_correct = (F.col("predicted_category") == F.col("known_category")).cast("int")
    return predictions.agg(
        F.count(is_correct).alias("posts"), F.avg(is_correct).alias("accuracy")
    )
