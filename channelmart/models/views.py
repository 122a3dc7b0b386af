"""Predict the view count of a new post.

Log views are modelled as the channel's median level plus the effects of the hour, the weekday,
the presence of a photo and the terms used. The coefficients are shared by all channels.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmart.functions.times import (
    day_of_week,
    timestamp_literal,
    utc_day,
    utc_hour,
)
from channelmart.models.features import bucket_of, encode, bag_of_words
from channelmart.session import materialize

_ITERATIONS = 25
# Strength of the zero-effect prior, in pseudo-observations. Prevents overfitting a short history.
_PRIOR_POSTS = 300
# Clip residuals from the channel's level to limit the influence of viral posts and corrupt counts.
_MAX_EFFECT = 2.0


def predict_views(posts: DataFrame, train_before: datetime) -> DataFrame:
    """Train on posts before ``train_before`` and return ``predicted_views`` for each later post.

    ``baseline_views`` is the prediction from the channel's mean log views alone.
    """
    is_before_cutoff = (F.col("message_date") < timestamp_literal(train_before)).alias(
        "is_early"
    )
    post_cols = ["raw_id", "channel_name", "message_id", "views"]
    buckets = F.concat(
        _context_features(), F.transform(bag_of_words(), bucket_of)
    ).alias("buckets")
    features = materialize(posts.select(*post_cols, is_before_cutoff, buckets))
    history = features.filter("is_early")
    holdout = features.filter("NOT is_early")

    log_views = F.log1p("views")
    # Staging fills missing view counts with 0, so a zero says nothing about the audience.
    has_views = F.col("views") > 0
    median_log_views = F.percentile_approx(F.when(has_views, log_views), 0.5)
    agg_exprs = [median_log_views.alias("level"), F.avg(log_views).alias("mean")]
    global_stats = history.agg(*agg_exprs).fillna(0.0).first().asDict()
    channel_stats = materialize(history.groupBy("channel_name").agg(*agg_exprs))
    holdout = holdout.join(channel_stats, "channel_name", "left").fillna(global_stats)

    if global_stats["level"]:
        examples = history.filter(has_views)
        limit = F.lit(_MAX_EFFECT)
        residual = F.greatest(-limit, F.least(log_views - F.col("level"), limit))
        training = examples.join(channel_stats, "channel_name").withColumn(
            "label", residual
        )
        ridge = LinearRegression(
            solver="l-bfgs",
            maxIter=_ITERATIONS,
            regParam=_PRIOR_POSTS / examples.count() + 0.05,
        )
        vocab = sorted(
            row[0] for row in examples.select(F.explode("buckets")).distinct().collect()
        )
        holdout = ridge.fit(encode(training, vocab)).transform(encode(holdout, vocab))
    else:
        holdout = holdout.withColumn("prediction", F.lit(0.0))
    predicted = F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0))
    return holdout.select(
        *post_cols,
        F.expm1(predicted).alias("predicted_views"),
        F.expm1("mean").alias("baseline_views"),
    )


def _context_features() -> Column:
    """Return the media, hour and weekday features as tokens that never collide with term hashes."""
    return F.array(
        F.concat(F.lit("photo="), "has_media"),
        F.concat(F.lit("hour="), utc_hour("message_date")),
        F.concat(F.lit("day="), day_of_week(utc_day("message_date"))),
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error in log views for the model and the baseline."""
    actual = F.log1p("views")
    return predictions.agg(
        F.count("*").alias("posts"),
        F.avg(F.abs(actual - F.log1p("predicted_views"))).alias("model_error"),
        F.avg(F.abs(actual - F.log1p("baseline_views"))).alias("baseline_error"),
    )
