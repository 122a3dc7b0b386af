"""Sketch and ML model queries. Their results are estimates, so they have no SQL equivalents."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import sketches
from channelmart.models import (
    captions,
    channel_types,
    forecast,
    segments,
    topics,
    views,
)
from channelmart.plans.figures import report_metrics
from channelmart.plans.upkeep import summarize_months
from channelmart.queries.snapshot import (
    Source,
    as_of,
    read,
    read_posts,
    read_texts,
    get_stored_warehouse,
    create_scratch_warehouse,
)
from channelmart.session import materialize
from channelmart.sources.warehouse import run_label
from channelmart.tables import RAW_DETECTIONS, RAW_MESSAGES

TRAIN_BEFORE = datetime(2025, 4, 1, tzinfo=UTC)
FORECAST_START = date(2025, 5, 12)


def approx_distinct_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct terms and channels per period."""
    warehouse = create_scratch_warehouse(spark, source, RAW_MESSAGES)
    return sketches.distinct_counts(
        summarize_months(spark, warehouse.root, as_of(source))
    )


def approx_view_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of view counts for each channel."""
    return sketches.view_quantiles(read_posts(spark, source))


def approx_frequent_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent terms for each channel type."""
    return sketches.frequent_terms(read_texts(spark, source))


def channel_type_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each channel's type from its posts and report held-out accuracy per type."""
    predictions = materialize(
        channel_types.classify_channels(read_texts(spark, source))
    )
    _report_model_metrics(
        spark, source, "held-out channels", channel_types.accuracy_by_type(predictions)
    )
    return predictions


def views_prediction(
    spark: SparkSession, source: Source, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict views for posts after the training period and report model and baseline errors."""
    predictions = materialize(
        views.predict_views(read_texts(spark, source), train_before)
    )
    _report_model_metrics(
        spark, source, "held-out views", views.prediction_errors(predictions)
    )
    return predictions.drop("baseline_views")


def caption_image_category(
    spark: SparkSession, source: Source, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict image categories from captions and report held-out accuracy.

    Predictions cover unscored images and those posted after the training period.
    """
    posts = read_posts(spark, source)
    detections = read(spark, source, RAW_DETECTIONS)
    predictions = materialize(
        captions.categorize_captions(posts, detections, train_before)
    )
    _report_model_metrics(
        spark, source, "held-out captions", captions.caption_accuracy(predictions)
    )
    return predictions


def channel_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster similar channels into five segments."""
    return segments.channel_segments(read_posts(spark, source))


def posting_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily post counts per channel type."""
    return forecast.posting_forecast(read_posts(spark, source), start)


def post_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Return post topics with their top terms, and each channel's topic distribution."""
    return topics.post_topics(read_posts(spark, source))


def _report_model_metrics(
    spark: SparkSession, source: Source, title: str, figures: DataFrame
) -> None:
    """Store model metrics in the source's warehouse, falling back to a scratch warehouse."""
    warehouse = get_stored_warehouse(spark, source) or create_scratch_warehouse(
        spark, source
    )
    with warehouse.step(run_label(title, as_of(source)), forget=title) as step:
        report_metrics(step, title, figures, as_of(source))
