"""Validate sketches against exact counts and models against held-out data."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelmart.analytics import sketches
from channelmart.models import (
    captions,
    channel_types,
    forecast,
    segments,
    topics,
    views,
)
from channelmart.queries import estimates
from channelmart.queries.snapshot import POSTS_SQL, TERMS_SQL, TYPE_SQL, read_posts
from channelmart.tables import RAW_DETECTIONS
from tests.compare import run_sql
from tests.helpers import at, make_df, collect_in_order, make_posts, values


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def sql_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, folder):
    period = "unnest([strftime(message_date, '%Y-%m'), strftime(message_date, '%Y'), 'all']) AS p"
    exact = sql_rows(
        f"""SELECT p, count(DISTINCT raw_id), count(DISTINCT term), count(DISTINCT channel_name)
        FROM (SELECT *, {period} FROM (({POSTS_SQL}) UNION ALL BY NAME ({TERMS_SQL})))
        GROUP BY p ORDER BY p""",
        folder,
    )
    assert values(estimates.approx_distinct_terms(spark, folder)) == [
        (name, count, *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts))
        for name, count, *distinct_counts in exact
    ]


def test_quantiles_are_within_rank_error_bounds(spark, folder):
    exact = dict(
        sql_rows(
            f"SELECT channel_name, list(views) FROM ({POSTS_SQL}) GROUP BY 1", folder
        )
    )
    rows = values(estimates.approx_view_quantiles(spark, folder))
    assert len(rows) == len(exact)
    for channel, count, *quantiles, max_views in rows:
        ranked = list(enumerate(sorted(exact[channel]), 1))
        assert (count, max_views) == ranked[-1]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in [
                v for n, v in ranked if abs(n - q * count) <= 0.005 * count + 1
            ]


def test_frequent_terms_are_within_error_bounds(spark, folder):
    counts = f"SELECT {TYPE_SQL} AS kind, term, count(*) AS n FROM ({TERMS_SQL}) GROUP BY ALL"
    exact = sql_rows(
        f"SELECT *, (sum(n) OVER (PARTITION BY kind))::BIGINT FROM ({counts})", folder
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_in_order(estimates.approx_frequent_terms(spark, folder))
    }
    for channel_type, term, count, total in exact:
        if (channel_type, term) in actual:
            assert count >= 0.001 * total
            assert actual[channel_type, term] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.002 * total


def test_frequent_terms_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    term_counts = {"leader": 30_000, "barely": 600, "toofew": 299}
    text = F.concat(
        F.lit("noise"),
        F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"),
    )
    start = 0
    for term, count in term_counts.items():
        is_term_row = (F.col("id") * 7919 % 300_000).between(start, start + count - 1)
        text = F.when(is_term_row, term).otherwise(text)
        start += count
    posts = spark.range(300_000).select(
        F.lit("shop").alias("channel_name"), text.alias("message_text")
    )
    actual = sketches.frequent_terms(posts)
    assert values(actual, "term", "estimated_mentions", "total_mentions") == [
        (term, pytest.approx(term_counts[term], abs=300), 300_000)
        for term in ("barely", "leader")
    ]


def test_channel_classifier_beats_majority_class_baseline(spark, folder):
    rows = collect_in_order(estimates.channel_type_classifier(spark, folder))
    labelled = [(label, predicted) for _, label, predicted, _ in rows if label]
    majority_count = max(Counter(label for label, _ in labelled).values())
    error_count = sum(label != predicted for label, predicted in labelled)
    assert error_count <= (len(labelled) - majority_count) / 10
    assert all(
        predicted and 1 / 3 <= probability <= 1 for _, _, predicted, probability in rows
    )


def test_channel_is_excluded_from_its_own_training_data(spark):
    texts = {
        "pharma1": "pills",
        "pharma2": "pills",
        "cosmet1": "balm",
        "cosmet2": "balm",
        "mute": None,
    }
    texts |= {
        "chem": "words that nobody else uses",
        "pharma3": "balm unique special",
        "other": "pills",
    }
    posts = make_posts(
        spark,
        ({"channel_name": name, "message_text": text} for name, text in texts.items()),
    )
    predictions = {
        row[0]: row[2:]
        for row in collect_in_order(channel_types.classify_channels(posts))
    }
    assert predictions["pharma3"][0] == "Cosmetics"
    assert predictions["other"][0] == "Pharmaceutical"
    assert (
        predictions["chem"] == predictions["mute"] == ("Medical", pytest.approx(1 / 3))
    )


@pytest.mark.parametrize(("scale", "ratio"), [("sf0.001", 1.0), ("sf0.1", 0.85)])
def test_view_predictions_beat_channel_mean_baseline(spark, data_dir, scale, ratio):
    posts = read_posts(spark, f"{data_dir}/{scale}")
    predictions = views.predict_views(posts, estimates.TRAIN_BEFORE)
    count, model_error, baseline_error = views.prediction_errors(predictions).first()
    assert (
        count == posts.filter(F.col("message_date") >= estimates.TRAIN_BEFORE).count()
    )
    assert model_error < ratio * baseline_error


def test_view_predictions_have_no_target_leakage(spark, data_dir):
    posts = read_posts(spark, f"{data_dir}/sf0.001")
    masked = F.when(
        F.col("message_date") < estimates.TRAIN_BEFORE, F.col("views")
    ).otherwise(7)
    original_predictions, masked_predictions = (
        dict(
            values(
                views.predict_views(df, estimates.TRAIN_BEFORE),
                "raw_id",
                "predicted_views",
            )
        )
        for df in (posts, posts.withColumn("views", masked))
    )
    assert original_predictions == pytest.approx(masked_predictions)


def test_views_are_predicted_for_unseen_channels_without_text(spark):
    posts = make_posts(
        spark, [{"views": 9}, {"channel_name": "new", "message_date": at("2025-06-01")}]
    )
    predictions = views.predict_views(posts, estimates.TRAIN_BEFORE)
    assert values(predictions, "raw_id", "predicted_views") == [(2, pytest.approx(9))]


def test_caption_classifier_beats_majority_class_baseline(spark, folder):
    labelled = estimates.caption_image_category(spark, folder).dropna(
        subset="known_category"
    )
    pairs = collect_in_order(labelled, "known_category", "predicted_category")
    majority_count = max(Counter(label for label, _ in pairs).values())
    assert len(pairs) > 2_000
    assert sum(
        label == predicted for label, predicted in pairs
    ) > majority_count + 0.1 * len(pairs)


def test_rare_term_affects_predictions_in_a_large_vocabulary(spark):
    common = " ".join(map("".join, product("bcdfghjk", repeat=4)))
    rows = [{"message_text": common, "views": 100}] * 5 + [
        {"message_text": "rarity", "views": 700}
    ]
    rows += [
        {"message_text": text, "message_date": at("2025-06-01")}
        for text in ("rarity", "novel")
    ]
    posts = make_posts(spark, (row | {"has_media": True} for row in rows))
    detections = [
        {
            "detection_id": n,
            "message_id": n,
            "channel_name": "shop",
            "image_category": category,
        }
        for n, category in enumerate(["other"] * 3 + ["lifestyle"] * 3, 1)
    ]
    detections[3]["image_category"] = None
    predicted_categories = captions.categorize_captions(
        posts, make_df(spark, RAW_DETECTIONS, detections), at("2025-04-01")
    )
    assert values(
        predicted_categories.filter("raw_id > 6"), "raw_id", "predicted_category"
    ) == [
        (7, "lifestyle"),
        (8, "other"),
    ]
    predicted_views = dict(
        values(
            views.predict_views(posts, at("2025-04-01")), "raw_id", "predicted_views"
        )
    )
    assert predicted_views[7] > predicted_views[8]


def test_captions_without_text_fall_back_to_majority_class(spark):
    categories = ["lifestyle", "promotional", "promotional", "Unknown"]
    detections = [
        {
            "detection_id": n,
            "message_id": n,
            "channel_name": "shop",
            "image_category": category,
        }
        for n, category in enumerate(categories, 1)
    ]
    posts = make_posts(spark, [{"has_media": True}] * 4 + [{}])
    predictions = captions.categorize_captions(
        posts, make_df(spark, RAW_DETECTIONS, detections), at("2025-04-01")
    )
    assert values(predictions, "raw_id", "known_category", "predicted_category") == [
        (4, None, "promotional")
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_dir, scale):
    table = np.array(
        collect_in_order(
            estimates.channel_segments(spark, f"{data_dir}/{scale}").drop(
                "channel_name"
            )
        )
    )
    features = table[:, :4]
    labels = table[:, 4].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.6 * (scaled**2).sum()


def test_identical_channels_share_a_segment(spark):
    actual = segments.channel_segments(
        make_posts(spark, [{"channel_name": name} for name in "ab"])
    )
    assert values(actual, "segment") == [0, 0]


@pytest.mark.parametrize(
    ("scale", "ratio"), [("sf0.001", 1.5), ("sf0.01", 1.0), ("sf0.1", 0.85)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_dir, scale, ratio
):
    folder = f"{data_dir}/{scale}"
    is_recent = (
        f"DATE '{estimates.FORECAST_START}' - message_date::DATE BETWEEN 1 AND 28"
    )
    baseline = dict(
        sql_rows(
            f"SELECT {TYPE_SQL}, count_if({is_recent}) / 28 FROM ({POSTS_SQL}) GROUP BY 1",
            folder,
        )
    )
    rows = collect_in_order(estimates.posting_forecast(spark, folder))
    error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert error <= ratio * sum(
        abs(actual - baseline[channel_type]) for channel_type, _, actual, _ in rows
    )


def test_forecast_has_no_lookahead_bias(spark):
    history = [
        {"message_date": at("2025-05-05") - timedelta(weeks=week)} for week in range(9)
    ] * 30
    future = [
        {"message_date": at("2025-05-12"), "channel_name": name}
        for name in ("shop", "pharma")
    ]
    history_only, with_future = (
        values(
            forecast.posting_forecast(
                make_posts(spark, rows), date(2025, 5, 12), days=2
            )
        )
        for rows in (history, history + future)
    )
    assert [row[3] for row in history_only] == [row[3] for row in with_future]
    assert [row[2] for row in with_future] == [1, 0]
    assert history_only[0][3] > 10 * history_only[1][3]


def test_topic_model_recovers_synthetic_topics_and_ignores_boilerplate(spark):
    rng = Random(8)
    topic_words = {
        "pain": "ache joint muscle cramp relief swelling migraine fever".split(),
        "hair": "shampoo comb curls dye scalp braids shine keratin".split(),
        "baby": "diaper newborn wipes formula rash bath mother feeding".split(),
    }
    rows = [
        {
            "channel_name": f"{name}{n % 3}",
            "message_text": f"dear friends {rng.sample(words, 4)}",
        }
        for name, words in topic_words.items()
        for n in range(150)
    ]
    edge_cases = [
        {"channel_name": "mute"},
        {"channel_name": "terse", "message_text": "once"},
    ]
    topic_shares = topics.post_topics(make_posts(spark, rows + edge_cases), topics=3)
    totals = topic_shares.groupBy("channel_name").sum("share")
    assert values(totals, "sum(share)") == pytest.approx([1] * 10)
    dominant_topics = collect_in_order(
        topic_shares.filter("share > 0.6 AND channel_name != 'terse'"),
        "channel_name",
        "leading_terms",
    )
    assert len(dominant_topics) == 9
    assert all(
        set(terms.split(", ")) == set(topic_words[channel[:4]])
        for channel, terms in dominant_topics
    )
