from __future__ import annotations

from base64 import b64encode

import numpy as np
import pytest

from channelmart.llm import queries
from channelmart.llm.label_model import fit_label_model
from channelmart.llm.quality import fit_quality_model, score_quality
from tests.helpers import values
from tests.llm.corpus import make_documents, junk, prose, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(prose(n, 5 + n % 200) for n in range(400)),
        *map(junk, range(80)),
        None,
        "",
    ]
    return fit_quality_model(
        with_clashing_columns(make_documents(spark, enumerate(texts)))
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.choice([1, -1], 40_000, p=[0.7, 0.3])
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    votes = np.where(rng.random((40_000, 5)) < accuracies, 1, -1) * labels[:, None]
    votes[rng.random(votes.shape) < 0.3] = 0
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)


def test_label_model_is_fixed_point_of_row_wise_em_update():
    rng = np.random.default_rng(1)
    labels = rng.choice([1, -1], (500, 1), p=[0.7, 0.3])
    votes = labels * rng.choice([1, 0, -1], (500, 5), p=[0.65, 0.25, 0.1])
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    def compute_posterior(row: np.ndarray) -> float:
        p_good = model.good_share
        p_bad = 1 - model.good_share
        for vote, sensitivity, specificity in zip(
            row, model.right_on_good, model.right_on_bad
        ):
            p_good *= {1: sensitivity, 0: 1, -1: 1 - sensitivity}[vote]
            p_bad *= {1: 1 - specificity, 0: 1, -1: specificity}[vote]
        return p_good / (p_good + p_bad)

    posteriors = np.array([compute_posterior(row) for row in votes])
    assert model.posterior(votes) == pytest.approx(posteriors)
    assert model.good_share == pytest.approx((posteriors.sum() + 1) / 502, abs=1e-5)
    classes = [
        (1, posteriors, model.right_on_good),
        (-1, 1 - posteriors, model.right_on_bad),
    ]
    for label, weight, fitted in classes:
        expected = [
            (weight[v == label].sum() + 4) / (weight[v != 0].sum() + 5) for v in votes.T
        ]
        assert fitted == pytest.approx(expected, abs=1e-5)


def test_keeps_prose_and_rejects_junk_on_held_out_data(spark, model):
    texts = [*map(prose, range(1000, 1040)), *map(junk, range(1000, 1040))]
    scored_df = score_quality(make_documents(spark, enumerate(texts)), model)
    assert values(scored_df.filter("keep"), "doc_id") == list(range(40))


def test_rejects_junk_types_absent_from_training_data(spark, model):
    blob = b64encode(np.random.default_rng(0).bytes(6_000)).decode()
    texts = ["x" * 5_000, blob, "Buy the best pills in town and get a free gift. " * 50]
    assert (
        values(score_quality(make_documents(spark, enumerate(texts)), model), "keep")
        == [False] * 3
    )


def test_keeps_short_text_with_contact_details(spark, model):
    synthetic_text = (
        "Write to jo.22@mail7.example.com or ring +1 (202) 555-0143 and ask."
    )
    assert (
        score_quality(make_documents(spark, [(1, synthetic_text)]), model).first().keep
    )


def test_scores_edge_case_rows_on_full_text(spark, model):
    junk_after_prose = " ".join([prose(1, 2000), *[junk(2)] * 1000])
    rows = [
        (None, prose(1)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(4)),
        (4, prose(4)),
    ]
    rows += [(5, prose(5, 400_000)), (6, junk_after_prose)]
    scored_df = score_quality(with_clashing_columns(make_documents(spark, rows)), model)
    assert values(scored_df.filter("keep"), "doc_id", "row") == [
        (n, "mine") for n in (None, 4, 4, 5)
    ]
    assert values(scored_df.filter("doc_id < 4"), "quality_score") == [0.0] * 3


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_df = make_documents(spark, [(n, prose(n, 2 + n)) for n in range(150)])
    assert (
        score_quality(clean_df, fit_quality_model(clean_df))
        .filter("NOT keep")
        .isEmpty()
    )


def test_empty_training_data_yields_neutral_score(spark):
    model = fit_quality_model(make_documents(spark, []))
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert values(
        score_quality(make_documents(spark, [(1, "word")]), model), "quality_score"
    ) == [0.5]


def test_predictions_match_held_out_labels(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    labels_df = spark.read.parquet(f"{snapshot_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, snapshot_dir).join(labels_df, "doc_id")
    predictions, labels = np.array(values(scored_df, "keep", "quality")).T
    assert (
        predictions[labels == 1].mean() >= 0.99
        and predictions[labels == 0].mean() <= 0.1
    )
