"""Tests for the quality classifier. The low-quality texts in this file are synthetic."""

import random
import zlib

import numpy as np
import pytest

from citygrain.llm import jobs, quality_model
from citygrain.llm.quality_model import (
    filter_low_quality,
    minimise_risk,
    train_and_score_quality,
    train,
)
from tests.llm.corpus import BLANK_TEXTS, make_documents_df, prose
from tests.support import data_dir, make_df


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    scores_df = jobs.quality_scores(spark, input_dir)
    rows = scores_df.join(
        jobs.table(spark, input_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == jobs.table(spark, input_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    assert jobs.trusted_documents(spark, input_dir).filter(jobs.held_out()).isEmpty()


@pytest.mark.parametrize("good_share", [0.3, 0.9, 1.0])
def test_prior_and_classes_are_recovered_without_negative_labels(spark, good_share):
    rng = random.Random(5)
    n_good = int(1_000 * good_share)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:4]} " * 70,
    ]
    texts = [" ".join(prose(rng, rng.randint(30, 120))) for _ in range(1_000)]
    texts[n_good:] = [rng.choice(corruptions)(text) for text in texts[n_good:]]
    docs_df = make_documents_df(spark, enumerate(texts))
    model = train(
        docs_df,
        make_df(spark, zip(range(0, n_good, 2)), "doc_id bigint"),
        max_examples=700,
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    filtered_df = filter_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(n_good))


def test_detects_prose_like_spam_by_vocabulary(spark):
    rng = random.Random(20)
    spam_words = prose(rng, 30)
    texts = [prose(rng, 120) for _ in range(2_400)]
    texts += [
        rng.sample(prose(rng, 60) + rng.choices(spam_words, k=60), 120)
        for _ in range(600)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    scores = train_and_score_quality(
        docs_df, make_df(spark, zip(range(1_200)), "doc_id bigint")
    ).collect()
    is_correct = [
        (score >= 0.5) == (doc_id < 2_400)
        for doc_id, score in scores
        if doc_id >= 1_200
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_non_negative_risk_correction_prevents_overfitting():
    rng = np.random.default_rng(6)
    positives = rng.normal(size=(10, 200))
    unlabelled = rng.normal(size=(60, 200))
    weights = minimise_risk(positives, unlabelled, 0.6, np.zeros(200))
    # With this many features, an unbounded risk would reject every unlabelled row.
    assert np.mean(1 / (1 + np.exp(-unlabelled @ weights))) == pytest.approx(
        0.6, abs=0.05
    )


def test_edge_case_rows_get_valid_scores(spark):
    long_text = " ".join(prose(random.Random(7), 250_000))
    rows = [
        *enumerate(BLANK_TEXTS),
        (5, long_text),
        (6, "a b c"),
        (6, "a b c"),
        (None, "a b c"),
    ]
    trusted_df = make_df(spark, zip([0, 5, 6, 6, None, 99]), "doc_id bigint")
    scores = (
        train_and_score_quality(make_documents_df(spark, rows), trusted_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scores] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert scores[0].score == scores[-1].score and scores[1].score == 0


def test_handles_empty_training_set(spark):
    empty_trusted_df = make_df(spark, [], "doc_id bigint")
    scores_df = train_and_score_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]), empty_trusted_df
    )
    assert dict(scores_df.collect()) == {1: 0.5, 2: 0.0}
    assert (
        train_and_score_quality(
            make_documents_df(spark, []), empty_trusted_df
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "shift", [0.0, -3.0], ids=["risk above zero", "risk below zero"]
)
def test_risk_gradient_matches_finite_differences(monkeypatch, shift):
    rng = np.random.default_rng(1)
    prior = 0.6
    weights = np.array([0.9, 0.4, 0.2])
    positives = rng.normal(size=(40, 3))
    unlabelled = rng.normal(shift, size=(60, 3))

    def objective(coefficients: np.ndarray) -> float:
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-features @ coefficients)))
            for features in (positives, unlabelled)
        )
        negative_risk = unlabelled_mean - prior * positive_mean
        assert (negative_risk < 0) == (shift < 0)
        return -negative_risk if shift else prior * (1 - positive_mean) + negative_risk

    monkeypatch.setattr(
        quality_model, "_descend", lambda start, gradient, _: gradient(start)
    )
    numerical_gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(3)
    ]
    analytic_gradient = minimise_risk(positives, unlabelled, prior, weights)
    assert analytic_gradient == pytest.approx(numerical_gradient, rel=1e-5)
