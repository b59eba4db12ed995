"""Tests for toxicity scoring. The insults are made-up words."""

import random

import numpy as np
import pytest

from tapeworks.llm import pu_learning
from tapeworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

INSULTS = ["grobnik", "Zwazzle!", "SKRÖTCH", "fnordy,"]


def generate_texts(rng, count, toxic):
    def generate_sample():
        words = generate_text(rng, rng.randint(10, 120)).split() + rng.choices(
            INSULTS, k=4 * toxic
        )
        return " ".join(rng.sample(words, len(words)))

    return [generate_sample() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    positive_df = make_documents_df(
        spark, enumerate(generate_texts(rng, 60, True)), clashing=True
    )
    unlabelled_df = make_documents_df(
        spark,
        with_edge_case_rows(
            generate_texts(rng, 60, True) + generate_texts(rng, 540, False)
        ),
    )
    return fit_toxicity(positive_df, unlabelled_df, prior=0.1, max_unlabelled=500)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    rng = random.Random(2)
    rows = enumerate(generate_texts(rng, 200, False) + generate_texts(rng, 200, True))
    docs = make_documents_df(spark, rows, clashing=True)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    doc_ids = {row.doc_id for row in filtered_df.collect()}
    assert doc_ids >= set(range(200)) and len(doc_ids) <= 204


def test_edge_cases_score_as_non_toxic_and_long_texts_are_not_truncated(spark, model):
    toxic_suffix_text = generate_text(random.Random(3), 30_000) + " grobnik" * 3000
    docs = make_documents_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, toxic_suffix_text]]
    )
    scores = {row.text: row.toxicity for row in score_toxicity(docs, model).collect()}
    assert scores.pop(toxic_suffix_text) > 0.5 > max(scores.values())
    assert scores[None] == scores[""] == min(scores.values()) > 0
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("prior", [0, 0.2])
def test_score_falls_back_to_prior_without_positive_examples(spark, prior):
    docs = make_documents_df(spark, [(1, "some text")])
    prior_only_model = fit_toxicity(make_documents_df(spark, []), docs, prior)
    assert score_toxicity(docs, prior_only_model).first().toxicity == pytest.approx(
        prior
    )


def test_estimates_negative_risk_without_labelled_negatives():
    rng = np.random.default_rng(1)
    positives = rng.normal(1, 1, (30_000, 2))
    negatives = rng.normal(-1, 1, (70_000, 2))
    unlabelled = np.vstack([rng.normal(1, 1, (30_000, 2)), negatives])
    weights = np.array([0.7, 0.2])
    delta = np.array([1e-6, 0])
    risk = pu_learning.estimate_risk(weights, positives, unlabelled, 0.3)
    true_risk = 0.7 * pu_learning.sigmoid(negatives @ weights).mean()
    assert risk.negative == pytest.approx(true_risk, abs=0.002)
    perturbed_risk = pu_learning.estimate_risk(
        weights + delta, positives, unlabelled, 0.3
    )
    numerical_gradient = (perturbed_risk.negative - risk.negative) / 1e-6
    assert risk.negative_gradient[0] == pytest.approx(numerical_gradient, rel=1e-3)


def test_risk_stays_non_negative_when_model_can_overfit_positives():
    positives = np.eye(20)
    unlabelled = np.zeros((100, 20))
    weights, bias = pu_learning.fit(positives, unlabelled, prior=0.3, decay=0)
    mean_positive_score = pu_learning.sigmoid(weights + bias).mean()
    assert pu_learning.sigmoid(bias) - 0.3 * mean_positive_score > -0.02
