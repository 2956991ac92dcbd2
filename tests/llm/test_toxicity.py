"""Tests for factorization machine scores, gradients and accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallymart.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from tallymart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df

ROWS = SparseRows(
    np.array([0, 3, 3, 5]), np.array([0, 1, 2, 0, 2]), np.array([1, 2, 0.5, 1, 3])
)


def test_scores_include_pairwise_interactions():
    parameters = np.array([[1, 1, 0], [0, 2, 1], [-1, 0, 1.0]])
    logits = np.array([-1 + 0.5 + (2 * 2 + 0 + 1), -1, -1 - 2])
    scores = FactorizationMachine(-1, parameters).probabilities(ROWS)
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))


def test_gradients_match_finite_differences():
    labels = np.array([1, 0, 0])
    parameters = np.random.default_rng(0).normal(size=(3, 3))

    def log_loss(perturbed_parameters):
        scores = FactorizationMachine(0.2, perturbed_parameters).probabilities(ROWS)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    deltas = 1e-6 * np.eye(9).reshape(9, 3, 3)
    expected = [
        (log_loss(parameters + delta) - log_loss(parameters - delta)) / 2e-6
        for delta in deltas
    ]
    gradients = FactorizationMachine(0.2, parameters).gradients(ROWS, labels)[1]
    assert gradients.ravel() == pytest.approx(expected, abs=1e-6)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="int")


def test_outperforms_linear_model_on_word_interactions(spark):
    # Synthetic XOR data: each word appears in one toxic pair and one non-toxic pair.
    phrase_labels = {
        "crush martians": 1,
        "crush bugs": 0,
        "filthy bugs": 1,
        "filthy martians": 0,
    }
    phrases = random.Random(0).choices(list(phrase_labels), k=1200)
    docs_df = documents(
        spark,
        [(n, f"{phrase} {generate_text(n, 6)}") for n, phrase in enumerate(phrases)],
    )
    labels_df = make_labels_df(
        spark, [(n, phrase_labels[phrase]) for n, phrase in enumerate(phrases[:1000])]
    )

    def compute_accuracy(factors):
        model = fit_toxicity(
            docs_df, labels_df, training=TrainingConfig(factors=factors)
        )
        scores = collect_by_id(score_toxicity(docs_df, model), "score")
        return np.mean(
            [(scores[n] > 0.5) == phrase_labels[phrases[n]] for n in range(1000, 1200)]
        )

    assert compute_accuracy(factors=8) > 0.98
    assert compute_accuracy(factors=0) < 0.8


@pytest.fixture(scope="module")
def insults(spark):
    """Return synthetic documents (every fifth has a mild insult) and labels, both with edge cases."""
    rows = [
        (n, generate_text(n, 20, 50) + (" nitwit" if n % 5 == 0 else ""))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs_df = documents(spark, [*rows, rows[0], (None, "nitwit"), (300, None)])
    edge_case_labels = [(0, 0), (1, None), (None, 1), (300, 0), (999, 1)]
    return with_conflicting_columns(docs_df), with_conflicting_columns(
        make_labels_df(spark, labels + edge_case_labels)
    )


def test_scores_edge_case_texts_and_drop_toxic_preserves_columns(spark, insults):
    model = fit_toxicity(*insults)
    texts = [
        None,
        "",
        generate_text(1, 400_000, 50),
        f"{generate_text(2, 20, 50)} NITWIT! " * 20_000,
        "nitwits",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "")])
    )
    scores = collect_by_id(score_toxicity(docs_df, model), "score")
    assert scores[0] == scores[1] == scores[None] < scores[4]
    non_toxic_df = drop_toxic(docs_df.filter("doc_id IS DISTINCT FROM 4"), model, 0.3)
    assert collect_by_id(non_toxic_df, "score") == dict.fromkeys(
        [0, 1, 2, None], "extra"
    )


def test_model_depends_on_sample_but_not_on_partitioning(insults):
    docs_df, labels_df = insults
    model_a, model_b = (
        fit_toxicity(docs_df.repartition(n), labels_df, 200).machine for n in (1, 5)
    )
    assert np.array_equal(model_a.parameters, model_b.parameters)
    assert fit_toxicity(docs_df, labels_df).machine.bias != model_a.bias


def test_too_few_labels_and_empty_tables(spark, insults):
    docs_df, labels_df = insults
    scores = collect_by_id(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, []))),
        "score",
    )
    assert set(scores.values()) == {0}
    single_class_model = fit_toxicity(docs_df, make_labels_df(spark, [(1, 0)]))
    assert (
        max(
            collect_by_id(score_toxicity(docs_df, single_class_model), "score").values()
        )
        < 0.1
    )
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, fit_toxicity(empty_df, labels_df)).count() == 0
