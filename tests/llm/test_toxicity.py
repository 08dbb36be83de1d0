"""Test positive-unlabelled (PU) training of the toxicity classifier and evaluate it on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketry.llm.kernels.positive_unlabelled import risk_gradient, sigmoid
from basketry.llm.pseudonyms import pseudonymize
from basketry.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def post(doc_id: int) -> tuple[int, str]:
    """Every eighth text is toxic: it holds inflections of insults that are made up for the tests."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(10, 300)).split()
    for _ in range(3 * (doc_id % 8 == 0)):
        insult = rng.choice(["Grubf", "zonkw", "blarg"]) + rng.choice(
            ["ish", "ed!", "er,", "s", "oid", "ness"]
        )
        words.insert(rng.randrange(len(words)), insult)
    return doc_id, " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        [*map(post, range(800)), *EDGE_CASE_DOCUMENTS[:-2], (None, "no id")],
        clashing=True,
    )


@pytest.fixture(scope="module")
def model(training):
    """Fit a model with only half of the toxic documents labelled as positive."""
    return fit_toxicity_model(
        training, training.filter(col("doc_id") % 16 == 0), prior=1 / 8
    )


def test_prior_corrected_risk_gradient_matches_finite_differences():
    is_positive = np.arange(12) < 4
    margins = np.linspace(-1, 1, 12)

    def compute_risk(logits: np.ndarray) -> float:
        positive_mean = sigmoid(logits[:4]).mean()
        unlabelled_mean = sigmoid(logits[4:]).mean()
        return 0.3 * (1 - positive_mean) + max(0, unlabelled_mean - 0.3 * positive_mean)

    numerical_gradient = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    assert risk_gradient(margins, is_positive, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_gradient_is_reversed_for_negative_risk_estimate():
    is_positive = np.arange(12) < 4
    gradient = risk_gradient(np.where(is_positive, 4.0, -4.0), is_positive, 0.3)
    assert (gradient[:4] > 0).all() and (gradient[4:] < 0).all()


def test_classifies_held_out_documents(spark, model):
    scores = model.score(documents(spark, list(map(post, range(1000, 1800))))).collect()
    assert sum(row.predicted != (row.doc_id % 8 == 0) for row in scores) <= 4
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_drops_unlabelled_toxic_training_documents(training, model):
    non_toxic_df = model.drop_toxic(training)
    assert non_toxic_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert (
        non_toxic_df.filter((col("doc_id") % 8 == 0) & (col("doc_id") < 800)).count()
        <= 2
    )
    assert non_toxic_df.count() >= 700


def test_edge_case_documents_are_classified_as_non_toxic(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (None, "no id")]
    scores_df = model.score(
        pseudonymize(documents(spark, rows, clashing=True), "made up for the test")
    )
    assert collect_sorted_rows(scores_df.select("doc_id", "predicted")) == sort_rows(
        (doc_id, 0) for doc_id, _ in rows
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    non_toxic_text = generate_text(5, 30_000)
    scores = collect_sorted_rows(
        model.score(
            documents(
                spark,
                [(1, non_toxic_text), (2, non_toxic_text + " zonkwed grubfs" * 300)],
            )
        )
    )
    assert [predicted for *_, predicted in scores] == [0, 1]


def test_model_respects_size_limits_and_is_independent_of_partitioning(training):
    positives_df = training.filter(col("doc_id") % 8 == 0)
    original_model, repartitioned_model = (
        fit_toxicity_model(docs_df, positives_df, 1 / 8, 30, 200, 5)
        for docs_df in (training, training.repartition(7))
    )
    assert original_model == repartitioned_model and len(original_model.stems) == 5


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(
        fit_toxicity_model(docs_df, docs_df.limit(0), 0.1).score(docs_df)
    ) == [(doc_id, 0.0, 0) for doc_id, _ in rows]


def test_keeps_all_documents_when_positive_examples_have_no_tokens(spark):
    docs_df = documents(spark, [(1, None), (2, "some text"), (3, "more text")])
    assert (
        fit_toxicity_model(docs_df, docs_df.filter("doc_id = 1"), 0.3)
        .drop_toxic(docs_df)
        .count()
        == 3
    )
