"""Test the sharded n-gram automaton against a recursive, dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketry.llm import language_model
from basketry.llm.kernels.ngrams import (
    compress_ints,
    compress_sorted_ints,
    expanded,
    expanded_sorted,
)
from basketry.llm.kernels.routing import ShuffleHop
from basketry.llm.kernels.shards import count_block
from basketry.llm.language_model import BackoffModel, fit_language_model, tokenize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_words,
    generate_text,
    collect_sorted_rows,
)

END_TOKEN = " "


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *reference_words(text), END_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        count = self.counts[ngram]
        n_successors = self.followers[ngram[:-1]]
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (n_successors + 1))
        backoff_prob = self.probability(ngram[1:])
        return (
            (max(count - 1, 0) + n_successors * backoff_prob) / total
            if total
            else backoff_prob
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        ngrams = self.grams(text)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            *scores,
        )


def assert_scores(
    actual: list[tuple], reference_model: ReferenceLanguageModel, rows: list[tuple]
) -> None:
    expected = sort_rows(reference_model.row(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def generate_phrase_text(seed: int) -> str:
    """Generate text from a fixed set of phrases so that a model can learn its word order."""
    rng = random.Random(seed)
    return " ".join(generate_text(rng.randrange(30), 6) for _ in range(8))


@pytest.mark.parametrize(
    ("order", "block_bytes", "shard_tokens"),
    [(1, 1 << 24, 10**6), (2, 1 << 24, 9000), (3, 3000, 2000), (5, 1 << 24, 10**6)],
)
def test_scores_match_reference_model(
    spark, monkeypatch, order, block_bytes, shard_tokens
):
    monkeypatch.setattr("basketry.llm.language_model._TOKENS_AT_ONCE", 300)
    monkeypatch.setattr("basketry.llm.language_model._BITS_PER_HOP", 2)
    train_rows = [
        *((n, generate_phrase_text(n)) for n in range(60)),
        *EDGE_CASE_DOCUMENTS,
        (60, "one"),
        (61, "one one"),
        (62, "one one"),
    ]
    eval_rows = [
        *train_rows,
        *(
            (n, f"{generate_phrase_text(n)} unheard {generate_text(n, 9)}")
            for n in range(100, 120)
        ),
        (None, "ONE one"),
    ]
    corpora = [
        tokenize(documents(spark, rows, clashing=True), block_bytes=block_bytes)
        for rows in (train_rows, eval_rows)
    ]
    model = fit_language_model(corpora[0], order, shard_tokens)
    reference_model = ReferenceLanguageModel([text for _, text in train_rows], order)
    assert (model.n_tokens, model.n_words) == (
        reference_model.totals[()],
        reference_model.followers[()],
    )
    assert_scores(
        collect_sorted_rows(model.score(corpora[1])), reference_model, eval_rows
    )


def test_conditional_probabilities_sum_to_one():
    reference_model = ReferenceLanguageModel(
        [generate_phrase_text(seed) for seed in range(20)], 3
    )
    vocabulary = [ngram[0] for ngram in reference_model.counts if len(ngram) == 1] + [
        "unheard"
    ]
    for ngram in reference_model.grams(generate_phrase_text(99) + " unheard"):
        assert sum(
            reference_model.probability((*ngram[:-1], word)) for word in vocabulary
        ) == pytest.approx(1)


def test_unseen_text_scores_higher_than_shuffled_text(spark, tmp_path):
    fit_language_model(
        tokenize(documents(spark, [(n, generate_phrase_text(n)) for n in range(200)]))
    ).save(f"{tmp_path}/model")
    model = BackoffModel.load(spark, f"{tmp_path}/model")
    words = generate_phrase_text(500).split()
    shuffled_words = random.Random(0).sample(words, len(words))
    ordered_row, shuffled_row = collect_sorted_rows(
        model.score(
            tokenize(
                documents(spark, [(1, " ".join(words)), (2, " ".join(shuffled_words))])
            )
        )
    )
    assert ordered_row[3] == pytest.approx(shuffled_row[3])
    assert ordered_row[4] > ordered_row[3] > shuffled_row[4]


@pytest.mark.parametrize("training", [[], [(1, None)]])
def test_empty_or_null_training_data(spark, training):
    model = fit_language_model(tokenize(documents(spark, training)))
    rows = [(1, "two words"), (2, None)]
    reference_model = ReferenceLanguageModel([text for _, text in training], 3)
    assert_scores(
        collect_sorted_rows(model.score(tokenize(documents(spark, rows)))),
        reference_model,
        rows,
    )
    assert model.score(tokenize(documents(spark, []))).collect() == []


def test_training_filter_matches_no_documents(spark):
    rows = [(1, "two words"), (None, "two words")]
    corpus = tokenize(documents(spark, rows), learn_from=col("doc_id") > 5)
    assert_scores(
        collect_sorted_rows(fit_language_model(corpus).score(corpus)),
        ReferenceLanguageModel([], 3),
        rows,
    )


def test_scoring_shuffles_only_requests_and_responses(spark, monkeypatch, plan_of):
    plans = []
    original_materialize = language_model.materialize_table
    monkeypatch.setattr(
        language_model,
        "materialize_table",
        lambda df: plans.append(plan_of(df)) or original_materialize(df),
    )
    rows = [
        *((n, generate_phrase_text(n)) for n in range(20)),
        (1, generate_phrase_text(1)),
        (None, generate_phrase_text(2)),
        (20, None),
        (21, ""),
    ]
    corpus = tokenize(documents(spark, rows), block_bytes=1000)
    scores_df = fit_language_model(corpus, shard_tokens=500).score(corpus)
    assert [plan.count("Exchange") for plan in plans[-2:]] == [2, 2]
    assert_scores(
        collect_sorted_rows(scores_df),
        ReferenceLanguageModel([text for _, text in rows], 3),
        rows,
    )
    assert not spark.catalog.listTables(pattern="basketry_*")


def test_serialized_counts_are_smaller_than_raw_tokens():
    token_hashes = np.random.default_rng(0).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    rows = count_block(3, token_hashes, 2, ShuffleHop(1, 1))
    assert (
        sum(
            len(value)
            for row in rows
            for value in row.values()
            if isinstance(value, bytes)
        )
        < token_hashes.nbytes
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)), st.booleans())
def test_integer_compression_round_trip(numbers, by_plane):
    values = np.array(numbers, np.uint64)
    assert expanded(compress_ints(values, by_plane)).tolist() == numbers
    assert expanded_sorted(compress_sorted_ints(np.sort(values))).tolist() == sorted(
        numbers
    )
