"""Tests for the maximum-entropy language model."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from curbcast.llm.language_model import (
    TrainingSettings,
    fit_language_model,
    score_documents,
)
from curbcast.llm.maxent import (
    MaxentShape,
    scatter_add_rows,
    add_feature_counts,
    context_rows,
    log10_probabilities,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    tokenize_lowercase,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

MODEL_SHAPE = MaxentShape(rows=64, width=4)
SMALL_TRAINING_SETTINGS = TrainingSettings(
    MODEL_SHAPE, updates=2, max_frequent_words=30
)


def counting(start, words=40):
    return " ".join(f"w{(start + offset) % 20}" for offset in range(words))


TRAINING_ROWS = [
    *enumerate(map(counting, range(300))),
    *((None, text) for text in EDGE_CASE_TEXTS * 2),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents(spark, TRAINING_ROWS), SMALL_TRAINING_SETTINGS
    )


def make_random_inputs():
    rng = np.random.default_rng(0)
    rows = context_rows(
        MODEL_SHAPE, rng.integers(2, 9, 50).astype(np.uint64), np.array([1, 19, 30])
    )
    return (
        rng.normal(
            0, 1, (2, 2, MODEL_SHAPE.features, MODEL_SHAPE.rows, MODEL_SHAPE.width)
        ),
        rows,
        rng.integers(0, 16, 50),
    )


def test_outcome_probabilities_sum_to_one_per_context():
    (weights, _), rows, _ = make_random_inputs()
    total = sum(
        10 ** log10_probabilities(np.exp(weights), rows, np.full(50, outcome))
        for outcome in range(16)
    )
    assert total == pytest.approx(np.ones(50))


def test_gradient_equals_observed_minus_expected_counts():
    (weights, direction), rows, outcomes = make_random_inputs()
    counts = np.zeros((2, *weights.shape))
    add_feature_counts(counts, np.exp(weights), rows, outcomes)
    log_prob_plus, log_prob_minus = (
        log10_probabilities(np.exp(weights + step * direction), rows, outcomes).sum()
        for step in (1e-6, -1e-6)
    )
    assert ((counts[0] - counts[1]) * direction).sum() == pytest.approx(
        math.log(10) * (log_prob_plus - log_prob_minus) / 2e-6, rel=1e-5
    )


@pytest.mark.parametrize("count", [0, 1, 5_000])
def test_scatter_add_matches_numpy_for_skewed_indices(count):
    rng = np.random.default_rng(1)
    rows = rng.zipf(1.3, count) % 300
    vectors = rng.random((count, 4))
    actual, expected = np.ones((2, 300, 4))
    scatter_add_rows(actual, rows, np.pad(vectors, ((0, 1), (0, 0))))
    np.add.at(expected, rows, vectors)
    assert actual == pytest.approx(expected)


def test_outcome_mass_equals_smoothed_counts_plus_unseen_word(model):
    vocabulary = model.vocabulary.toArrow()
    outcomes, _ = model.lexicon.look_up(vocabulary["token"].to_numpy().view(np.uint64))
    unseen_mass = np.arange(16) >= model.lexicon.own_outcomes
    assert (
        np.bincount(outcomes, vocabulary["n"].to_numpy() + 1, 16) + unseen_mass
    ).tolist() == model.masses.tolist()


def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark, model):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in (*tokenize_lowercase(text), None)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "W1 one never ONE",
        "W1 one never ONE",
        counting(0, 100_000),
    ]

    def compute_expected_row(text):
        token_counts = [counts[token] for token in (*tokenize_lowercase(text), None)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return text, len(token_counts), sum(map(bool, token_counts)), score

    docs = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "score"
    )
    scores = score_documents(
        docs, model, keep=("text", "score", *CONFLICTING_COLUMNS)
    ).toArrow()
    assert_same_rows(
        collect_rows(scores.select(["text", "n_tokens", "n_known", "base_score"])),
        list(map(compute_expected_row, texts)),
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    assert_conflicting_columns_preserved(scores)


def test_learns_word_order_with_partial_or_full_vocabulary_broadcast(spark, model):
    docs = make_documents(
        spark,
        [
            (1, counting(3)),
            (2, " ".join(random.Random(1).sample(counting(3).split(), 40))),
        ],
    )
    ordered, shuffled = score_documents(docs, model).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score + 10 > shuffled.score + 10
    broadcast_model = fit_language_model(
        make_documents(spark, TRAINING_ROWS),
        replace(SMALL_TRAINING_SETTINGS, max_frequent_words=10**9),
    )
    assert_same_rows(
        score_documents(docs, broadcast_model), [tuple(ordered), tuple(shuffled)]
    )


def test_model_fitted_on_empty_corpus_scores_documents(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df, SMALL_TRAINING_SETTINGS)
    (row,) = score_documents(make_documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == (
        3,
        0,
        0.0,
        pytest.approx(16),
    )
    assert score_documents(empty_df, model).isEmpty()
