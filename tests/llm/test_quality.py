"""Tests for the quality classifier and quality rules on small synthetic texts."""

import math
import random
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from itertools import islice, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from curbcast.llm.quality_classifier import (
    ClassifierSettings,
    QualityClassifier,
    Weights,
    split_into_chunks,
    fit_quality_classifier,
    initial_weights,
    filter_quality_documents,
    loss_and_gradient,
)
from curbcast.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from curbcast.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_rows

FAST_CLASSIFIER_SETTINGS = ClassifierSettings(steps=80, sample_documents=60)
LABELS_DDL = "doc_id long, quality int"


def spam(seed, words):
    return prose(seed, words).upper().replace(" ", "$$ ")


def test_chunks_overlap_and_cover_every_byte():
    settings = ClassifierSettings(chunk_bytes=8, overlap_bytes=3)
    texts = [bytes(range(length)) for length in (0, 1, 8, 9, 13, 14, 100)]
    chunks, text_indices = split_into_chunks(pa.array(texts), settings)
    for index, text in enumerate(texts):
        text_chunks = [
            bytes(chunk[chunk < 256].tolist())
            for chunk in chunks[text_indices == index]
        ]
        assert text_chunks and all(chunk in text for chunk in text_chunks)
        assert all(
            any(text[start : start + 4] in chunk for chunk in text_chunks)
            for start in range(len(text))
        )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    template_weights = initial_weights(
        ClassifierSettings(filters=4, hidden_units=5), rng
    )
    weights, direction = (
        Weights(*(rng.normal(0, 0.5, param.shape) for param in template_weights))
        for _ in range(2)
    )
    batch = (rng.integers(250, 257, (6, 2, 20)), np.arange(6) % 2)

    def compute_loss(step):
        return loss_and_gradient(
            Weights(*(w + step * d for w, d in zip(weights, direction))), *batch
        )[0]

    directional_derivative = sum(
        (g * d).sum() for g, d in zip(loss_and_gradient(weights, *batch)[1], direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_classifier_scores_full_text_and_handles_edge_cases(spark):
    training_rows = [
        (doc_id, (prose if doc_id % 2 else spam)(doc_id, 80)) for doc_id in range(100)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in training_rows] + [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 7),
    ]
    model = fit_quality_classifier(
        make_documents(spark, training_rows * 2),
        create_local_dataframe(spark, labels, LABELS_DDL),
        FAST_CLASSIFIER_SETTINGS,
    )

    mixed_rows = [
        (200, prose(1, 200) + spam(2, 20_000)),
        (201, spam(3, 200) + prose(4, 20_000)),
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = add_conflicting_columns(make_documents(spark, mixed_rows + edge_case_rows))
    scores = collect_rows(docs.select("text", model.probability()))
    assert all(0 <= score <= 1 for _, score in scores) and len(scores) == len(
        mixed_rows + edge_case_rows
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])
    filtered = filter_quality_documents(docs, model).toArrow()
    assert (
        set(filtered["doc_id"].to_pylist()) - {None} == {201}
        and filtered.column_names == docs.columns
    )
    assert filter_quality_documents(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_classifier_falls_back_to_prior_when_class_is_missing(spark, marks, expected):
    docs = make_documents(spark, [(1, "good"), (2, None), (3, "BAD$$")])
    model = fit_quality_classifier(
        docs,
        create_local_dataframe(spark, marks, LABELS_DDL),
        replace(FAST_CLASSIFIER_SETTINGS, steps=1),
    )
    assert model.score_texts(pa.array(["", "any text"])).to_pylist() == pytest.approx(
        [expected] * 2
    )


def test_classifier_unpickles_without_curbcast_installed(tmp_path):
    model = QualityClassifier(
        FAST_CLASSIFIER_SETTINGS,
        initial_weights(FAST_CLASSIFIER_SETTINGS, np.random.default_rng(0)),
        0.0,
    )
    unpickle_script = "import pickle, sys; sys.modules['curbcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(model.score_texts),
        cwd=tmp_path,
        check=True,
    )


def reference_quality_metrics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    noisy_texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b\n", "A| ", " \n"], k=length))
        for length in range(0, 120, 3)
    ]
    boundary_texts = [
        f"{prose(1, 9)} {prose(2, n_words)} {prose(1, 9)}" for n_words in (41, 42)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        *boundary_texts,
        prose(3, 19),
        prose(3, 20),
        prose(4, 30_000) * 2,
        None,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "kept", "N_WORDS"
    )
    ratios = fit_likelihood_ratios(docs, docs.select("doc_id"), buckets=64)
    actual = apply_quality_rules(docs, ratios).toArrow()

    metrics = actual.select(
        [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ]
    )
    assert collect_rows(metrics) == [
        reference_quality_metrics(text) for text in actual["text"].to_pylist()
    ]
    assert len(actual) == len(texts) and set(actual["log_ratio"].to_pylist()) == {0.0}
    assert all(
        kept != failed
        for kept, failed in collect_rows(actual.select(["kept", "base_failed"]))
    )
    assert_conflicting_columns_preserved(actual)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs = make_documents(spark, [(1, "a b a"), (2, "c c")])
    trusted_ids = create_local_dataframe(spark, [(1,), (1,), (None,)], "doc_id long")
    ratios = fit_likelihood_ratios(docs, trusted_ids, buckets=4096, smoothing=1.0)
    actual = dict(
        collect_rows(apply_quality_rules(docs, ratios).select("doc_id", "log_ratio"))
    )

    def log_ratio(trusted_count, raw_count):
        return math.log((trusted_count + 1) / (raw_count * 5 / 8 + 1))

    expected = {
        1: (2 * log_ratio(2, 2) + 3 * log_ratio(1, 1)) / 5,
        2: (2 * log_ratio(0, 2) + log_ratio(0, 1)) / 3,
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_repeated_ngram_detection_is_order_sensitive(spark):
    words = [
        word
        for permutation in islice(permutations("abcdefgh"), 0, None, 97)
        for word in permutation
    ]
    docs = make_documents(spark, [(1, " ".join(words))])
    row = apply_quality_rules(
        docs, fit_likelihood_ratios(docs, docs, buckets=16)
    ).first()
    assert row.n_repeat_words == reference_quality_metrics(row.text)[4] < len(words)


def test_quality_rules_handle_empty_input(spark):
    docs = make_documents(spark, [])
    assert apply_quality_rules(
        docs, fit_likelihood_ratios(docs, docs, buckets=16)
    ).isEmpty()
