"""Tests for the standard queries on the sample corpus, checked against reference SQL or held-out labels."""

import pytest

from curbcast.llm import queries, queries_sql
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, get_query_plan, collect_rows, to_pandas


def assert_matches_expected(actual, expected):
    projected = actual.select(expected.column_names)
    assert projected.schema.types == expected.schema.types
    assert_same_rows(collect_rows(projected), expected)


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return to_pandas(queries.read_corpus_table(spark, data_dir, "labels"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    actual = query(spark, data_dir).toArrow()
    expected = run_corpus_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_matches_expected(actual, expected)


def test_classifier_is_accurate_on_held_out_labels(spark, data_dir, labels):
    scores = to_pandas(queries.quality_scores(spark, data_dir))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    positive_rates = (
        scores[scores.held_out].merge(labels).groupby("quality").predicted.mean()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.2


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    actual = queries.language_model_scores(spark, data_dir).toArrow()
    assert_matches_expected(
        actual, run_corpus_sql(data_dir, queries_sql.UNIGRAM_SCORES)
    )
    held_out_scores = actual.to_pandas().query("held_out")
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.9


def test_quality_rules_match_sql_and_keep_good_documents_without_python_udfs(
    spark, data_dir, labels
):
    verdicts = queries.quality_rule_verdicts(spark, data_dir)
    assert "Python" not in get_query_plan(
        verdicts
    ) and "Exchange" not in get_query_plan(verdicts)
    actual = verdicts.toArrow()
    assert_matches_expected(actual, run_corpus_sql(data_dir, queries_sql.TEXT_MEASURES))
    pass_rates = (
        actual.to_pandas().merge(labels).groupby(["base_failed", "quality"]).kept.mean()
    )
    assert (
        pass_rates[False, 1] > 0.98
        and pass_rates[False, 0] < 0.1
        and not pass_rates[True].any()
    )


def test_language_mix_matches_target_weights(spark, data_dir):
    languages = to_pandas(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    )
    mix = to_pandas(queries.language_mix(spark, data_dir)).merge(languages)
    assert len(mix) == len(languages)
    for column, tolerance in (("rate", 0.002), ("copies", 0.04)):
        token_fractions = (mix[column] * mix.n_tokens).groupby(
            mix.lang
        ).sum() / mix.n_tokens.sum()
        assert token_fractions.to_dict() == pytest.approx(
            queries.LANGUAGE_WEIGHTS, abs=tolerance
        )
