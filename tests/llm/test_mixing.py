"""Tests for domain posteriors and sampling rate fitting."""

import numpy as np
import pytest

from curbcast.llm.mixing import (
    MixSettings,
    fit_domain_classifier,
    fit_rates,
    replicate_rows,
    with_copy_counts,
    with_posteriors,
)
from curbcast.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import get_query_plan

SYLLABLES = {"north": "an be co", "south": "xu yi zo"}
MEMBERSHIPS_DDL = "doc_id long, n_tokens long, posteriors array<double>"


def test_posteriors_use_full_text(spark):
    labelled_rows = [
        (n, prose(n, 60, SYLLABLES[domain]), domain)
        for n, domain in enumerate(["north", "south"] * 20)
    ]
    mixed_text = (
        f"{prose(1, 100, SYLLABLES['north'])} {prose(2, 30_000, SYLLABLES['south'])}"
    )
    edge_case_rows = [
        (100, mixed_text, None),
        (101, "an", "elsewhere"),
        *((None, text, "north") for text in EDGE_CASE_TEXTS),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, labelled_rows * 2 + edge_case_rows),
        "posteriors",
        "domain",
    )
    model = fit_domain_classifier(
        docs,
        docs.selectExpr("doc_id", "lang as domain"),
        ["north", "south", "unlabelled"],
    )
    memberships = with_posteriors(docs, model)
    assert "Python" not in get_query_plan(
        memberships
    ) and "Exchange" not in get_query_plan(memberships)

    table = memberships.toArrow()
    rows_by_text = {row["text"]: row for row in table.to_pylist()}
    assert all(
        rows_by_text[text]["posteriors"][domain == "south"] > 0.99
        for _, text, domain in labelled_rows
    )
    assert (
        rows_by_text[mixed_text]["posteriors"][1] > 0.99
        and rows_by_text[mixed_text]["n_tokens"] == 30_100
    )
    assert (rows_by_text[None]["n_tokens"], rows_by_text[None]["posteriors"]) == (
        0,
        pytest.approx([0.5, 0.5, 0]),
    )
    assert all(
        sum(row["posteriors"]) == pytest.approx(1) for row in rows_by_text.values()
    )
    assert_conflicting_columns_preserved(table)


def test_soft_memberships_meet_targets_requiring_zero_rates(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 300)
    memberships = create_local_dataframe(
        spark,
        zip([None] * 300, token_counts.tolist(), posteriors.tolist()),
        MEMBERSHIPS_DDL,
    )
    mixture = fit_rates(
        add_conflicting_columns(memberships, "rate"),
        {"a": 1, "b": 2, "c": 2},
        MixSettings(tolerance=2e-4),
    )
    table = mixture.rows.toArrow()
    rates = table["rate"].to_numpy()
    totals = (rates * table["n_tokens"].to_numpy()) @ np.array(
        table["posteriors"].to_pylist()
    )
    assert totals / token_counts.sum() == pytest.approx([0.2, 0.4, 0.4], abs=0.01)
    assert list(mixture.expected_tokens.values()) == pytest.approx(totals)
    assert rates.min() == 0 and rates.max() <= 4 and mixture.steps > 10
    assert_conflicting_columns_preserved(table)


def test_infeasible_target_is_capped_at_max_rate(spark):
    memberships = create_local_dataframe(
        spark,
        [(1, 990, [1.0, 0.0, 0.0]), (2, 5, [0.0, 1.0, 0.0]), (2, 5, [0.0, 1.0, 0.0])],
        MEMBERSHIPS_DDL,
    )
    mixture = fit_rates(memberships, {"plenty": 0.5, "scarce": 0.4, "absent": 0.1})
    assert mixture.wanted_tokens == pytest.approx(
        {"plenty": 500, "scarce": 400, "absent": 100}
    )
    assert mixture.expected_tokens == pytest.approx(
        {"plenty": 500, "scarce": 40, "absent": 0}
    )
    with pytest.raises(ValueError, match="negative"):
        fit_rates(memberships, {"plenty": 1, "scarce": -1, "absent": 1})


def test_mean_copy_count_matches_sampling_rate(spark):
    rates_df = add_conflicting_columns(
        spark.range(20_000).selectExpr("id as doc_id", "id % 2 * 2 + 0.25d as rate")
    )
    copy_counts = (
        replicate_rows(with_copy_counts(rates_df))
        .groupBy("rate", "copy")
        .count()
        .orderBy("rate")
        .collect()
    )
    assert [row["count"] / 10_000 for row in copy_counts] == pytest.approx(
        [0.25, 2.25], abs=0.02
    )


def test_empty_input_returns_empty_mixture(spark):
    docs = make_documents(spark, [])
    model = fit_domain_classifier(
        docs, docs.selectExpr("doc_id", "lang as domain"), ["a", "b"], buckets=16
    )
    assert fit_rates(with_posteriors(docs, model), {"a": 1, "b": 1}).rows.isEmpty()
    assert with_posteriors(
        make_documents(spark, [(1, "text")]), model
    ).first().posteriors == [0.5, 0.5]
