"""Tests for the model queries with full-size models on the sample tables. There are no exact expected results, so these
tests check holdout accuracy, consistency between queries, and values that can be recomputed independently.
"""

import functools
import math

import numpy as np
import pandas as pd
import pytest

from curbcast.models.encoding import NUMERIC_INPUTS
from curbcast.operators.scores import PERSISTENCE_MODEL
from curbcast.queries import (
    features_sql,
    inputs_sql,
    live,
    live_sql,
    models,
    monitoring,
    runs,
)
from curbcast.schema import COUNT_COL, LAG_FEATURE_COLUMNS, HOUR_COL, LAGS, ZONE_COL
from tests.support import assert_matches_sql, run_sql, to_pandas

pytestmark = pytest.mark.slow

KEY_COLUMNS = [ZONE_COL, HOUR_COL]


def rmse(predicted, rows):
    return math.sqrt(np.square(predicted - rows[COUNT_COL]).mean())


def mae(predicted, rows):
    return np.abs(predicted - rows[COUNT_COL]).mean()


@pytest.fixture(scope="module")
def inputs(data_dir):
    return run_sql(data_dir, inputs_sql.TREE_INPUTS).to_pandas()


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return functools.cache(lambda query: to_pandas(query(spark, data_dir)))


@pytest.fixture(scope="module")
def predicted_by(result_of, inputs):
    return lambda query: result_of(query).merge(
        inputs, on=[*KEY_COLUMNS, "split", COUNT_COL], validate="1:1"
    )


def filter_by_split(rows, split_name):
    return rows[rows.split == split_name]


def assert_beats_mean_baseline(rows, metric_fn, max_error_ratio):
    train_mean = filter_by_split(rows, "train")[COUNT_COL].mean()
    for _, split_rows in rows.groupby("split"):
        assert metric_fn(
            split_rows.prediction, split_rows
        ) < max_error_ratio * metric_fn(train_mean, split_rows)


@pytest.mark.parametrize(
    "query",
    [models.fit_decision_tree, models.fit_random_forest, models.fit_boosted_trees],
)
def test_tree_models_score_all_valid_rows_and_beat_mean_baseline(
    predicted_by, inputs, query
):
    rows = predicted_by(query)
    train_rows = filter_by_split(rows, "train")
    assert len(rows) == len(inputs)
    assert_beats_mean_baseline(rows, mae, 0.9)
    assert mae(train_rows.prediction, train_rows) < mae(train_rows.lag_1h, train_rows)


def test_decision_tree_predicts_leaf_means(predicted_by):
    leaf_means = (
        filter_by_split(predicted_by(models.fit_decision_tree), "train")
        .groupby("prediction")[COUNT_COL]
        .mean()
    )
    assert len(leaf_means) <= 1_024
    assert list(leaf_means) == pytest.approx(list(leaf_means.index))


@pytest.mark.parametrize(
    "query, error, factor",
    [(models.fit_kernel_svr, mae, 0.9), (models.fit_neural_network, rmse, 0.95)],
)
def test_dense_models_score_all_non_null_zone_rows_and_beat_mean_baseline(
    predicted_by, inputs, query, error, factor
):
    assert len(predicted_by(query)) == inputs[ZONE_COL].count()
    assert_beats_mean_baseline(predicted_by(query), error, factor)


def test_ridge_coefficients_match_closed_form_solution_and_reproduce_predictions(
    predicted_by, result_of
):
    rows = predicted_by(models.fit_ridge)
    terms = result_of(models.ridge_coefficients).set_index("term")
    train_zones = filter_by_split(rows, "train")[ZONE_COL].dropna()
    zones = [
        f"zone_{zone:.0f}" if seen else "zone_unknown"
        for zone, seen in zip(rows[ZONE_COL], rows[ZONE_COL].isin(train_zones))
    ]
    design_matrix = (
        pd.get_dummies(zones, dtype=float)
        .join(rows[list(NUMERIC_INPUTS)])
        .assign(intercept=1.0)
    )
    x = design_matrix[rows.split == "train"]
    y = filter_by_split(rows, "train")[COUNT_COL]
    penalties = 0.1 / y.std(ddof=0) * x.var(ddof=0)
    expected_coefs = np.linalg.solve(
        x.T @ x / len(y) + np.diag(penalties), x.T @ y / len(y)
    )

    assert sorted(terms.index) == sorted(design_matrix)
    assert list(terms.coefficient[design_matrix.columns]) == pytest.approx(
        expected_coefs, abs=1e-6
    )
    assert list(design_matrix @ terms.coefficient) == pytest.approx(
        list(rows.prediction)
    )
    assert list(terms.imp[design_matrix.columns[:-1]]) == pytest.approx(
        list(abs(expected_coefs) * x.std())[:-1], abs=1e-6
    )


def test_leaderboard_matches_individual_model_fits(result_of, predicted_by):
    leaderboard = result_of(models.train_and_select_model).set_index("model")
    fit_queries = {
        "linear_regression": models.fit_ridge,
        "decision_tree": models.fit_decision_tree,
        "random_forest": models.fit_random_forest,
        "gbt": models.fit_boosted_trees,
        "svr_rbf": models.fit_kernel_svr,
        "mlp_regressor": models.fit_neural_network,
    }
    for name, query in fit_queries.items():
        for split, prefix in (("validation", "val"), ("test", "test")):
            rows = filter_by_split(predicted_by(query), split)
            actual = [
                leaderboard.loc[name, f"{prefix}_{metric}"]
                for metric in ("rows", "rmse", "mae")
            ]
            assert actual == pytest.approx(
                [len(rows), rmse(rows.prediction, rows), mae(rows.prediction, rows)]
            )
    assert list(leaderboard.sort_values("val_rmse").place) == list(range(1, 8))
    assert list(leaderboard.index[leaderboard.deployed]) == [
        leaderboard.val_rmse[list(fit_queries)].idxmin()
    ]


def test_latest_day_predictions_match_random_forest(result_of, predicted_by):
    rows = predicted_by(models.fit_random_forest)
    latest = rows[rows[HOUR_COL] >= rows[HOUR_COL].max() - pd.Timedelta(hours=24)]
    published = result_of(models.score_latest_day)
    joined = published.merge(latest, on=[*KEY_COLUMNS, COUNT_COL])
    assert len(joined) == len(published) == len(latest)
    assert list(joined.predicted_pickups) == pytest.approx(
        list(joined.prediction.round(2))
    )


def test_calibration_sample_is_20_percent_of_random_forest_test_rows(
    result_of, predicted_by
):
    test_rows = filter_by_split(predicted_by(models.fit_random_forest), "test")
    sample = result_of(models.predicted_vs_actual_sample)
    assert abs(len(sample) - 0.2 * len(test_rows)) <= 2 * math.sqrt(len(test_rows)) + 1
    assert len(
        sample.merge(
            test_rows, on=[*KEY_COLUMNS, COUNT_COL, "prediction"], validate="1:1"
        )
    ) == len(sample)
    assert set(sample.axis_max) == {
        max(sample[COUNT_COL].max(), sample.prediction.max())
    }


@pytest.mark.parametrize(
    "query, group",
    [(models.model_gain_by_hour, "hour"), (models.model_gain_by_zone, ZONE_COL)],
)
def test_model_gains_match_random_forest_rmse_per_group(
    result_of, predicted_by, query, group
):
    gains = result_of(query).set_index(group)
    for key, rows in filter_by_split(
        predicted_by(models.fit_random_forest), "test"
    ).groupby(group, dropna=False):
        model_rmse = rmse(rows.prediction, rows)
        baseline_rmse = rmse(rows.lag_1h, rows)
        gain = 100 - 100 * model_rmse / baseline_rmse if baseline_rmse else math.nan
        assert list(gains.loc[key]) == pytest.approx(
            [len(rows), model_rmse, baseline_rmse, gain], nan_ok=True
        )


def test_random_forest_relies_on_lag_features(result_of):
    importances = (
        result_of(models.feature_importance_top)
        .sort_values("place")
        .set_index("feature")
        .imp
    )
    assert set(importances.index) == {ZONE_COL, *NUMERIC_INPUTS}
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert importances[list(LAG_FEATURE_COLUMNS)].sum() >= 0.25


def test_early_stopping_keeps_best_epoch_after_11_epochs_without_improvement(result_of):
    curve = result_of(models.neural_training_curve).sort_values("epoch")
    no_improvement = curve.holdout_r2 < curve.holdout_r2.cummax().shift() + 1e-4
    assert list(curve.epoch) == list(range(1, len(curve) + 1))
    assert list(curve.epoch[no_improvement.rolling(11).sum() == 11]) == [len(curve)]
    assert list(curve.index[curve.kept]) == [curve.holdout_r2.idxmax()]
    assert curve.holdout_r2.max() > 0.1


def test_permutation_importance_baseline_matches_mlp_validation_rmse(
    result_of, predicted_by
):
    rows = filter_by_split(predicted_by(models.fit_neural_network), "validation")
    importances = result_of(models.permutation_importance).set_index("feature")
    assert list(importances.base_rmse) == pytest.approx(
        [rmse(rows.prediction, rows)] * 13
    )
    assert importances.imp["lag_1h"] > 0


def test_cross_validation_uses_expanding_window_and_excludes_test_split(
    result_of, inputs
):
    rows = inputs[inputs.split != "test"]
    block_ids = (
        4 * (rows[HOUR_COL].rank(method="dense") - 1) // rows[HOUR_COL].nunique()
    )
    scores = result_of(models.rolling_origin_cross_validation)
    assert len(scores) == 12
    assert list(scores.mean_rmse) == pytest.approx(
        list(scores.groupby("model").rmse.transform("mean"))
    )
    for fold, fold_scores in scores.set_index("model").groupby("fold"):
        eval_rows = rows[block_ids == fold]
        assert set(zip(fold_scores.train_rows, fold_scores.scored_rows)) == {
            ((block_ids < fold).sum(), len(eval_rows))
        }
        assert fold_scores.rmse["random_forest"] < fold_scores.rmse["persistence_lag1h"]
        assert fold_scores.rmse["persistence_lag1h"] == pytest.approx(
            rmse(eval_rows.lag_1h, eval_rows)
        )


def test_each_backtest_week_trains_on_all_earlier_rows(result_of, inputs):
    weeks = result_of(models.weekly_retrain_backtest)
    week_starts = inputs[HOUR_COL].dt.to_period("W").dt.start_time
    assert sorted(weeks.week_start) == sorted(
        set(week_starts[(week_starts - inputs[HOUR_COL].min()).dt.days >= 1].dt.date)
    )
    for week in weeks.itertuples():
        day_offsets = (inputs[HOUR_COL] - pd.Timestamp(week.week_start)).dt.days
        eval_rows = inputs[day_offsets.between(0, 6)]
        assert (week.train_rows, week.scored_rows) == (
            (day_offsets < 0).sum(),
            len(eval_rows),
        )
        assert week.baseline_mae == pytest.approx(mae(eval_rows.lag_1h, eval_rows))
        assert week.model_mae < 1.25 * week.baseline_mae


def test_next_hour_forecast_uses_time_based_lags(spark, data_dir):
    forecast_df = runs.next_hour_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted_pickups"),
        data_dir,
        features_sql.NEXT_HOUR_LAG_FEATURES,
    )
    totals = to_pandas(forecast_df).sum(numeric_only=True)
    assert (
        totals[list(LAGS)].min() / 2
        <= totals.predicted_pickups
        <= 2 * totals[list(LAGS)].max()
    )


def test_default_fleet_size_is_minimum_needed_for_forecast(result_of):
    plan = result_of(runs.driver_allocation_plan).dropna(subset=ZONE_COL)
    assert plan.drivers.sum() == math.ceil(plan.drivers_needed.sum())
    assert (
        plan.drivers
        - plan.drivers.sum() * plan.drivers_needed / plan.drivers_needed.sum()
    ).abs().max() < 1


def test_allocation_backtest_covers_all_test_hours_and_beats_persistence(
    result_of, inputs, data_dir
):
    plans = result_of(runs.allocation_backtest)
    filled_panel = run_sql(data_dir, features_sql.GAP_FILLED_PANEL).to_pandas()
    assert (
        len(plans.merge(filled_panel, on=[*KEY_COLUMNS, COUNT_COL]))
        == len(plans)
        == plans[ZONE_COL].nunique() * plans[HOUR_COL].nunique()
    )
    assert set(plans[HOUR_COL]) == set(
        filter_by_split(inputs, "test")[HOUR_COL]
    ) and set(plans[ZONE_COL]) == set(inputs[ZONE_COL].dropna())
    assert rmse(plans.predicted_pickups, plans) < rmse(plans.lag_1h, plans)
    for prefix, pickups in (("", plans.predicted_pickups), ("baseline_", plans.lag_1h)):
        drivers = plans[f"{prefix}drivers"]
        drivers_needed = pickups * plans.avg_duration / 36
        assert (
            (drivers - drivers_needed)
            .groupby(plans[HOUR_COL])
            .sum()
            .between(-0.01, 1.01)
            .all()
        )
        unmet_hours = (plans[COUNT_COL] * plans.avg_duration / 60 - drivers).clip(
            lower=0
        )
        assert list(plans[f"{prefix}unmet_hours"]) == pytest.approx(list(unmet_hours))


def test_dense_models_share_exact_size_calibration_sample(
    spark, data_dir, predicted_by
):
    sample = to_pandas(models.calibration_sample_exact(spark, data_dir, size=300))
    assert len(sample) == 600 and len(sample[KEY_COLUMNS].drop_duplicates()) == 300
    for name, query in (
        ("svr_rbf", models.fit_kernel_svr),
        ("mlp_regressor", models.fit_neural_network),
    ):
        joined = sample[sample.model == name].merge(
            filter_by_split(predicted_by(query), "test"), on=[*KEY_COLUMNS, COUNT_COL]
        )
        assert len(joined) == 300 and list(joined.prediction_x) == pytest.approx(
            list(joined.prediction_y)
        )
        assert set(joined.axis_max) == {
            max(joined[COUNT_COL].max(), joined.prediction_x.max())
        }


def test_published_output_heads_match_first_rows_of_both_outputs(result_of, data_dir):
    heads = result_of(live.published_output_heads)
    finalized_windows = (
        run_sql(data_dir, live_sql.FINALIZED_WINDOWS)
        .to_pandas()
        .rename(columns={"window_start": HOUR_COL})
    )
    outputs = ((result_of(models.score_latest_day), 10), (finalized_windows, 5))
    expected = pd.concat(
        rows.sort_values([HOUR_COL, ZONE_COL], na_position="first")[:limit]
        for rows, limit in outputs
    )
    assert (
        list(heads.place) == [*range(1, 11), *range(1, 6)]
        and heads.source.is_monotonic_increasing
    )
    actual = heads.drop(columns=["source", "place"])
    pd.testing.assert_frame_equal(
        actual, expected[actual.columns].set_axis(heads.index), check_dtype=False
    )


def test_three_model_run_evaluates_on_time_span_split(result_of, data_dir):
    leaderboard = result_of(runs.demand_run_three_models).set_index("model")
    rows = run_sql(data_dir, features_sql.TIME_SPAN_SPLITS).to_pandas()
    val_rows = filter_by_split(rows, "validation")
    complete_rows = rows.dropna(subset=list(NUMERIC_INPUTS))
    zones = complete_rows[ZONE_COL].where(
        complete_rows[ZONE_COL].isin(filter_by_split(rows, "train")[ZONE_COL].dropna()),
        -1,
    )
    design_matrix = (
        pd.get_dummies(zones, dtype=float)
        .join(complete_rows[list(NUMERIC_INPUTS)])
        .assign(one=1.0)
    )
    x = design_matrix[complete_rows.split == "train"]
    y = filter_by_split(complete_rows, "train")[COUNT_COL]
    eval_rows = filter_by_split(complete_rows, "validation")
    weights = np.linalg.lstsq(
        x.T @ x + len(y) * np.diag(0.1 / y.std(ddof=0) * x.var(ddof=0)), x.T @ y
    )[0]
    forecasts = {
        "linear_regression": (design_matrix.loc[eval_rows.index] @ weights, eval_rows),
        PERSISTENCE_MODEL: (val_rows.lag_1h, val_rows),
    }
    for name, forecast in forecasts.items():
        expected = [len(forecast[1]), rmse(*forecast), mae(*forecast)]
        assert list(
            leaderboard.loc[name, ["val_rows", "val_rmse", "val_mae"]]
        ) == pytest.approx(expected)
    assert set(leaderboard.val_rows.drop(PERSISTENCE_MODEL)) == {len(eval_rows)}


def test_every_finalized_window_produces_live_forecast(spark, data_dir):
    forecasts_df = live.stream_model_scoring(spark, data_dir)
    assert_matches_sql(
        forecasts_df.drop("predicted_pickups"), data_dir, live_sql.LIVE_FORECAST_INPUTS
    )
    assert to_pandas(forecasts_df).predicted_pickups.between(0, 100).all()


def test_drift_in_forecast_log_registers_candidate_model(result_of):
    versions = result_of(monitoring.retrain_on_drift).sort_values("version")
    assert list(versions.status) == ["deployed", "candidate"]
    assert (
        versions.train_rows.is_monotonic_increasing
        and versions.scored_rows.nunique() == 1
    )
    assert (versions.mae < versions.baseline_mae).all()


def test_tuning_searches_full_grid_and_flags_lowest_rmse_per_model_family(result_of):
    trials = result_of(models.tune_model_settings)
    assert dict(trials.model.value_counts()) == {
        "linear_regression": 3,
        "random_forest": 4,
        "gbt": 4,
    }
    assert sorted(trials.index[trials.best]) == sorted(
        trials.groupby("model").mean_rmse.idxmin()
    )
    assert (trials.mean_rmse < trials.baseline_rmse)[trials.best].all()


def test_leakage_from_same_hour_means_lowers_random_forest_rmse(result_of):
    scores = result_of(models.feature_set_comparison).pivot(
        index="split", columns="feature_set"
    )
    assert scores.row_count.shape == (2, 3) and set(
        scores.row_count.nunique(axis=1)
    ) == {1}
    assert (scores.rmse.standard < scores.rmse.leak_free).all()
