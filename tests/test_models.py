"""Tests for each model family on a synthetic signal, with reduced sizes unless size is under test."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbcast.models import catalog, explain, validation
from curbcast.models.blocks import FAN_IN, training_blocks
from curbcast.models.encoding import NUMERIC_INPUTS, Encoding, fit_encoding
from curbcast.models.kernel_svr import KernelSVR
from curbcast.models.network import LocalTraining, Network
from curbcast.models.neural import NeuralRegressor
from curbcast.models.registry import load_model, save_model
from curbcast.models.training import (
    fit_model,
    fit_models,
    evaluate_models,
    repartition_for_training,
)
from curbcast.operators.features import build_feature_table
from curbcast.operators.scores import (
    PERSISTENCE_MODEL,
    persistence_forecast,
    compute_regression_metrics,
)
from curbcast.operators.splits import filter_splits
from curbcast.schema import COUNT_COL, HOUR_COL, ZONE_COL, ZONE_HOUR_KEY
from curbcast.session import create_local_dataframe
from tests.support import (
    NAN,
    SMALL_MODELS,
    assert_same_rows,
    utc_timestamp,
    make_panel_df,
    collect_rows,
)

parametrize_model_families = pytest.mark.parametrize("name", SMALL_MODELS)


@pytest.fixture(scope="module")
def fitted(patterned_rows):
    return dict(
        zip(
            SMALL_MODELS,
            fit_models(
                list(SMALL_MODELS.values()), filter_splits(patterned_rows, "train")
            ),
        )
    )


def get_predictions(model, df):
    return model.transform(df).select(*ZONE_HOUR_KEY, "prediction")


@parametrize_model_families
def test_model_learns_synthetic_signal(fitted, patterned_rows, name):
    assert (
        compute_regression_metrics(
            fitted[name].transform(filter_splits(patterned_rows, "test"))
        )
        .first()
        .r2
        > 0.8
    )


@parametrize_model_families
def test_save_model_overwrites_existing_model_and_preserves_predictions(
    fitted, patterned_rows, tmp_path, name
):
    path = str(tmp_path / "model")
    (tmp_path / "model" / "stages" / "older").mkdir(parents=True)
    save_model(fitted[name], path)
    assert not (tmp_path / "model" / "stages" / "older").exists()
    assert_same_rows(
        get_predictions(load_model(path), patterned_rows),
        get_predictions(fitted[name], patterned_rows),
    )


@parametrize_model_families
def test_transform_scores_unseen_zones_and_skips_invalid_rows(
    spark, fitted, patterned_rows, name
):
    base_row = patterned_rows.first().asDict() | {HOUR_COL: utc_timestamp(0)}
    invalid_overrides = [
        {ZONE_COL: 1, "avg_fare": value} for value in (None, NAN, float("inf"))
    ]
    rows = [
        (base_row | overrides).values()
        for overrides in ({ZONE_COL: 999}, {ZONE_COL: None}, *invalid_overrides)
    ]
    predictions = collect_rows(
        get_predictions(
            fitted[name], create_local_dataframe(spark, rows, patterned_rows.schema)
        )
    )
    is_dense = SMALL_MODELS[name].encoding is Encoding.DENSE
    assert {zone for zone, _, _ in predictions} == ({999} if is_dense else {999, None})
    assert all(np.isfinite(prediction) for _, _, prediction in predictions)


def test_evaluate_models_matches_per_model_metrics(fitted, patterned_rows):
    cols_with_nulls = {
        ZONE_COL: F.when(F.col("hour") != 1, F.col(ZONE_COL)),
        "avg_fare": F.when(F.col("hour") != 2, F.col("avg_fare")),
    }
    df = patterned_rows.withColumns(cols_with_nulls)
    predictions_by_model = {
        name: model.transform(df) for name, model in fitted.items()
    } | {PERSISTENCE_MODEL: persistence_forecast(df)}
    expected = [
        (name, *row)
        for name, scored_df in predictions_by_model.items()
        for row in collect_rows(compute_regression_metrics(scored_df, "split"))
    ]
    assert_same_rows(evaluate_models(fitted, df), expected)


def test_models_are_independent_of_input_partitioning(fitted, patterned_rows):
    refitted = fit_models(
        list(SMALL_MODELS.values()),
        filter_splits(patterned_rows, "train").repartition(13),
    )
    for name, model in zip(SMALL_MODELS, refitted):
        assert_same_rows(
            get_predictions(model, patterned_rows),
            get_predictions(fitted[name], patterned_rows),
        )


def make_rows_varying_by_zone(spark, num_zones, count_expr):
    constant_features = {name: F.lit(1.0) for name in NUMERIC_INPUTS}
    df = spark.range(num_zones).withColumns(
        {
            ZONE_COL: F.col("id"),
            HOUR_COL: F.timestamp_seconds("id"),
            **constant_features,
        }
    )
    return df.withColumn(COUNT_COL, count_expr)


@pytest.mark.parametrize("zones", [511, 512, 3_000])
def test_saved_tree_separates_arbitrary_zone_subset_in_one_split(
    spark, tmp_path, zones
):
    df = make_rows_varying_by_zone(
        spark, zones, F.when(F.xxhash64(ZONE_COL) > 0, 50).otherwise(1)
    )
    save_model(fit_model(catalog.DECISION_TREE, df), str(tmp_path / "model"))
    model = load_model(str(tmp_path / "model"))
    assert compute_regression_metrics(model.transform(df)).first().rmse == 0
    assert (model.stages[-1].depth, model.stages[-1].numFeatures) == (1, 13)
    assert explain.feature_importance(spark, model).first()[1:] == (ZONE_COL, 1.0)


def test_core_models_share_one_hot_zone_encoding(spark):
    df = make_rows_varying_by_zone(
        spark, 600, F.when(F.col(ZONE_COL) == 277, 50).otherwise(1)
    )
    specs = [
        replace(spec, settings=SMALL_MODELS[spec.name].settings)
        for spec in catalog.CORE_MODELS_ONE_HOT
    ]
    models = fit_models(specs, df)
    assert [model.stages[-1].numFeatures for model in models] == [600 + 13] * 3
    assert all(model.stages[:-1] == models[0].stages[:-1] for model in models)
    assert explain.feature_importance(spark, models[-1]).first()[1:] == (
        "zone_277",
        1.0,
    )


def test_hyperparameters_are_independent_of_row_count(spark, fitted, patterned_rows):
    def prepare_local_training(num_rows, num_partitions):
        df = spark.range(0, num_rows, 1, num_partitions).select(
            F.array("id").alias("x"), F.lit(1).alias("y")
        )
        with training_blocks(df, "x", "y") as blocks:
            return NeuralRegressor()._prepare(blocks)

    assert prepare_local_training(20, 1) == prepare_local_training(200_000, 8)
    forests = fitted["random_forest"], fit_model(
        SMALL_MODELS["random_forest"], patterned_rows.limit(5)
    )
    large_params, small_params = (
        {p.name: value for p, value in model.stages[-1].extractParamMap().items()}
        for model in forests
    )
    assert large_params == small_params and small_params["bootstrap"]


def test_svr_landmarks_cover_rare_high_demand_rows(spark):
    demand = F.when(F.col("id") % 10_000 == 0, 100.0).otherwise(0.0) + F.randn(1) / 10
    df = spark.range(0, 100_000, 1, 4).select(
        F.array(demand, F.randn(2)).alias("features"), demand.alias("label")
    )
    landmarks = KernelSVR(numLandmarks=64, maxIter=1).fit(df).getOrDefault("landmarks")
    assert sum(demand > 50 for demand, _ in landmarks) >= 2


@pytest.mark.parametrize("zones", [1, 3])
def test_random_forest_trains_on_one_row_per_zone(spark, zones):
    features_df = build_feature_table(
        make_panel_df(
            spark, [(zone, hour, 4) for zone in range(zones) for hour in range(169)]
        )
    )
    model = fit_model(catalog.FOREST, features_df)
    assert {
        prediction
        for _, _, prediction in collect_rows(get_predictions(model, features_df))
    } == {4.0}


def test_fit_model_raises_without_usable_rows(patterned_rows):
    with pytest.raises(ValueError, match="no usable rows"):
        fit_model(catalog.RIDGE, patterned_rows.withColumn("avg_fare", F.lit(NAN)))


def test_tree_aggregation_sums_all_partitions(spark):
    df = spark.range(0, 30, 1, FAN_IN + 5).select(
        F.array("id", F.lit(1)).alias("x"), "id"
    )
    with training_blocks(df, "x", "id") as blocks:
        total = blocks.total(
            lambda _, partition: sum((x.sum(axis=0) for x, _ in partition), np.zeros(2))
        )
    assert list(total) == [sum(range(30)), 30]


def test_training_pass_is_deterministic_after_cache_eviction(patterned_rows):
    df = repartition_for_training(patterned_rows).select(
        F.array("hour", "lag_1h").alias("x"), COUNT_COL
    )
    training = LocalTraining(Network([2, 4, 1]), 50.0, 20.0, 0.1, 32, 1e-3, 1e-4, 42)
    run_pass = partial(training.run_pass, training.initial_state(), 0)
    with training_blocks(df, "x", COUNT_COL) as blocks:
        expected = blocks.total(run_pass)
        blocks.packed.unpersist(blocking=True)
        assert np.array_equal(blocks.total(run_pass), expected)


def test_network_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = Network([3, 5, 4, 1])
    penalty = 0.3
    inputs = rng.normal(size=(7, 3))
    labels = rng.normal(size=7)
    weights = network.initial_weights(1)

    def compute_loss(params):
        squared_weights = sum(
            np.square(layer[:-1]).sum() for layer in network.layers(params)
        )
        return (
            np.square(network.predict(params, inputs) - labels).sum()
            + penalty * squared_weights
        ) / 14

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, inputs, labels, penalty)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def solve_svr_dual(kernel, labels, cost, epsilon):
    """Solve the SVR dual by accelerated projected gradient and return its value, a lower bound on the primal objective."""
    signs = np.repeat([1.0, -1.0], len(labels))
    step_size = 0.5 / np.linalg.eigvalsh(kernel)[-1]
    alpha = prev_alpha = np.zeros(len(signs))
    for iteration in range(1_500):
        lookahead = alpha + iteration / (iteration + 3) * (alpha - prev_alpha)
        unprojected = lookahead + step_size * (
            signs * np.tile(labels - kernel @ np.subtract(*np.split(lookahead, 2)), 2)
            - epsilon
        )
        low, high = -100.0, 100.0
        for _ in range(45):
            shift = (low + high) / 2
            low, high = (
                (shift, high)
                if signs @ np.clip(unprojected - shift * signs, 0, cost) > 0
                else (low, shift)
            )
        prev_alpha = alpha
        alpha = np.clip(unprojected - shift * signs, 0, cost)
    dual_coefs = np.subtract(*np.split(alpha, 2))
    return (
        labels @ dual_coefs
        - epsilon * alpha.sum()
        - 0.5 * dual_coefs @ kernel @ dual_coefs
    )


def test_svr_reaches_exact_optimum_when_all_rows_are_landmarks(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(120, 2))
    labels = 3 * np.sin(inputs[:, 0]) + inputs[:, 1] ** 2 + rng.normal(0, 0.3, 120)
    df = create_local_dataframe(
        spark, zip(inputs.tolist(), labels), "features array<double>, label double"
    )
    model = KernelSVR(tol=1e-5).fit(df)

    gamma = 1 / (2 * inputs.var())
    kernel = np.exp(-gamma * np.square(inputs[:, None] - inputs).sum(axis=2))
    objectives = model.getOrDefault("objectives")
    assert model.getOrDefault("gamma") == pytest.approx(gamma)
    assert 1 <= objectives[-1] / solve_svr_dual(kernel, labels, 1.0, 0.1) < 1.002


def test_permute_values_returns_global_permutation(spark):
    df = spark.range(35_000).withColumns(
        {ZONE_COL: F.col("id") % 7, HOUR_COL: F.timestamp_seconds("id")}
    )
    original, permuted = np.array(
        collect_rows(explain.permute_values(df, F.col("id")).select("id", "donated"))
    ).T
    assert sorted(permuted) == sorted(original) == list(range(35_000))
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.02


@pytest.mark.parametrize("name", ["mlp_regressor", "random_forest"])
def test_permutation_importance_is_positive_for_used_features_and_zero_for_constants(
    fitted, patterned_rows, name
):
    validation_df = filter_splits(patterned_rows, "validation")
    importances = {
        row.feature: row
        for row in explain.permutation_importance(fitted[name], validation_df).collect()
    }
    assert importances.keys() == {ZONE_COL, *NUMERIC_INPUTS}
    assert importances["month"].imp == 0 < importances["lag_168h"].imp
    assert importances["month"].base_rmse == pytest.approx(
        compute_regression_metrics(fitted[name].transform(validation_df)).first().rmse
    )


def test_feature_importance_names_features_for_each_model_family(spark, fitted):
    rankings = {
        name: explain.feature_importance(spark, model, 99)
        for name, model in fitted.items()
    }
    importances = {
        name: dict(collect_rows(ranking.drop("place")))
        for name, ranking in rankings.items()
    }
    assert importances["gbt"].keys() == {ZONE_COL, *NUMERIC_INPUTS}
    assert (
        sum(importances["random_forest"].values()) == pytest.approx(1)
        and importances["random_forest"]["month"] == 0
    )
    assert {"zone_1", "zone_unknown", "lag_1h"} < importances[
        "linear_regression"
    ].keys()
    assert importances["svr_rbf"] == importances["mlp_regressor"] == {}


@pytest.mark.parametrize("hours", [0, 1, 2, 3, 4, 10, 11])
def test_rolling_folds_split_on_distinct_hours(spark, hours):
    panel_df = make_panel_df(
        spark,
        [(zone, hour**2, 1) for hour in range(hours) for zone in range(1 + hour % 3)],
    )
    hour_micros = sorted(
        {value for (value,) in collect_rows(panel_df.select(F.unix_micros(HOUR_COL)))}
    )
    expected_blocks = {
        k: [value for index, value in enumerate(hour_micros) if 4 * index // hours == k]
        for k in (1, 2, 3)
    }
    actual_blocks = {
        fold.number: [v for v in hour_micros if fold.start <= v < fold.end]
        for fold in validation.rolling_folds(panel_df)
    }
    assert actual_blocks == {
        fold_number: block for fold_number, block in expected_blocks.items() if block
    }


def test_backtest_does_not_leak_future_data(patterned_rows):
    is_last_week = F.col(HOUR_COL) >= F.lit(str(utc_timestamp(3 * 168)))
    modified_df = patterned_rows.withColumn(
        COUNT_COL, F.when(is_last_week, 1_000).otherwise(F.col(COUNT_COL))
    )
    before = sorted(
        collect_rows(validation.backtest_weekly(patterned_rows, catalog.RIDGE))
    )
    after = sorted(collect_rows(validation.backtest_weekly(modified_df, catalog.RIDGE)))
    assert [row[:3] for row in before] == [
        (utc_timestamp(336).date(), 1_344, 1_344),
        (utc_timestamp(504).date(), 2_688, 1_344),
    ]
    assert_same_rows(after[:1], before[:1])
    assert after[1][3] > 900


def test_training_flushes_subnormal_values_to_zero():
    training = LocalTraining(Network([2, 4, 1]), 0.0, 1.0, 0.1, 32, 1e-3, 0.0, 42)
    state = training.initial_state()
    state[1:].reshape(3, -1)[1] = 1e-307
    inputs = np.column_stack([np.zeros(2_000), np.linspace(-1, 1, 2_000)])
    sums = training.run_pass(state, 0, 0, iter([(inputs, inputs[:, 1])]))
    magnitudes = np.abs(sums[6:] / sums[4])
    assert magnitudes[magnitudes > 0].min() >= np.finfo(float).tiny
    assert np.array_equal(
        sums,
        training.run_pass(
            training.initial_state(), 0, 0, iter([(inputs, inputs[:, 1])])
        ),
    )
