"""Queries for model training, explainability and time series validation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.models import catalog, explain, validation
from curbcast.models.catalog import ModelSpec
from curbcast.models.registry import load_model, model_path, save_model
from curbcast.models.training import fit_model, fit_models
from curbcast.operators.features import (
    build_time_based_feature_table,
    build_feature_table,
)
from curbcast.operators.scores import compute_gain_over_persistence
from curbcast.operators.splits import TEST, TRAIN, VALIDATION, filter_splits
from curbcast.plans.selection import verify_saved_model, train_and_select
from curbcast.plans.serving import score_recent_hours
from curbcast.plans.tuning import tune_hyperparameters
from curbcast.queries.features import (
    materialize_features,
    hourly_zone_panel,
    split_by_row_quantile,
)
from curbcast.queries.inputs import LABELLED_ROW_COLUMNS
from curbcast.schema import PREDICTION_COL, ZONE_COL
from curbcast.session import create_local_dataframe
from curbcast.sources.exports import write_metrics_csv
from curbcast.workspace import materialize, new_output_path


def fit_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the ridge regression model, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.RIDGE)


def fit_decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the decision tree regressor, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.DECISION_TREE)


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the random forest, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.FOREST)


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the gradient-boosted trees, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.BOOSTED_TREES)


def fit_kernel_svr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the RBF-kernel support vector regressor, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.KERNEL_SVR)


def fit_neural_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the neural network with early stopping, save it, and return predictions for all splits."""
    return _predict_all_splits(spark, sf_dir, catalog.NEURAL_NETWORK)


def train_and_select_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train all six models, rank them against the persistence baseline, save the best and return the leaderboard."""
    splits_df = split_by_row_quantile(spark, sf_dir)
    selection = train_and_select(splits_df, new_output_path(spark, "model-selection"))
    verify_saved_model(selection, filter_splits(splits_df, VALIDATION))
    return selection.board


def score_latest_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the random forest, then run the nightly job: load it, score the latest day and publish."""
    path, splits_df = _fit_and_save_model(spark, sf_dir, catalog.FOREST)
    return score_recent_hours(path, splits_df, new_output_path(spark, "predictions"))


def predicted_vs_actual_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 20% of the test rows with the random forest's predictions, for a calibration plot."""
    model, splits_df = _fit_on_train_split(spark, sf_dir, catalog.FOREST)
    return explain.predicted_vs_actual(model, filter_splits(splits_df, TEST))


def calibration_sample_exact(
    spark: SparkSession, sf_dir: str, size: int = explain.CALIBRATION_POINTS
) -> DataFrame:
    """Sample exactly `size` test rows and pair their actual counts with kernel SVR and neural network predictions."""
    splits_df = split_by_row_quantile(spark, sf_dir)
    specs = (catalog.KERNEL_SVR, catalog.NEURAL_NETWORK)
    sample_dfs = (
        explain.predicted_vs_actual(
            model, filter_splits(splits_df, TEST), size=size
        ).select(F.lit(spec.name).alias("model"), "*")
        for spec, model in zip(
            specs, fit_models(specs, filter_splits(splits_df, TRAIN))
        )
    )
    return reduce(DataFrame.unionByName, sample_dfs)


def feature_importance_top(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the random forest's features by importance and write the ranking as CSV."""
    model, _ = _fit_on_train_split(spark, sf_dir, catalog.FOREST)
    importance_df = explain.feature_importance(spark, model)
    write_metrics_csv(
        importance_df.drop("place"), new_output_path(spark, "feature-importance")
    )
    return importance_df


def model_gain_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the random forest with the persistence baseline on the test split, by hour of day."""
    model, splits_df = _fit_on_train_split(spark, sf_dir, catalog.FOREST)
    return compute_gain_over_persistence(
        model.transform(filter_splits(splits_df, TEST)), "hour"
    )


def model_gain_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the random forest with the persistence baseline by zone, as the busiest zones dominate overall RMSE."""
    model, splits_df = _fit_on_train_split(spark, sf_dir, catalog.FOREST)
    return compute_gain_over_persistence(
        model.transform(filter_splits(splits_df, TEST)), ZONE_COL
    )


def ridge_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ridge model's coefficients and their magnitudes by feature name."""
    model, _ = _fit_on_train_split(spark, sf_dir, catalog.RIDGE)
    return explain.linear_terms(spark, model)


def neural_training_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neural network's metrics per epoch, flagging the epoch whose weights were retained."""
    model, _ = _fit_on_train_split(spark, sf_dir, catalog.NEURAL_NETWORK)
    schema = "epoch int, train_mse double, holdout_r2 double, kept boolean"
    return create_local_dataframe(spark, model.stages[-1].training_curve(), schema)


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the neural network's features by the increase in validation error when each is permuted."""
    model, splits_df = _fit_on_train_split(spark, sf_dir, catalog.NEURAL_NETWORK)
    return explain.permutation_importance(model, filter_splits(splits_df, VALIDATION))


def rolling_origin_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the linear, forest and boosted models on three rolling-origin folds to avoid look-ahead bias."""
    return validation.cross_validate(
        validation.rows_before_test(materialize_features(spark, sf_dir))
    )


def tune_model_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune regularization, tree depth and tree count on chronological folds, and save each family's best values."""
    return tune_hyperparameters(
        materialize_features(spark, sf_dir),
        f"{new_output_path(spark, 'tuning')}/settings.json",
    )


def weekly_retrain_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest weekly retraining of the random forest, comparing each week's model with the persistence baseline."""
    return validation.backtest_weekly(materialize_features(spark, sf_dir))


def feature_set_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the random forest's error on the standard, leak-free and time-based lag feature sets."""
    panel_df = materialize(hourly_zone_panel(spark, sf_dir), "panel")
    feature_sets = {
        "standard": build_feature_table(panel_df),
        "leak_free": build_feature_table(panel_df, leak_free=True),
        "clock_lags": build_time_based_feature_table(panel_df),
    }
    return validation.compare_feature_sets(feature_sets)


def _fit_on_train_split(
    spark: SparkSession, sf_dir: str, spec: ModelSpec
) -> tuple[PipelineModel, DataFrame]:
    splits_df = split_by_row_quantile(spark, sf_dir)
    return fit_model(spec, filter_splits(splits_df, TRAIN)), splits_df


def _fit_and_save_model(
    spark: SparkSession, sf_dir: str, spec: ModelSpec
) -> tuple[str, DataFrame]:
    model, splits_df = _fit_on_train_split(spark, sf_dir, spec)
    path = model_path(new_output_path(spark, "models"), spec.name)
    save_model(model, path)
    return path, splits_df


def _predict_all_splits(spark: SparkSession, sf_dir: str, spec: ModelSpec) -> DataFrame:
    path, splits_df = _fit_and_save_model(spark, sf_dir, spec)
    return (
        load_model(path)
        .transform(splits_df)
        .select(*LABELLED_ROW_COLUMNS, PREDICTION_COL)
    )
