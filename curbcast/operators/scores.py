"""Forecast error metrics, naive baselines, and the leaderboard that ranks models against them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.numeric import gain_pct
from curbcast.operators.splits import TEST, VALIDATION
from curbcast.schema import COUNT_COL, PREDICTION_COL, ROLLING_MEAN_COL, SPLIT_COL

PERSISTENCE_MODEL = "persistence_lag1h"
PREVIOUS_COUNT_COL = "lag_1h"

# Maps each naive baseline to the feature column used as its prediction.
BASELINES = {
    PERSISTENCE_MODEL: PREVIOUS_COUNT_COL,
    "daily_lag24h": "lag_24h",
    "weekly_lag168h": "lag_168h",
    "rolling_mean24h": ROLLING_MEAN_COL,
}

METRIC_NAMES = ("rmse", "mae", "r2")
METRICS_SCHEMA = "row_count long, rmse double, mae double, r2 double"
SPLIT_PREFIXES = {VALIDATION: "val", TEST: "test"}


def rmse(prediction_col: str = PREDICTION_COL) -> Column:
    """Return an aggregate expression for the root mean squared error against the observed count."""
    return F.sqrt(_mean_squared_error(prediction_col))


def mae(prediction_col: str = PREDICTION_COL) -> Column:
    """Return an aggregate expression for the mean absolute error against the observed count."""
    return F.avg(F.abs(_error(prediction_col)))


def r2(prediction_col: str = PREDICTION_COL) -> Column:
    """Return an aggregate expression for R-squared, which is null if all observed counts are equal."""
    return 1 - F.try_divide(_mean_squared_error(prediction_col), F.var_pop(COUNT_COL))


def error_metric_aggregates(prediction_col: str = PREDICTION_COL) -> list[Column]:
    """Return aggregate expressions that compute `row_count`, `rmse`, `mae` and `r2` in a single pass."""
    metrics = (rmse(prediction_col), mae(prediction_col), r2(prediction_col))
    return [
        F.count("*").alias("row_count"),
        *(metric.alias(name) for name, metric in zip(METRIC_NAMES, metrics)),
    ]


def compute_regression_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute regression metrics for the `prediction` column, overall or per group."""
    return predictions.groupBy(*group_cols).agg(*error_metric_aggregates())


def persistence_forecast(rows: DataFrame) -> DataFrame:
    """Use each zone's previous count as the prediction. This is the baseline that models must beat."""
    return rows.withColumn(PREDICTION_COL, F.col(PREVIOUS_COUNT_COL).cast("double"))


def evaluate_baselines(
    rows: DataFrame, baselines: Mapping[str, str] = BASELINES
) -> DataFrame:
    """Evaluate all baselines in a single pass and rank them by RMSE within each split."""
    forecast_cols = [
        F.col(column).cast("double").alias(name) for name, column in baselines.items()
    ]
    metrics = compute_regression_metrics(
        rows.unpivot([SPLIT_COL, COUNT_COL], forecast_cols, "model", PREDICTION_COL),
        SPLIT_COL,
        "model",
    )
    rank = F.row_number().over(Window.partitionBy(SPLIT_COL).orderBy("rmse", "model"))
    return metrics.select(
        SPLIT_COL, "model", rank.alias("place"), "row_count", *METRIC_NAMES
    )


def compute_gain_over_persistence(
    predictions: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute model and persistence RMSE on the same rows, and the percentage gain, for each group."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        rmse().alias("model_rmse"),
        rmse(PREVIOUS_COUNT_COL).alias("baseline_rmse"),
        gain_pct(rmse(), rmse(PREVIOUS_COUNT_COL)).alias("gain_pct"),
    )


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Pivot metrics keyed by `model` and `split` into one row per model, best first.

    `place` ranks by validation RMSE only, with ties broken by name. `deployed` marks the best trained model even when
    persistence outranks it. `gain_pct` compares a model's test RMSE with that of persistence.
    """
    pivot_cols = [
        F.max(F.when(F.col(SPLIT_COL) == split, F.col(metric))).alias(
            f"{prefix}_{suffix}"
        )
        for split, prefix in SPLIT_PREFIXES.items()
        for metric, suffix in zip(("row_count", *METRIC_NAMES), ("rows", *METRIC_NAMES))
    ]
    pivoted = metrics.groupBy("model").agg(*pivot_cols)
    rank_window = Window.orderBy(F.asc_nulls_last("val_rmse"), "model")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_trained = F.col("model") != PERSISTENCE_MODEL
    baseline_rmse = F.max(F.when(~is_trained, F.col("test_rmse"))).over(
        unbounded_window
    )
    return pivoted.select(
        "model",
        F.row_number().over(rank_window).alias("place"),
        (is_trained & (F.count_if(is_trained).over(rank_window) == 1)).alias(
            "deployed"
        ),
        *pivoted.columns[1:],
        gain_pct(F.col("test_rmse"), baseline_rmse).alias("gain_pct"),
    ).orderBy("place")


def get_split_leaderboard(leaderboard: DataFrame, split: str) -> DataFrame:
    """Return the models evaluated on one split, by ascending RMSE. Test split entries get a `_TEST` name suffix."""
    model_name = F.concat("model", F.lit("_TEST" if split == TEST else ""))
    metric_cols = (
        F.col(f"{SPLIT_PREFIXES[split]}_{metric}").alias(metric)
        for metric in METRIC_NAMES
    )
    return (
        leaderboard.select(model_name.alias("model"), *metric_cols)
        .filter(F.col("rmse").isNotNull())
        .orderBy("rmse", "model")
    )


def _error(prediction_col: str) -> Column:
    return F.col(prediction_col).cast("double") - F.col(COUNT_COL)


def _mean_squared_error(prediction_col: str) -> Column:
    return F.avg(_error(prediction_col) * _error(prediction_col))
