"""Tune each model family's hyperparameters and save the best values for later training runs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.catalog import ModelSpec
from curbcast.models.validation import DEFAULT_GRID, Grid, rows_before_test, grid_search
from curbcast.sources import files


def tune_hyperparameters(
    features_df: DataFrame, path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Run a grid search on materialized features, excluding the test split, and save the best parameters as JSON.

    Returns all trials with their error metrics.
    """
    trials_df = grid_search(rows_before_test(features_df), grid)
    best_params = {
        trial.model: json.loads(trial.settings)
        for trial in trials_df.filter("best").collect()
    }
    files.write_text(
        features_df.sparkSession,
        path,
        json.dumps(best_params, indent=2, sort_keys=True),
    )
    return trials_df


def apply_tuned_hyperparameters(
    spark: SparkSession, spec: ModelSpec, path: str
) -> ModelSpec:
    """Return `spec` with the parameters saved by `tune_hyperparameters`, or unchanged if there are none."""
    best_params = (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
    )
    return spec.with_settings(**best_params.get(spec.name, {}))
