"""Train candidate models, rank them against the persistence baseline, and deploy the best."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbcast.models.catalog import ALL_MODELS, ModelSpec
from curbcast.models.registry import load_model, model_path, save_model
from curbcast.models.training import fit_models, evaluate_models
from curbcast.operators.scores import build_leaderboard, get_split_leaderboard
from curbcast.operators.splits import TEST, TRAIN, VALIDATION, filter_splits
from curbcast.schema import PREDICTION_COL
from curbcast.session import create_local_dataframe
from curbcast.sources.exports import write_metrics_csv
from curbcast.sources.files import write_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSelectionResult:
    """The leaderboard, the deployed model and the path where it is saved."""

    board: DataFrame
    model: PipelineModel
    model_path: str


def train_and_select(
    features: DataFrame,
    output_path: str,
    specs: Sequence[ModelSpec] = ALL_MODELS,
    test_all: bool = True,
) -> ModelSelectionResult:
    """Fit the candidates on the train split of materialized `features` and deploy the one with the lowest validation RMSE.

    It is saved by name, without refitting, under `output_path`/models. Earlier models with other names are retained,
    and `deployed.txt` names the current one. Both leaderboards are written to `output_path`/metrics. The test split
    does not affect selection. Without `test_all`, only the selected model and persistence are evaluated on it.
    """
    for split in (VALIDATION, TEST):
        if filter_splits(features, split).isEmpty():
            raise ValueError(
                f"The {split} split is empty, so models cannot be compared."
            )
    models = dict(
        zip(
            (spec.name for spec in specs),
            fit_models(specs, filter_splits(features, TRAIN)),
        )
    )
    if test_all:
        metrics = evaluate_models(models, filter_splits(features, VALIDATION, TEST))
    else:
        metrics = evaluate_models(models, filter_splits(features, VALIDATION))
        best_name = _get_deployed_row(build_leaderboard(metrics)).model
        metrics = metrics.unionByName(
            evaluate_models(
                {best_name: models[best_name]}, filter_splits(features, TEST)
            )
        )

    ranking = build_leaderboard(metrics)
    leaderboard = create_local_dataframe(
        features.sparkSession, ranking.collect(), ranking.schema
    )
    for split in (VALIDATION, TEST):
        write_metrics_csv(
            get_split_leaderboard(leaderboard, split),
            f"{output_path}/metrics/{split}_leaderboard",
        )
    best_row = _get_deployed_row(leaderboard)
    selection = ModelSelectionResult(
        leaderboard,
        models[best_row.model],
        model_path(f"{output_path}/models", best_row.model),
    )
    save_model(selection.model, selection.model_path)
    write_text(
        features.sparkSession, f"{output_path}/models/deployed.txt", best_row.model
    )
    outcome = "beats" if (best_row.gain_pct or 0) > 0 else "does not beat"
    log.info(
        "Deployed %s, which %s persistence on the test split (gain: %s%%)",
        best_row.model,
        outcome,
        best_row.gain_pct,
    )
    return selection


def verify_saved_model(selection: ModelSelectionResult, features: DataFrame) -> None:
    """Reload the deployed model and raise if its predictions on `features` differ from the in-memory model's."""
    expected = selection.model.transform(features).select(
        *features.columns, F.col(PREDICTION_COL).alias("expected")
    )
    reloaded_predictions = load_model(selection.model_path).transform(expected)
    if reloaded_predictions.filter(
        F.abs(F.col(PREDICTION_COL) - F.col("expected")) > 1e-9
    ).count():
        raise RuntimeError(
            f"The model saved at {selection.model_path} no longer predicts the same values."
        )


def _get_deployed_row(leaderboard: DataFrame) -> Row:
    return leaderboard.filter("deployed").first()
