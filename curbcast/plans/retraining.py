"""Retraining triggered by the weekly drift check. The new model is only registered; promotion is manual."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbcast.functions.clock import hours, instant, week_start
from curbcast.models.catalog import FOREST, ModelSpec
from curbcast.models.registry import ModelRegistry, ModelVersion, load_model
from curbcast.models.training import fit_model
from curbcast.operators.scores import PREVIOUS_COUNT_COL, mae, rmse
from curbcast.operators.splits import quantile_cuts
from curbcast.schema import HOUR_COL
from curbcast.session import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

# The latest hours are held out from training so that versions can be compared. 24 covers each hour of the day once.
HOLDOUT_HOURS = 24

_COMPARISON_SCHEMA = (
    "version int, model string, trained_until timestamp, train_rows long, reason string, status string,"
    " scored_rows long, rmse double, mae double, baseline_mae double, recommended boolean"
)


def train_version(
    registry: ModelRegistry,
    features: DataFrame,
    train_end: int,
    reason: str,
    spec: ModelSpec = FOREST,
) -> ModelVersion:
    """Fit a model on the feature rows before `train_end` (epoch microseconds) and register it."""
    train_features = features.filter(F.col(HOUR_COL) < instant(train_end))
    return registry.register(
        fit_model(spec, train_features),
        spec.name,
        train_end,
        train_features.count(),
        reason,
    )


def deploy_first_version(
    registry: ModelRegistry, features: DataFrame, spec: ModelSpec = FOREST
) -> None:
    """Register a model fitted on the train split of materialized `features`. Promote it only if none is deployed."""
    is_first_deployment = not registry.has_deployed()
    reason = "first model" if is_first_deployment else "trained on request"
    entry = train_version(
        registry, features, quantile_cuts(features).train_end, reason, spec
    )
    if is_first_deployment:
        registry.promote(entry.version)


def retrain_if_drifted(
    registry: ModelRegistry,
    features: DataFrame,
    drift_report: DataFrame,
    spec: ModelSpec = FOREST,
    holdout_hours: int = HOLDOUT_HOURS,
) -> DataFrame:
    """Register a new version if `drift_report` flags a week not fully covered by the latest version's training data.

    The new version trains on all but the last `holdout_hours` of the materialized `features`. Training is skipped if
    the latest version already covers that range, so reruns are idempotent. Returns `compare_versions` either way.
    """
    latest_version = _get_champion_and_challengers(registry)[-1]
    alerts = drift_report.filter(
        F.col("drifted")
        & (F.col("week_start") >= week_start(instant(latest_version.trained_until)))
    )
    worst_alert = alerts.orderBy(
        F.desc(F.col("mae") - F.col("past_mae")), "model", "week_start"
    ).first()
    (train_end,) = features.agg(
        F.unix_micros(F.max(HOUR_COL) - hours(holdout_hours - 1))
    ).first()
    if (
        worst_alert
        and train_end is not None
        and train_end > latest_version.trained_until
    ):
        reason = f"MAE of {worst_alert.model} rose from {worst_alert.past_mae:.3f} to {worst_alert.mae:.3f} in week {worst_alert.week_start}"
        log.info(
            "Registered version %d: %s",
            train_version(registry, features, train_end, reason, spec).version,
            reason,
        )
    return compare_versions(registry, features)


def compare_versions(registry: ModelRegistry, features: DataFrame) -> DataFrame:
    """Evaluate the deployed version and newer candidates on the hours held out from all of them.

    `recommended` marks the version with the lowest mean absolute error; ties go to the older version.
    """
    versions = _get_champion_and_challengers(registry)
    holdout = features.filter(
        F.col(HOUR_COL) >= instant(max(entry.trained_until for entry in versions))
    )

    def evaluate_version(entry: ModelVersion) -> Row:
        predictions = load_model(registry.path_of(entry.version)).transform(holdout)
        return predictions.agg(
            F.count("*"), rmse(), mae().alias("mae"), mae(PREVIOUS_COUNT_COL)
        ).first()

    metrics = dict(
        zip(versions, run_concurrently(registry.spark, evaluate_version, versions))
    )
    best_version = min(
        (entry for entry in versions if metrics[entry].mae is not None),
        key=lambda e: metrics[e].mae,
        default=None,
    )
    rows = (
        (
            *astuple(entry),
            "deployed" if entry == versions[0] else "candidate",
            *metrics[entry],
            entry == best_version,
        )
        for entry in versions
    )
    return create_local_dataframe(registry.spark, rows, _COMPARISON_SCHEMA)


def _get_champion_and_challengers(registry: ModelRegistry) -> list[ModelVersion]:
    deployed = registry.deployed()
    return [entry for entry in registry.versions() if entry.version >= deployed.version]
