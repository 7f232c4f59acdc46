"""Queries that monitor published forecasts and the dispatch feed, and retrain on drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.registry import ModelRegistry
from curbcast.operators import monitoring
from curbcast.operators.cleaning import clean_measures, resolve_distance_cap
from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_hourly_panel
from curbcast.plans.late_delivery import recompute_panel_with_delivery
from curbcast.plans.retraining import deploy_first_version, retrain_if_drifted
from curbcast.plans.serving import backfill_forecasts, get_serving_table
from curbcast.session import run_concurrently
from curbcast.sources.tables import read_table
from curbcast.workspace import materialize, new_output_path


def upsert_latest_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the forecast log in batches into a serving table of the latest forecast per model, zone and hour."""
    serving_table = get_serving_table(spark, new_output_path(spark, "serving"))
    backfill_forecasts(serving_table, read_table(spark, sf_dir, "forecast_log"))
    return serving_table.read()


def logged_forecast_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each model's published forecasts against dispatch counts, and compare with the persistence baseline."""
    return monitoring.evaluate_forecasts(_load_forecasts_with_actuals(spark, sf_dir))


def weekly_mae_drift(
    spark: SparkSession, sf_dir: str, threshold: float = monitoring.DRIFT_THRESHOLD
) -> DataFrame:
    """Flag weeks in which a model's MAE exceeds `threshold` times its MAE over all previous weeks."""
    return monitoring.detect_weekly_drift(
        _load_forecasts_with_actuals(spark, sf_dir), threshold
    )


def dispatch_lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the late dispatch rows that each candidate watermark delay could drop, to assess the two-hour setting."""
    return monitoring.profile_late_arrivals(read_table(spark, sf_dir, "dispatch_log"))


def retrain_on_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deploy a random forest trained on the initial load, and retrain with the late delivery added if it drifts.

    Returns one row per registered version, evaluated on hours held out from all of them, with one marked `recommended`.
    """
    trips_df, late_trips_df = (
        read_table(spark, sf_dir, name) for name in ("trips", "trips_late")
    )
    rules = resolve_distance_cap(trips_df)
    panel_df = materialize(build_hourly_panel(clean_measures(trips_df, rules)), "panel")
    registry = ModelRegistry(spark, new_output_path(spark, "registry"))
    tasks = (
        lambda: deploy_first_version(
            registry, materialize(build_feature_table(panel_df), "features")
        ),
        lambda: materialize(
            build_feature_table(
                recompute_panel_with_delivery(panel_df, trips_df, late_trips_df, rules)
            ),
            "features",
        ),
        lambda: weekly_mae_drift(spark, sf_dir),
    )
    _, updated_features_df, drift_df = run_concurrently(
        spark, lambda task: task(), tasks
    )
    return retrain_if_drifted(registry, updated_features_df, drift_df)


def _load_forecasts_with_actuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    forecasts_df, rides_df = (
        read_table(spark, sf_dir, name) for name in ("forecast_log", "dispatch_log")
    )
    return monitoring.join_forecasts_with_actuals(forecasts_df, rides_df)
