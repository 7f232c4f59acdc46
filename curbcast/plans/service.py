"""Storage layout for a running service's tables, models and results."""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbcast.models.catalog import FOREST, ModelSpec
from curbcast.models.registry import ModelRegistry
from curbcast.plans.late_delivery import get_feature_table, get_panel_table
from curbcast.plans.trip_store import TripStore
from curbcast.plans.tuning import apply_tuned_hyperparameters


class Service:
    """The tables, model registry and paths under one home directory, shared by the scheduled commands."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark, self.home = spark, home
        self.store = TripStore(spark, f"{home}/trips")
        self.panel = get_panel_table(spark, f"{home}/panel")
        self.features = get_feature_table(spark, f"{home}/features")
        self.registry = ModelRegistry(spark, f"{home}/registry")
        self.settings_path = f"{home}/tuned_settings.json"
        self.forecaster_path = f"{home}/next_hour_model"
        self.audit_path = f"{home}/delivery_audit"
        self.predictions_path = f"{home}/predictions"
        self.forecasts_path = f"{home}/forecasts"
        self.fleet_plan_path = f"{home}/fleet_plan"

    def forest(self) -> ModelSpec:
        """Return the random forest spec to train, using the latest tuned hyperparameters if available."""
        return apply_tuned_hyperparameters(self.spark, FOREST, self.settings_path)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.home}/checkpoints/{stream_name}"

    def live_paths(self, stream_name: str) -> tuple[str, str]:
        """Return a stream's output path and checkpoint location."""
        return f"{self.home}/live/{stream_name}", self.checkpoint_path(stream_name)
