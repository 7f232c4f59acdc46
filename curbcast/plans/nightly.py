"""The initial load of a service's tables and the incremental run that follows each nightly delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_hourly_panel
from curbcast.operators.quality import run_quality_audit
from curbcast.plans.late_delivery import apply_delivery
from curbcast.plans.service import Service
from curbcast.plans.serving import SCORING_WINDOW_HOURS, score_recent_hours
from curbcast.schema import COUNT_COL, LAG_FEATURE_COLUMNS
from curbcast.sources.exports import write_metrics_csv


def build_tables(service: Service, raw_trips: DataFrame) -> None:
    """Rebuild the trip store, the panel and the feature table from raw trips."""
    service.store.rebuild(raw_trips)
    service.panel.overwrite(build_hourly_panel(service.store.read()))
    service.features.overwrite(build_feature_table(service.panel.read()))


def score_with_deployed_model(service: Service) -> DataFrame:
    """Publish the deployed model's predictions for the latest day, with lag features. Reads only two date partitions."""
    model_path = service.registry.path_of(service.registry.deployed().version)
    recent_features = service.features.read_latest(SCORING_WINDOW_HOURS)
    return score_recent_hours(
        model_path,
        recent_features,
        service.predictions_path,
        keep=(COUNT_COL, *LAG_FEATURE_COLUMNS),
    )


def run_nightly(service: Service, delivery: DataFrame) -> DataFrame:
    """Audit a delivery of raw trips, apply it to the trip store, panel and feature table, and score the latest day.

    No model is retrained. Every step is idempotent, so a failed run can simply be restarted.
    """
    write_metrics_csv(run_quality_audit(delivery), service.audit_path)
    apply_delivery(service.store, service.panel, service.features, delivery)
    return score_with_deployed_model(service)
