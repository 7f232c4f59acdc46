"""Jobs built on the hourly streaming aggregation. Each streams the dispatch log until no new data remains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.monitoring import reconcile_counts
from curbcast.plans.forecasting import DemandHistory, train_forecaster
from curbcast.plans.serving import output_heads
from curbcast.queries.features import hourly_zone_panel
from curbcast.queries.models import score_latest_day
from curbcast.schema import HOUR_COL, RIDE_SCHEMA
from curbcast.session import run_concurrently
from curbcast.sources.parquet import stream_parquet
from curbcast.sources.tables import read_table, tables_glob
from curbcast.streaming import forecasts
from curbcast.streaming.hourly import (
    append_closed_hours,
    compute_watermark,
    read_closed_hours,
)
from curbcast.streaming.runner import read_committed
from curbcast.workspace import new_output_path


def stream_lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add lag features to each zone-hour as its window is finalized, using the batch feature table's logic."""
    output_dir = new_output_path(spark, "live-features")
    forecasts.append_live_features(
        spark,
        _closed_hours(spark, sf_dir),
        f"{output_dir}/rows",
        f"{output_dir}/checkpoint",
    )
    return read_committed(spark, f"{output_dir}/rows", forecasts.LIVE_FEATURE_SCHEMA)


def stream_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the next-hour model, then forecast each zone's next hour whenever a window is finalized."""
    output_dir = new_output_path(spark, "live-forecasts")
    train_forecaster(
        DemandHistory.of(hourly_zone_panel(spark, sf_dir)), f"{output_dir}/model"
    )
    closed_hours_path = _closed_hours(spark, sf_dir)
    forecasts.append_live_forecasts(
        spark,
        closed_hours_path,
        f"{output_dir}/model",
        f"{output_dir}/rows",
        f"{output_dir}/checkpoint",
    )
    return read_committed(spark, f"{output_dir}/rows", forecasts.LIVE_FORECAST_SCHEMA)


def stream_batch_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find finalized zone-hours where the committed streaming counts differ from the cleaned batch panel."""
    stream_counts_df = read_closed_hours(
        spark, _closed_hours(spark, sf_dir)
    ).withColumnRenamed("window_start", HOUR_COL)
    watermark = compute_watermark(read_table(spark, sf_dir, "dispatch_log"))
    return reconcile_counts(
        stream_counts_df, hourly_zone_panel(spark, sf_dir), watermark
    )


def published_output_heads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten published predictions and first five committed stream rows as a post-run sanity check."""
    predictions_df, closed_hours_path = run_concurrently(
        spark, lambda job: job(spark, sf_dir), (score_latest_day, _closed_hours)
    )
    return output_heads(predictions_df, read_closed_hours(spark, closed_hours_path))


def _closed_hours(spark: SparkSession, sf_dir: str) -> str:
    output_dir = new_output_path(spark, "closed-hours")
    rides_df = stream_parquet(spark, tables_glob(sf_dir, "dispatch_log"), RIDE_SCHEMA)
    append_closed_hours(rides_df, f"{output_dir}/rows", f"{output_dir}/checkpoint")
    return f"{output_dir}/rows"
