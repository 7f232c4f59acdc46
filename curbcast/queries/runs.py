"""End-to-end pipeline runs, and next-hour forecasting and driver allocation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.demand_run import THREE_MODEL_RUN_SETTINGS, run_demand_pipeline
from curbcast.plans.forecasting import (
    DemandHistory,
    backtest_allocation,
    forecast_next_hour,
    plan_fleet_allocation,
    train_forecaster,
)
from curbcast.plans.nightly import build_tables, run_nightly
from curbcast.plans.retraining import deploy_first_version
from curbcast.plans.service import Service
from curbcast.queries.features import hourly_zone_panel
from curbcast.sources.tables import read_table, table_path
from curbcast.workspace import new_output_path


def demand_run_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline from raw trips to a deployed model, predictions and reports, and return the summary row."""
    return run_demand_pipeline(
        spark, table_path(sf_dir, "trips"), new_output_path(spark, "demand-run")
    ).summary


def demand_run_three_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a reduced pipeline: split by elapsed time, compare three models on one encoding, and test only the best."""
    result = run_demand_pipeline(
        spark,
        table_path(sf_dir, "trips"),
        new_output_path(spark, "demand-run"),
        THREE_MODEL_RUN_SETTINGS,
    )
    return result.selection.board.select(
        "model",
        "val_rows",
        "val_rmse",
        "val_mae",
        "val_r2",
        "deployed",
        "test_rmse",
        "test_mae",
        "test_r2",
    )


def nightly_incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a service from the initial load, run the nightly job on late-arriving trips, and return predictions."""
    service = Service(spark, new_output_path(spark, "service"))
    build_tables(service, read_table(spark, sf_dir, "trips"))
    deploy_first_version(service.registry, service.features.read())
    return run_nightly(service, read_table(spark, sf_dir, "trips_late"))


def next_hour_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each zone's pickups for the next hour, using only data available before that hour."""
    return _train_and_forecast(
        spark, DemandHistory.of(hourly_zone_panel(spark, sf_dir))
    )


def driver_allocation_plan(
    spark: SparkSession, sf_dir: str, fleet_size: int | None = None
) -> DataFrame:
    """Allocate taxi drivers to zones based on next-hour forecasts and each zone's typical trip length."""
    history = DemandHistory.of(hourly_zone_panel(spark, sf_dir))
    return plan_fleet_allocation(
        history, _train_and_forecast(spark, history), fleet_size
    )


def allocation_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest forecasting and allocation on the test hours, comparing unmet demand with the persistence baseline."""
    return backtest_allocation(DemandHistory.of(hourly_zone_panel(spark, sf_dir)))


def _train_and_forecast(spark: SparkSession, history: DemandHistory) -> DataFrame:
    output_dir = new_output_path(spark, "next-hour")
    train_forecaster(history, f"{output_dir}/model")
    return forecast_next_hour(history, f"{output_dir}/model", f"{output_dir}/forecasts")
