"""Command-line interface with one subcommand per scheduled or manual job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbcast.models.validation import backtest_weekly
from curbcast.operators import monitoring
from curbcast.operators.quality import run_quality_audit, validate_csv_lines
from curbcast.plans import forecasting, retraining
from curbcast.plans.demand_run import (
    FULL_RUN_SETTINGS,
    THREE_MODEL_RUN_SETTINGS,
    run_demand_pipeline,
)
from curbcast.plans.late_delivery import apply_delivery
from curbcast.plans.nightly import build_tables, run_nightly, score_with_deployed_model
from curbcast.plans.service import Service
from curbcast.plans.tuning import tune_hyperparameters
from curbcast.schema import FORECAST_LOG_SCHEMA, RIDE_SCHEMA, TRIP_SCHEMA
from curbcast.session import build_session
from curbcast.sources.csv import scan_csv_lines, stream_csv
from curbcast.sources.exports import write_table
from curbcast.sources.files import exists, find_files
from curbcast.sources.landing import load_landing_files, load_trips
from curbcast.streaming import forecasts, hourly, ingest

MAX_DISPLAY_ROWS = 50


def run(
    spark: SparkSession, landing: str, output: str, three_models: bool = False
) -> None:
    """Run the end-to-end pipeline: ingest trips, deploy a model, and write predictions and all reports."""
    run_demand_pipeline(
        spark,
        landing,
        output,
        THREE_MODEL_RUN_SETTINGS if three_models else FULL_RUN_SETTINGS,
    ).summary.show(vertical=True)


def audit(spark: SparkSession, landing: str) -> None:
    """Show data quality issues for the trips and for each CSV file in the landing directory."""
    run_quality_audit(load_trips(spark, landing)).show()
    if files := find_files(spark, landing, "csv"):
        validate_csv_lines(scan_csv_lines(spark, files)).orderBy("file_name").show(
            len(files), truncate=False
        )


def build(spark: SparkSession, landing: str, home: str) -> None:
    """Rebuild the trip store, the panel and the feature table under HOME."""
    build_tables(Service(spark, home), load_trips(spark, landing))


def merge(spark: SparkSession, landing: str, home: str) -> None:
    """Merge late-arriving trips into the trip store, the panel and the feature table under HOME."""
    service = Service(spark, home)
    apply_delivery(
        service.store, service.panel, service.features, load_trips(spark, landing)
    )


def tune(spark: SparkSession, home: str) -> None:
    """Tune hyperparameters and save them for subsequent train, retrain and backtest runs."""
    service = Service(spark, home)
    tune_hyperparameters(service.features.read(), service.settings_path).orderBy(
        "model", "place"
    ).show(truncate=False)


def backtest(spark: SparkSession, home: str) -> None:
    """Backtest a random forest with weekly retraining against the persistence baseline."""
    service = Service(spark, home)
    backtest_weekly(service.features.read(), service.forest()).orderBy(
        "week_start"
    ).show(MAX_DISPLAY_ROWS)


def train(spark: SparkSession, home: str) -> None:
    """Train and register a random forest on the feature table. Only the first version is deployed without `promote`."""
    service = Service(spark, home)
    retraining.deploy_first_version(
        service.registry, service.features.read(), service.forest()
    )


def retrain(spark: SparkSession, forecast_log: str, feed: str, home: str) -> None:
    """Run the weekly drift check, and register a new model version if drift is detected."""
    service = Service(spark, home)
    logged_forecasts = load_landing_files(spark, forecast_log, FORECAST_LOG_SCHEMA)
    rides = load_landing_files(spark, feed, RIDE_SCHEMA)
    drift = monitoring.detect_weekly_drift(
        monitoring.join_forecasts_with_actuals(logged_forecasts, rides)
    )
    versions = retraining.retrain_if_drifted(
        service.registry, service.features.read(), drift, service.forest()
    )
    versions.show(truncate=False)


def promote(spark: SparkSession, home: str, version: int) -> None:
    """Deploy a registered model version."""
    Service(spark, home).registry.promote(version)


def score(spark: SparkSession, home: str) -> None:
    """Score the latest day with the deployed model."""
    score_with_deployed_model(Service(spark, home))


def nightly(spark: SparkSession, landing: str, home: str) -> None:
    """Audit a new delivery, merge it into the tables under HOME and score the latest day."""
    run_nightly(Service(spark, home), load_trips(spark, landing))


def forecast(
    spark: SparkSession, home: str, refit: bool = False, fleet_size: int | None = None
) -> None:
    """Forecast the next hour and show the fleet allocation plan. The first call trains the model."""
    service = Service(spark, home)
    history = forecasting.DemandHistory.of(service.panel.read())
    if refit or not exists(spark, service.forecaster_path):
        forecasting.train_forecaster(history, service.forecaster_path)
    next_hour_forecast = forecasting.forecast_next_hour(
        history, service.forecaster_path, service.forecasts_path
    )
    plan = write_table(
        forecasting.plan_fleet_allocation(history, next_hour_forecast, fleet_size),
        service.fleet_plan_path,
    )
    plan.orderBy("drivers", ascending=False).show(MAX_DISPLAY_ROWS)


def watch_feed(
    spark: SparkSession, feed: str, home: str, keep_running: bool = False
) -> None:
    """Stream the CSV feed to closed hours, live counts, deduplicated rides, features and, given a model, forecasts."""
    service = Service(spark, home)
    rides = stream_csv(spark, feed, RIDE_SCHEMA)
    closed_hours_path, checkpoint = service.live_paths("closed_hours")
    hourly.append_closed_hours(
        rides, closed_hours_path, checkpoint, keep_running=keep_running
    )
    hourly.upsert_live_counts(rides, *service.live_paths("counts"), keep_running)
    ingest.append_new_rides(rides, *service.live_paths("rides"), keep_running)
    forecasts.append_live_features(
        spark, closed_hours_path, *service.live_paths("features"), keep_running
    )
    if exists(spark, model_path := service.forecaster_path):
        forecasts.append_live_forecasts(
            spark,
            closed_hours_path,
            model_path,
            *service.live_paths("forecasts"),
            keep_running,
        )


def watch_landing(
    spark: SparkSession,
    landing: str,
    home: str,
    keep_running: bool = False,
    files_per_batch: int = 1_000,
) -> None:
    """Merge the cleaned trips from each new CSV file into the trip store."""
    service = Service(spark, home)
    trips = stream_csv(spark, landing, TRIP_SCHEMA, maxFilesPerTrigger=files_per_batch)
    ingest.merge_into_store(
        trips, service.store.path, service.checkpoint_path("landing"), keep_running
    )


COMMANDS = (
    run,
    audit,
    build,
    merge,
    tune,
    backtest,
    train,
    retrain,
    promote,
    score,
    nightly,
    forecast,
    watch_feed,
    watch_landing,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: required parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(
            inspect.signature(command, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it leaves streaming queries active, block until one of them terminates."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    spark = build_session()
    arguments.pop("command")(spark, **arguments)
    if spark.streams.active:
        spark.streams.awaitAnyTermination()


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type = str if parameter.annotation is str else int
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, type=arg_type, metavar=parameter.name.upper()
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(option, type=arg_type, default=parameter.default)
