"""End-to-end pipeline from landed trips to a deployed model, its latest predictions, reports and a run summary."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.clock import instant
from curbcast.models.catalog import ALL_MODELS, CORE_MODELS_ONE_HOT, ModelSpec
from curbcast.models.explain import (
    CALIBRATION_POINTS,
    feature_importance,
    predicted_vs_actual,
)
from curbcast.models.stage import MatrixRegressionModel
from curbcast.operators.cleaning import DEFAULT_RULES, CleaningRules
from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_hourly_panel
from curbcast.operators.profiles import hour_profile, top_zones, weekday_profile
from curbcast.operators.quality import build_audit_report
from curbcast.operators.scores import (
    METRIC_NAMES,
    PERSISTENCE_MODEL,
    get_split_leaderboard,
)
from curbcast.operators.splits import (
    SPLITS,
    TEST,
    VALIDATION,
    SplitCutoffs,
    filter_splits,
    quantile_cuts,
    span_cuts,
)
from curbcast.plans.selection import ModelSelectionResult, train_and_select
from curbcast.plans.serving import score_recent_hours
from curbcast.plans.trip_store import CleaningReport, TripStore
from curbcast.session import run_concurrently
from curbcast.sources.exports import write_metrics_csv, write_summary_json, write_table
from curbcast.sources.landing import load_trips
from curbcast.workspace import materialize


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: candidate models, split strategy, which models to evaluate on test, and cleaning rules."""

    models: Sequence[ModelSpec] = ALL_MODELS
    find_cuts: Callable[[DataFrame], SplitCutoffs] = quantile_cuts
    test_all: bool = True
    rules: CleaningRules = DEFAULT_RULES


FULL_RUN_SETTINGS = RunSettings()
THREE_MODEL_RUN_SETTINGS = RunSettings(CORE_MODELS_ONE_HOT, span_cuts, test_all=False)


@dataclass(frozen=True)
class RunResult:
    """The one-row summary of a run and its model selection result."""

    summary: DataFrame
    selection: ModelSelectionResult


def run_demand_pipeline(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    settings: RunSettings = FULL_RUN_SETTINGS,
) -> RunResult:
    """Run the full pipeline on the raw files at `landing_path`, overwriting the following under `output_path`:

    trips             cleaned trips, partitioned by pickup date
    models            the selected model with its encoding, and its name in deployed.txt; other models there are kept
    predictions       that model's predictions for the latest day
    metrics           the quality audit, both leaderboards and the feature importances, as CSV
    reports           demand by hour, weekday and zone as CSV, and the calibration sample as Parquet
    run_summary.json  best models, gain, leaderboards, time ranges and row counts
    """
    store = TripStore(spark, f"{output_path}/trips")
    cleaning_report = store.rebuild(load_trips(spark, landing_path), settings.rules)
    write_metrics_csv(
        build_audit_report(spark, cleaning_report.faults, cleaning_report.raw_rows),
        f"{output_path}/metrics/quality_audit",
    )

    features = materialize(
        build_feature_table(build_hourly_panel(store.read())), "features"
    )
    cutoffs = settings.find_cuts(features)
    split_features = cutoffs.label(features)
    selection = train_and_select(
        split_features, output_path, settings.models, settings.test_all
    )

    summary = build_run_summary(
        selection.board, cutoffs, cleaning_report, features.count()
    )
    output_tasks = (
        lambda: score_recent_hours(
            selection.model_path, features, f"{output_path}/predictions"
        ),
        lambda: _write_model_reports(
            selection, filter_splits(split_features, TEST), output_path
        ),
        lambda: _write_demand_reports(features, output_path),
        lambda: write_summary_json(
            _build_nested_summary(summary, selection.board),
            f"{output_path}/run_summary.json",
        ),
    )
    run_concurrently(spark, lambda task: task(), output_tasks)
    return RunResult(summary, selection)


def build_run_summary(
    leaderboard: DataFrame,
    cutoffs: SplitCutoffs,
    cleaning_report: CleaningReport,
    feature_row_count: int,
) -> DataFrame:
    """Return one row with the best models, the deployed model's test gain over persistence, cutoffs and row counts."""

    def get_value_where(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    is_deployed = F.col("deployed")
    best_rmse = get_value_where(is_deployed, "test_rmse")
    baseline_rmse = get_value_where(F.col("model") == PERSISTENCE_MODEL, "test_rmse")
    counts = {
        "raw_rows": cleaning_report.raw_rows,
        "clean_rows": cleaning_report.clean_rows,
        "feature_rows": feature_row_count,
    }
    return leaderboard.agg(
        get_value_where(F.col("place") == 1, "model").alias("overall_winner"),
        get_value_where(is_deployed, "model").alias("best_ml_model"),
        best_rmse.alias("best_test_rmse"),
        baseline_rmse.alias("baseline_test_rmse"),
        (best_rmse < baseline_rmse).alias("beats_baseline"),
        F.round(get_value_where(is_deployed, "gain_pct"), 3).alias("gain_pct"),
        *(instant(micros).alias(name) for name, micros in asdict(cutoffs).items()),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
    )


def _build_nested_summary(summary: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Add each split's time range and both leaderboards to the summary row as nested columns."""

    def build_leaderboard_array(split: str) -> Column:
        entries = F.collect_list(
            F.struct("rmse", F.struct("model", *METRIC_NAMES).alias("entry"))
        )
        return (
            get_split_leaderboard(leaderboard, split)
            .agg(F.sort_array(entries)["entry"])
            .scalar()
        )

    split_bounds = pairwise(("first_hour", "train_end", "val_end", "last_hour"))
    ranges = {
        f"{split}_range": F.array(*bounds)
        for split, bounds in zip(SPLITS, split_bounds)
    }
    return summary.withColumns(
        ranges
        | {
            f"{split}_leaderboard": build_leaderboard_array(split)
            for split in (VALIDATION, TEST)
        }
    )


def _write_demand_reports(features: DataFrame, output_path: str) -> None:
    report_builders = {
        "demand_by_hour": hour_profile,
        "demand_by_weekday": weekday_profile,
        "top_zones": top_zones,
    }
    for name, build_report in report_builders.items():
        write_metrics_csv(build_report(features), f"{output_path}/reports/{name}")


def _write_model_reports(
    selection: ModelSelectionResult, test_features: DataFrame, output_path: str
) -> None:
    sample_size = (
        CALIBRATION_POINTS
        if isinstance(selection.model.stages[-1], MatrixRegressionModel)
        else None
    )
    write_table(
        predicted_vs_actual(selection.model, test_features, size=sample_size),
        f"{output_path}/reports/predicted_vs_actual",
    )
    # A model without importances writes a header-only file, which overwrites stale values from an earlier model.
    importances = feature_importance(test_features.sparkSession, selection.model)
    write_metrics_csv(
        importances.drop("place"), f"{output_path}/metrics/feature_importance"
    )
