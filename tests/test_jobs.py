"""End-to-end tests that run the jobs and CLI with small models and check their outputs for content and consistency."""

import datetime as dt
import json
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbcast import cli
from curbcast.models.catalog import DECISION_TREE, NEXT_HOUR_FOREST, RIDGE
from curbcast.models.registry import ModelRegistry
from curbcast.operators.splits import split_by_span
from curbcast.plans.demand_run import (
    THREE_MODEL_RUN_SETTINGS,
    RunSettings,
    run_demand_pipeline,
)
from curbcast.plans.forecasting import (
    DemandHistory,
    forecast_next_hour,
    train_forecaster,
)
from curbcast.plans.nightly import build_tables, run_nightly
from curbcast.plans.retraining import deploy_first_version, retrain_if_drifted
from curbcast.plans.selection import train_and_select
from curbcast.plans.service import Service
from curbcast.plans.tuning import tune_hyperparameters, apply_tuned_hyperparameters
from curbcast.queries import (
    features_sql,
    live_sql,
    profiles_sql,
    quality_sql,
    store_sql,
)
from curbcast.schema import HOUR_COL, RIDE_SCHEMA
from curbcast.session import create_local_dataframe
from curbcast.sources.tables import read_table, table_path
from tests.support import (
    SMALL_MODELS,
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    list_data_files,
    make_panel_df,
    make_seasonal_panel,
    collect_rows,
    run_sql,
    to_arrow,
)


def read_report(report_dir):
    (csv_path,) = report_dir.glob("*.csv")
    return pd.read_csv(csv_path)


def test_demand_pipeline_writes_consistent_outputs(spark, data_dir, tmp_path, capsys):
    result = run_demand_pipeline(
        spark,
        table_path(data_dir, "trips"),
        str(tmp_path),
        RunSettings(list(SMALL_MODELS.values())),
    )
    (summary,) = to_arrow(result.summary).to_pylist()

    stage_counts = {
        stage: count
        for stage, count, _ in collect_rows(
            run_sql(data_dir, features_sql.STAGE_COUNTS)
        )
    }
    assert [summary[f"{name}_rows"] for name in ("raw", "clean", "feature")] == [
        stage_counts[name] for name in ("raw", "clean", "features")
    ]
    split_ranges = {
        row[1]: row[3:]
        for row in collect_rows(run_sql(data_dir, features_sql.SPLIT_SUMMARY))
        if "row" in row[0]
    }
    assert (summary["first_hour"], summary["train_end"]) == (
        split_ranges["train"][0],
        split_ranges["validation"][0],
    )
    assert (summary["val_end"], summary["last_hour"]) == split_ranges["test"]

    summary_json = json.loads((tmp_path / "run_summary.json").read_text())
    assert summary_json.items() >= json.loads(json.dumps(summary, default=str)).items()
    assert summary_json["validation_range"] == [
        summary_json["train_end"],
        summary_json["val_end"],
    ]
    leaderboards = {
        split: read_report(tmp_path / "metrics" / f"{split}_leaderboard")
        for split in ("validation", "test")
    }
    for split, leaderboard in leaderboards.items():
        assert len(leaderboard) == 7 and leaderboard.rmse.is_monotonic_increasing
        pd.testing.assert_frame_equal(
            leaderboard, pd.DataFrame(summary_json[f"{split}_leaderboard"])
        )
    test_rmse = leaderboards["test"].set_index("model").rmse
    best_rmse = test_rmse[f"{summary['best_ml_model']}_TEST"]
    baseline_rmse = test_rmse["persistence_lag1h_TEST"]
    assert summary["overall_winner"] == leaderboards["validation"].model[0]
    assert (summary["best_test_rmse"], summary["baseline_test_rmse"]) == pytest.approx(
        (best_rmse, baseline_rmse)
    )
    assert (summary["beats_baseline"], summary["gain_pct"]) == (
        best_rmse < baseline_rmse,
        round(100 - 100 * best_rmse / baseline_rmse, 3),
    )

    report_queries = {
        "metrics/quality_audit": quality_sql.QUALITY_AUDIT,
        "reports/demand_by_hour": profiles_sql.HOUR_PROFILE,
        "reports/demand_by_weekday": profiles_sql.WEEKDAY_PROFILE,
        "reports/top_zones": profiles_sql.TOP_ZONES,
    }
    for report_dir, sql in report_queries.items():
        assert_same_rows(
            list(read_report(tmp_path / report_dir).itertuples(index=False)),
            run_sql(data_dir, sql),
        )
    assert len(pd.read_parquet(tmp_path / "reports" / "predicted_vs_actual"))
    assert [path.name for path in (tmp_path / "models").glob("*/")] == [
        f"pipeline_{summary['best_ml_model']}"
    ]
    (predictions_path,) = (tmp_path / "predictions").glob("*.parquet")
    assert pd.read_parquet(predictions_path)[HOUR_COL].nunique() == 25
    assert "only showing top 10 rows" in capsys.readouterr().out


def test_three_model_run_evaluates_only_best_model_and_baseline_on_test_split(
    spark, awkward_dir, tmp_path
):
    small_specs = [
        replace(spec, settings=SMALL_MODELS[spec.name].settings)
        for spec in THREE_MODEL_RUN_SETTINGS.models
    ]
    result = run_demand_pipeline(
        spark,
        table_path(awkward_dir, "trips"),
        str(tmp_path),
        replace(THREE_MODEL_RUN_SETTINGS, models=small_specs),
    )
    leaderboard = result.selection.board.collect()
    best_row = min(
        (row for row in leaderboard if row.model != "persistence_lag1h"),
        key=lambda row: row.val_rmse,
    )
    assert [row.model for row in leaderboard if row.deployed] == [best_row.model]
    assert {row.model for row in leaderboard if row.test_rmse is not None} == {
        best_row.model,
        "persistence_lag1h",
    }
    assert len(read_report(tmp_path / "metrics" / "feature_importance")) == 15


def test_model_selection_raises_on_empty_split(spark, tmp_path):
    with pytest.raises(ValueError, match="validation split is empty"):
        train_and_select(
            split_by_span(make_panel_df(spark, [(1, 0, 1), (1, 100, 1)])), str(tmp_path)
        )


def test_rerun_marks_new_best_model_as_deployed(patterned_rows, tmp_path):
    for name in ("decision_tree", "linear_regression"):
        selection = train_and_select(
            patterned_rows, str(tmp_path), [SMALL_MODELS[name]]
        )
        assert (tmp_path / "models" / "deployed.txt").read_text() == name
        assert selection.model_path == str(tmp_path / "models" / f"pipeline_{name}")


def test_nightly_run_recovers_from_failure_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    service = Service(spark, str(tmp_path))
    delivery_df = read_table(spark, data_dir, "trips_late")
    build_tables(service, read_table(spark, data_dir, "trips"))
    deploy_first_version(
        service.registry, service.features.read(), SMALL_MODELS["random_forest"]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("curbcast.plans.late_delivery.refresh_features", lambda *_: 1 / 0)
        run_nightly(service, delivery_df)

    published_df = run_nightly(service, delivery_df)
    assert_matches_sql(
        published_df.drop("predicted_pickups"),
        data_dir,
        store_sql.LATEST_REFRESHED_LAG_FEATURES,
    )
    snapshot = collect_rows(published_df), [
        list_data_files(tmp_path / table) for table in ("trips", "panel", "features")
    ]
    assert_same_rows(run_nightly(service, delivery_df), snapshot[0])
    assert [
        list_data_files(tmp_path / table) for table in ("trips", "panel", "features")
    ] == snapshot[1]
    assert len(read_report(tmp_path / "delivery_audit")) == 6


def test_forecast_overwrites_only_target_hour(spark, tmp_path):
    panel_df = make_seasonal_panel(spark, 2)
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "forecasts")
    partial_history = DemandHistory.of(
        panel_df.where(F.col(HOUR_COL) < F.lit(str(utc_timestamp(300))))
    )
    full_history = DemandHistory.of(panel_df)
    train_forecaster(
        partial_history, model_path, NEXT_HOUR_FOREST.with_settings(numTrees=3)
    )
    for history in (partial_history, full_history, full_history):
        forecast_next_hour(history, model_path, output_path)
    assert dict(
        collect_rows(spark.read.parquet(output_path).groupBy(HOUR_COL).count())
    ) == {utc_timestamp(300): 8, utc_timestamp(336): 8}


def test_demand_history_includes_zero_demand_hours_and_excludes_short_series(spark):
    panel_df = make_panel_df(
        spark, [(1, hour, 3) for hour in range(0, 400, 2)] + [(2, 1, 9), (2, 9_000, 9)]
    )
    history = DemandHistory.of(panel_df)
    assert dict(
        collect_rows(history.training_rows().groupBy("pickup_count").count())
    ) == {3: 200, 0: 1}
    assert collect_rows(
        history.coming_rows().select("pulocationid", HOUR_COL, "lag_1h", "lag_24h")
    ) == [(1, utc_timestamp(399), 3, 0)]


def test_tuning_saves_best_hyperparameters_per_model_family(
    spark, patterned_rows, tmp_path
):
    grid = [(RIDGE, {"regParam": (500.0, 0.01)}), (DECISION_TREE, {"maxDepth": (1, 5)})]
    path = str(tmp_path / "settings.json")
    assert apply_tuned_hyperparameters(spark, RIDGE, path) == RIDGE
    assert tune_hyperparameters(patterned_rows, path, grid).count() == 4
    assert apply_tuned_hyperparameters(spark, RIDGE, path) == RIDGE.with_settings(
        regParam=0.01
    )
    assert apply_tuned_hyperparameters(
        spark, DECISION_TREE, path
    ) == DECISION_TREE.with_settings(maxDepth=5)


def test_drift_registers_one_candidate_and_requires_manual_promotion(
    spark, patterned_rows, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    forest_spec = SMALL_MODELS["random_forest"]

    def retrain_and_get_statuses(*drifted_weeks):
        drift_rows = [("outside", week, 9.0, 1.0, True) for week in drifted_weeks]
        drift_df = create_local_dataframe(
            spark,
            drift_rows,
            "model string, week_start date, mae double, past_mae double, drifted boolean",
        )
        versions_df = retrain_if_drifted(
            registry, patterned_rows, drift_df, forest_spec
        )
        assert versions_df.where("recommended").count() == 1
        return dict(collect_rows(versions_df.select("version", "status")))

    with pytest.raises(LookupError, match="No model is deployed"):
        retrain_and_get_statuses()
    deploy_first_version(registry, patterned_rows, forest_spec)
    assert (
        retrain_and_get_statuses()
        == retrain_and_get_statuses(dt.date(2024, 1, 8))
        == {1: "deployed"}
    )
    assert (
        retrain_and_get_statuses(dt.date(2024, 1, 22))
        == retrain_and_get_statuses(dt.date(2024, 1, 22))
        == {1: "deployed", 2: "candidate"}
    )
    with pytest.raises(LookupError, match="no version 3"):
        registry.promote(3)
    assert (
        patterned_rows.where(
            F.unix_micros(HOUR_COL) >= registry.versions()[1].trained_until
        ).count()
        == 24 * 8
    )
    registry.promote(2)
    assert retrain_and_get_statuses() == {2: "deployed"}
    deploy_first_version(registry, patterned_rows, forest_spec)
    assert (registry.deployed().version, len(registry.versions())) == (2, 3)


@pytest.mark.slow
def test_cli_runs_service_from_build_to_live_forecasts(
    spark, data_dir, tmp_path, capsys
):
    service_dir, feed_dir, landing_dir = (
        tmp_path / name for name in ("home", "feed", "drops")
    )
    for directory in (service_dir, feed_dir, landing_dir):
        directory.mkdir()
    (service_dir / "tuned_settings.json").write_text(
        json.dumps({"random_forest": {"numTrees": 5}})
    )
    rides = run_sql(
        data_dir, "SELECT COLUMNS(*)::VARCHAR FROM dispatch_log"
    ).to_pandas()[RIDE_SCHEMA.names]
    rides.replace("nan", "NaN").to_csv(feed_dir / "rides.csv", index=False)
    run_sql(data_dir, "SELECT * FROM trips LIMIT 0").to_pandas().to_csv(
        landing_dir / "only header.csv", index=False
    )
    commands = (
        ["audit", landing_dir],
        ["build", table_path(data_dir, "trips"), service_dir],
        ["backtest", service_dir],
        ["train", service_dir],
        ["merge", table_path(data_dir, "trips_late"), service_dir],
        ["watch-landing", landing_dir, service_dir],
        ["retrain", table_path(data_dir, "forecast_log"), feed_dir, service_dir],
        ["promote", service_dir, 2],
        ["score", service_dir],
        ["forecast", service_dir, "--fleet-size", 40],
        ["watch-feed", feed_dir, service_dir],
    )
    for command in commands:
        cli.main([str(arg) for arg in command])

    assert "shortfall" in capsys.readouterr().out
    features_df = spark.read.parquet(f"{service_dir}/features").drop("pickup_date")
    assert_matches_sql(features_df, data_dir, store_sql.REFRESHED_FEATURES)
    assert_matches_sql(
        spark.read.parquet(f"{service_dir}/live/closed_hours"),
        data_dir,
        live_sql.FINALIZED_WINDOWS,
    )
    live_tables = (
        f"live/{name}" for name in ("counts", "rides", "features", "forecasts")
    )
    for table in ("predictions", "forecasts", "fleet_plan", *live_tables):
        assert spark.read.parquet(f"{service_dir}/{table}").count()
