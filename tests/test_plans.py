"""Tests for the physical plan properties that determine whether a query scales to 1000x the data."""

import re

import pytest

from curbcast.queries import features, monitoring, profiles, quality, samples, store
from tests.support import get_query_plan, spark_settings


def nodes(df, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def static_plans(spark):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (samples.sample_trips_fraction, 1, 0),
        (quality.trip_quality_audit, 1, 1),
        (quality.csv_file_validation, 1, 1),
        (quality.repeated_trips, 1, 1),
        (features.hourly_zone_panel, 1, 2),
        (features.gap_filled_panel, 1, 1),
        (features.zone_coverage_report, 1, 2),
        (features.demand_feature_table, 1, 3),
        (features.clock_lag_features, 1, 3),
        (profiles.top_pickup_zones, 1, 3),
        (profiles.top_zones_per_hour, 1, 4),
        (monitoring.logged_forecast_scores, 2, 5),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_bounded_scans_and_shuffles_and_runs_in_jvm(
    spark, data_dir, static_plans, query, scans, shuffles
):
    df = query(spark, data_dir)
    assert nodes(df, "Scan parquet") == scans
    assert nodes(df, "Exchange") <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop", get_query_plan(df))


@pytest.mark.parametrize(
    "query", [features.demand_feature_table, features.clock_lag_features]
)
def test_window_features_share_one_sort(spark, data_dir, query):
    assert nodes(query(spark, data_dir), "Sort") == 1


def test_distance_cap_and_year_filters_are_pushed_down(spark, data_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (pushed_filters,) = re.findall(
            "PushedFilters: (.*)",
            get_query_plan(features.hourly_zone_panel(spark, data_dir)),
        )
    assert (
        "LessThanOrEqual(trip_distance" in pushed_filters
        and "GreaterThanOrEqual(tpep_pickup_datetime" in pushed_filters
    )


def test_quality_audit_prunes_scan_to_five_columns(spark, data_dir):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        get_query_plan(quality.trip_quality_audit(spark, data_dir)),
    )
    assert len(read_schema.split(",")) == 5


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir):
    assert nodes(profiles.top_zones_per_hour(spark, data_dir), "WindowGroupLimit") == 2
    assert nodes(store.earliest_clean_trips(spark, data_dir), "Sort") == 0


def test_clock_lag_features_avoid_sliding_range_frames(spark, data_dir):
    frame_bounds = re.findall(
        r"RangeFrame, (-\d+), (-\d+)\)",
        get_query_plan(features.clock_lag_features(spark, data_dir)),
    )
    assert frame_bounds and all(lower == upper for lower, upper in frame_bounds)
