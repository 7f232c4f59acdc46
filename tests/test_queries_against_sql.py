"""Check each query with an exact result against its reference SQL, on both sample and edge-case tables."""

import pytest

from curbcast.queries import (
    features,
    features_sql,
    inputs,
    inputs_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    store,
    store_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    quality.trip_quality_audit: quality_sql.QUALITY_AUDIT,
    quality.daily_quality_monitor: quality_sql.DAILY_VIOLATIONS,
    quality.delivery_null_profile: quality_sql.NULL_PROFILE,
    quality.csv_file_validation: quality_sql.CSV_VALIDATION_REPORT,
    quality.repeated_trips: quality_sql.DUPLICATE_TRIPS,
    quality.quarantine_rejected_trips: quality_sql.REJECTED_TRIPS,
    quality.cleaning_funnel: quality_sql.RULE_COUNTS,
    store.clean_trip_store: store_sql.CLEAN_TRIPS,
    store.earliest_clean_trips: store_sql.EARLIEST_CLEAN_TRIPS,
    store.landing_folder_to_panel: store_sql.PANEL_WITH_ARCHIVE,
    store.store_date_range_report: store_sql.REPORT_WEEK_DAILY_DEMAND,
    store.merge_late_trips: store_sql.MERGED_TRIPS,
    store.upsert_panel_late_trips: store_sql.UPSERTED_PANEL,
    store.refresh_features_late_trips: store_sql.REFRESHED_FEATURES,
    features.hourly_zone_panel: features_sql.HOURLY_PANEL,
    features.gap_filled_panel: features_sql.GAP_FILLED_PANEL,
    features.zone_coverage_report: features_sql.ZONE_COVERAGE,
    features.demand_feature_table: features_sql.FEATURE_TABLE,
    features.clock_lag_features: features_sql.TIME_BASED_FEATURE_TABLE,
    features.leak_free_features: features_sql.LEAK_FREE_FEATURE_TABLE,
    features.short_history_features: features_sql.PARTIAL_LAG_FEATURES,
    features.neighbour_demand_features: features_sql.NEIGHBOUR_FEATURES,
    features.split_by_row_quantile: features_sql.ROW_QUANTILE_SPLITS,
    features.split_by_time_span: features_sql.TIME_SPAN_SPLITS,
    features.split_summary: features_sql.SPLIT_SUMMARY,
    features.stage_row_counts: features_sql.STAGE_COUNTS,
    profiles.demand_by_hour: profiles_sql.HOUR_PROFILE,
    profiles.demand_by_weekday: profiles_sql.WEEKDAY_PROFILE,
    profiles.top_pickup_zones: profiles_sql.TOP_ZONES,
    profiles.zone_week_profile: profiles_sql.WEEK_PROFILE,
    profiles.top_zones_per_hour: profiles_sql.HOURLY_TOP_ZONES,
    inputs.naive_baseline_scores: inputs_sql.BASELINE_SCORES,
    inputs.zone_numbering: inputs_sql.ZONE_INDICES,
    inputs.tree_input_vectors: inputs_sql.TREE_INPUTS,
    inputs.linear_input_vectors: inputs_sql.LINEAR_INPUTS,
    inputs.standardized_input_vectors: inputs_sql.STANDARDIZED_INPUTS,
    monitoring.upsert_latest_forecasts: monitoring_sql.LATEST_FORECASTS,
    monitoring.logged_forecast_scores: monitoring_sql.FORECAST_SCORES,
    monitoring.weekly_mae_drift: monitoring_sql.WEEKLY_DRIFT,
    monitoring.dispatch_lateness_profile: monitoring_sql.LATENESS_PROFILE,
    live.stream_lag_features: live_sql.LIVE_FEATURES,
    live.stream_batch_reconciliation: live_sql.COUNT_DIFFERENCES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_data_dir, query):
    assert_matches_sql(query(spark, any_data_dir), any_data_dir, EXPECTED_SQL[query])
