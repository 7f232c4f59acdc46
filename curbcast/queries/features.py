"""Queries that build the hourly panel, feature tables and chronological splits from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import features, neighbours, panel, splits
from curbcast.operators.cleaning import clean_measures, clean_trips
from curbcast.operators.stages import count_rows_by_stage
from curbcast.schema import HOUR_COL
from curbcast.sources.tables import read_table
from curbcast.workspace import materialize


def hourly_zone_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the trips and aggregate by pickup zone and hour: trip count and mean distance, fare and duration."""
    return panel.build_hourly_panel(clean_measures(read_table(spark, sf_dir, "trips")))


def gap_filled_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a row for every zone and observed hour, filling missing pickup counts with zero."""
    return panel.fill_gaps(materialize(hourly_zone_panel(spark, sf_dir), "panel"))


def zone_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each zone's time series completeness and how often gaps make its weekly lag older than a week."""
    return panel.compute_zone_coverage(hourly_zone_panel(spark, sf_dir))


def demand_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add calendar and row-based lag features to the panel, and drop each zone's warm-up rows."""
    return features.build_feature_table(hourly_zone_panel(spark, sf_dir))


def clock_lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table with time-based lags, so that missing hours do not shift the offsets."""
    return features.build_time_based_feature_table(hourly_zone_panel(spark, sf_dir))


def leak_free_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table with trip averages lagged by one row to avoid leakage from the target hour."""
    return features.build_feature_table(
        hourly_zone_panel(spark, sf_dir), leak_free=True
    )


def short_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build lag features for all panel rows, allowing partial windows so new and sparse zones get a rolling mean."""
    return features.build_partial_lag_features(hourly_zone_panel(spark, sf_dir))


def neighbour_demand_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add previous-hour features: demand in each zone's five most connected zones, and its own drop-off count."""
    flows_df = neighbours.aggregate_zone_flows(
        clean_trips(read_table(spark, sf_dir, "trips"))
    )
    return neighbours.build_neighbour_features(materialize(flows_df, "flows"))


def materialize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the feature table so that callers can reuse it without recomputation."""
    return materialize(demand_feature_table(spark, sf_dir), "features")


def split_by_row_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the feature rows chronologically into about 70% train, 15% validation and 15% test."""
    return splits.split_by_quantile(materialize_features(spark, sf_dir))


def split_by_time_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the feature rows at 70% and 85% of the time range."""
    return splits.split_by_span(materialize_features(spark, sf_dir))


def split_cuts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate both row-quantile cutoffs in one pass, along with the feature table's row count and time range."""
    return splits.estimate_cutoffs(demand_feature_table(spark, sf_dir))


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each split's row count and time range for both split methods."""
    hours_df = materialize(
        demand_feature_table(spark, sf_dir).select(HOUR_COL), "feature-hours"
    )
    cutoffs_by_method = {
        "row_quantile": splits.quantile_cuts(hours_df),
        "time_span": splits.span_cuts(hours_df),
    }
    return splits.summarize_splits(hours_df, cutoffs_by_method)


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, from the raw trips to the three splits."""
    return count_rows_by_stage(read_table(spark, sf_dir, "trips"))
