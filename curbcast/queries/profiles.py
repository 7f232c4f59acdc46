"""Queries that profile demand by time and pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import profiles
from curbcast.queries.features import demand_feature_table, hourly_zone_panel
from curbcast.sources.exports import write_table
from curbcast.workspace import new_output_path


def demand_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean pickups per zone-hour, grouped by hour of day."""
    return profiles.hour_profile(demand_feature_table(spark, sf_dir))


def demand_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean pickups per zone-hour, grouped by day of week."""
    return profiles.weekday_profile(demand_feature_table(spark, sf_dir))


def top_pickup_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 zones by total pickups, excluding warm-up rows."""
    return profiles.top_zones(demand_feature_table(spark, sf_dir))


def zone_week_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each zone's mean demand by weekday and hour as a Parquet extract for the dashboard."""
    return write_table(
        profiles.build_weekly_profile(demand_feature_table(spark, sf_dir)),
        new_output_path(spark, "week-profile"),
    )


def top_zones_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 zones per hour with their share of that hour's demand, to guide taxi positioning."""
    return profiles.get_hourly_top_zones(hourly_zone_panel(spark, sf_dir))
