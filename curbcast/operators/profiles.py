"""Demand profiles by time and zone for the operations dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import weekday_label
from curbcast.schema import COUNT_COL, HOUR_COL, ZONE_COL

TOP_ZONES_LIMIT = 15


def hour_profile(features: DataFrame) -> DataFrame:
    """Return mean pickups per feature row by hour of the day, ordered by hour."""
    return _mean_pickups_by(features, "hour")


def weekday_profile(features: DataFrame) -> DataFrame:
    """Return mean pickups per feature row by day of the week, from Sunday to Saturday."""
    return _mean_pickups_by(features, "dow").select(
        "dow", weekday_label("dow").alias("weekday"), "avg_pickups"
    )


def build_weekly_profile(features: DataFrame) -> DataFrame:
    """Aggregate observed hours, total pickups and mean pickups per zone, day of the week and hour of the day."""
    return features.groupBy(ZONE_COL, "dow", "hour").agg(
        F.count("*").alias("hours_seen"),
        F.sum(COUNT_COL).alias("total_pickups"),
        F.avg(COUNT_COL).alias("avg_pickups"),
    )


def top_zones(rows: DataFrame, size: int = TOP_ZONES_LIMIT) -> DataFrame:
    """Return the top `size` zones by total pickups, with their rank in `place`."""
    sort_order = _pickups_desc_order("total_pickups")
    top_zones_df = (
        rows.groupBy(ZONE_COL)
        .agg(F.sum(COUNT_COL).alias("total_pickups"))
        .orderBy(*sort_order)
        .limit(size)
    )
    return top_zones_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def get_hourly_top_zones(panel: DataFrame, size: int = TOP_ZONES_LIMIT) -> DataFrame:
    """Return the top `size` zones for each hour, with their share of that hour's pickups.

    Hourly totals are aggregated separately, so each task can keep only its local top rows before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(HOUR_COL).orderBy(*_pickups_desc_order(COUNT_COL))
    )
    top_zones_df = panel.select(
        HOUR_COL, rank.alias("place"), ZONE_COL, COUNT_COL
    ).filter(F.col("place") <= size)
    hourly_totals = panel.groupBy(HOUR_COL).agg(F.sum(COUNT_COL).alias("hour_total"))
    demand_shares = top_zones_df.join(hourly_totals, HOUR_COL).withColumn(
        "demand_share", F.try_divide(COUNT_COL, "hour_total")
    )
    return demand_shares.drop("hour_total")


def _pickups_desc_order(pickups_col: str) -> list[Column]:
    return [F.desc(pickups_col), F.asc_nulls_last(ZONE_COL)]


def _mean_pickups_by(features: DataFrame, calendar_col: str) -> DataFrame:
    return (
        features.groupBy(calendar_col)
        .agg(F.avg(COUNT_COL).alias("avg_pickups"))
        .orderBy(calendar_col)
    )
