"""The demand panel: trip counts per pickup zone and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour
from curbcast.functions.numeric import stable_sum
from curbcast.operators.features import zone_window
from curbcast.schema import (
    COUNT_COL,
    DATE_COL,
    DISTANCE_COL,
    DURATION_COL,
    FARE_COL,
    MAX_LOOKBACK,
    HOUR_COL,
    MEAN_COLUMNS,
    PICKUP_TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.session import create_local_dataframe


def _mean_aggregates() -> list[Column]:
    """Return the three mean aggregates. Clean trips have no null measures, so the means share one row count."""
    measures = zip(MEAN_COLUMNS, (DISTANCE_COL, FARE_COL, DURATION_COL))
    return [
        (stable_sum(F.col(measure)) / F.count("*")).alias(name)
        for name, measure in measures
    ]


def build_hourly_panel(clean_df: DataFrame) -> DataFrame:
    """Aggregate pickup count and mean distance, fare and duration per zone and hour. Hours without trips have no row.

    The output has at most one row per zone and hour, so busy zones do not cause skew downstream.
    """
    return clean_df.groupBy(
        ZONE_COL, floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL)
    ).agg(F.count("*").alias(COUNT_COL), *_mean_aggregates())


def build_daily_panel(stored_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and mean distance, fare and duration per pickup date and zone."""
    return stored_trips.groupBy(DATE_COL, ZONE_COL).agg(
        F.count("*").alias("trip_count"), *_mean_aggregates()
    )


def collect_distinct_hours(df: DataFrame) -> list[int]:
    """Collect the sorted distinct hours as epoch microseconds. There are under 9,000 per year of data."""
    return sorted(
        micros for (micros,) in df.select(F.unix_micros(HOUR_COL)).distinct().collect()
    )


def fill_gaps(panel: DataFrame, hours: Sequence[int] | None = None) -> DataFrame:
    """Give every zone a row for each of the sorted `hours`; added rows have count 0 and null measures.

    `hours` defaults to the hours recorded by any zone, so an outage is not mistaken for zero demand; collecting
    them costs an extra scan of the panel. Each row is exploded into the hours up to its zone's next row, so only
    the sparse panel is shuffled, never the dense grid.
    """
    hours = collect_distinct_hours(panel) if hours is None else hours
    hour_lookup = create_local_dataframe(
        panel.sparkSession, enumerate(hours), f"place int, {HOUR_COL} timestamp"
    )
    hour_index, window = F.col("place"), zone_window()
    spans = panel.join(hour_lookup, HOUR_COL).withColumns(
        {
            "span_start": F.when(F.row_number().over(window) == 1, 0).otherwise(
                hour_index
            ),
            "span_end": F.lead(hour_index, 1, len(hours)).over(window) - 1,
        }
    )
    exploded_df = spans.withColumn(
        "filled_place", F.explode(F.sequence("span_start", "span_end"))
    )
    is_observed = F.col("filled_place") == hour_index
    measure_cols = [
        name for name in panel.columns if name not in (*ZONE_HOUR_KEY, COUNT_COL)
    ]
    filled_df = exploded_df.select(
        ZONE_COL,
        F.col("filled_place").alias("place"),
        F.when(is_observed, F.col(COUNT_COL)).otherwise(0).alias(COUNT_COL),
        *(F.when(is_observed, F.col(name)).alias(name) for name in measure_cols),
    )
    return filled_df.join(hour_lookup, "place").select(*panel.columns)


def compute_zone_coverage(panel: DataFrame) -> DataFrame:
    """Report each zone's time series completeness and how many row-based weekly lags are not exactly a week old."""
    epoch_hour = F.unix_seconds(HOUR_COL) / 3600
    gaps = panel.select(
        ZONE_COL,
        HOUR_COL,
        F.coalesce(epoch_hour - F.lag(epoch_hour).over(zone_window()) - 1, F.lit(0))
        .cast("long")
        .alias("gap"),
        (epoch_hour - F.lag(epoch_hour, MAX_LOOKBACK).over(zone_window())).alias(
            "weekly_lag_age"
        ),
    )
    return gaps.groupBy(ZONE_COL).agg(
        F.count("*").alias("panel_rows"),
        F.min(HOUR_COL).alias("first_hour"),
        F.max(HOUR_COL).alias("last_hour"),
        F.sum("gap").alias("missing_hours"),
        F.max("gap").alias("longest_gap_hours"),
        F.count("weekly_lag_age").alias("feature_rows"),
        F.count_if(F.col("weekly_lag_age") != MAX_LOOKBACK).alias("shifted_rows"),
    )
