"""Production monitoring: forecast accuracy against live counts, drift, late arrivals and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour, hours, week_start
from curbcast.functions.numeric import gain_pct, is_finite, percent
from curbcast.operators.reshape import ReportRow, aggregate_into_rows
from curbcast.operators.scores import PREVIOUS_COUNT_COL, error_metric_aggregates, rmse
from curbcast.schema import (
    COUNT_COL,
    HOUR_COL,
    PICKUP_TIME_COL,
    PREDICTED_PICKUPS_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.workspace import materialize

FORECAST_KEY = ("model", *ZONE_HOUR_KEY)

# A week is flagged as drifted when its MAE exceeds this multiple of the historical MAE.
DRIFT_THRESHOLD = 1.25

# Candidate watermark delays to compare, in hours.
WATERMARK_DELAYS_HOURS = (0, 1, 2, 6, 24)


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued forecast per model, zone and hour; ties go to the larger `forecast_id`."""
    latest = F.max(F.struct("issued_at", "forecast_id", PREDICTED_PICKUPS_COL))
    latest_cols = (
        latest[name].alias(name)
        for name in ("forecast_id", "issued_at", PREDICTED_PICKUPS_COL)
    )
    return forecasts.groupBy(*FORECAST_KEY).agg(*latest_cols)


def join_forecasts_with_actuals(forecasts: DataFrame, rides: DataFrame) -> DataFrame:
    """Join the latest valid forecasts with their hour's `pickup_count` and the previous hour's count as `lag_1h`.

    A forecast is valid if it has a zone and a finite value, and was issued no later than its target hour.
    Counts come from the raw feed, and are 0 for an hour without rides.
    """
    has_zone = F.col(ZONE_COL).isNotNull()
    valid_forecasts = forecasts.filter(
        has_zone
        & is_finite(F.col(PREDICTED_PICKUPS_COL))
        & (F.col("issued_at") <= F.col(HOUR_COL))
    )
    latest_forecasts = get_latest_forecasts(valid_forecasts).withColumn(
        HOUR_COL, floor_to_hour(HOUR_COL)
    )

    valid_rides = rides.filter(has_zone & F.col(PICKUP_TIME_COL).isNotNull())
    hourly_counts = valid_rides.groupBy(
        ZONE_COL, floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL)
    ).agg(F.count("*").alias(COUNT_COL))
    current_and_lagged = F.array(
        F.struct(F.col(HOUR_COL), F.col(COUNT_COL), F.lit(0).alias(PREVIOUS_COUNT_COL)),
        F.struct(
            (F.col(HOUR_COL) + hours(1)).alias(HOUR_COL),
            F.lit(0).alias(COUNT_COL),
            F.col(COUNT_COL).alias(PREVIOUS_COUNT_COL),
        ),
    )
    totals = (F.sum(name).alias(name) for name in (COUNT_COL, PREVIOUS_COUNT_COL))
    actuals = (
        hourly_counts.select(ZONE_COL, F.inline(current_and_lagged))
        .groupBy(*ZONE_HOUR_KEY)
        .agg(*totals)
    )
    return latest_forecasts.join(actuals, list(ZONE_HOUR_KEY), "left").fillna(
        0, [COUNT_COL, PREVIOUS_COUNT_COL]
    )


def evaluate_forecasts(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Score each model from `join_forecasts_with_actuals` against the persistence baseline on the same hours."""
    model_rmse = rmse(PREDICTED_PICKUPS_COL)
    baseline_rmse = rmse(PREVIOUS_COUNT_COL)
    return forecasts_with_actuals.groupBy("model").agg(
        *error_metric_aggregates(PREDICTED_PICKUPS_COL),
        baseline_rmse.alias("baseline_rmse"),
        (model_rmse < baseline_rmse).alias("beats_baseline"),
        gain_pct(model_rmse, baseline_rmse).alias("gain_pct"),
    )


def detect_weekly_drift(
    forecasts_with_actuals: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute each model's weekly MAE and flag weeks where it exceeds `threshold` times the model's historical MAE."""
    weekly_errors = forecasts_with_actuals.groupBy(
        "model", F.to_date(week_start(HOUR_COL)).alias("week_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.abs(F.col(PREDICTED_PICKUPS_COL) - F.col(COUNT_COL))).alias(
            "total_error"
        ),
    )
    prior_weeks_window = (
        Window.partitionBy("model")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_mae = weekly_errors.select(
        "model",
        "week_start",
        "row_count",
        (F.col("total_error") / F.col("row_count")).alias("mae"),
        (
            F.sum("total_error").over(prior_weeks_window)
            / F.sum("row_count").over(prior_weeks_window)
        ).alias("past_mae"),
    )
    return weekly_mae.withColumn(
        "drifted",
        F.coalesce(F.col("mae") > F.col("past_mae") * threshold, F.lit(False)),
    )


def profile_late_arrivals(
    feed: DataFrame, watermark_delays: Sequence[int] = WATERMARK_DELAYS_HOURS
) -> DataFrame:
    """For each watermark delay in whole hours, count the rows that arrived after their hourly window would close.

    The watermark depends on the latest pickup among all earlier arrivals, a running maximum over the whole feed.
    To avoid a single-partition sort of the feed, it is computed in two steps: within each arrival minute, and
    then over one row per minute.
    """
    arrival_counts = (
        feed.filter(F.col(PICKUP_TIME_COL).isNotNull())
        .groupBy(
            F.unix_micros("arrived_at").alias("arrival"),
            floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL),
        )
        .agg(F.count("*").alias("rides"))
        .withColumn("minute", F.expr("arrival div 60000000"))
    )
    arrival_counts = materialize(arrival_counts, "arrivals")
    prior_minutes_window = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_df = arrival_counts.groupBy("minute").agg(
        F.max(F.max(HOUR_COL)).over(prior_minutes_window).alias("carried")
    )
    within_minute_window = (
        Window.partitionBy("minute")
        .orderBy("arrival")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    max_event_hour = F.greatest(F.max(HOUR_COL).over(within_minute_window), "carried")
    with_max_hour_df = arrival_counts.join(prior_max_df, "minute").withColumn(
        "mark", max_event_hour
    )

    def count_rides_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rides"))), F.lit(0))

    def build_report_row(delay_hours: int) -> ReportRow:
        total = count_rides_where(F.lit(True))
        late = count_rides_where(
            F.col(HOUR_COL) + hours(1 + delay_hours) <= F.col("mark")
        )
        return {
            "allowance_hours": delay_hours,
            "row_count": total,
            "late_rows": late,
            "late_pct": percent(late, total),
        }

    return aggregate_into_rows(
        with_max_hour_df, map(build_report_row, watermark_delays)
    )


def reconcile_counts(
    live_counts: DataFrame, panel: DataFrame, watermark: Column
) -> DataFrame:
    """Return the zone-hours ending at or before `watermark` whose streaming and batch counts differ."""
    combined_df = live_counts.select(
        *ZONE_HOUR_KEY, F.col(COUNT_COL).alias("stream_count")
    ).unionByName(
        panel.select(*ZONE_HOUR_KEY, F.col(COUNT_COL).alias("batch_count")),
        allowMissingColumns=True,
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("stream_count", "batch_count")
    )
    comparison_df = (
        combined_df.filter(F.col(HOUR_COL) + hours(1) <= watermark)
        .groupBy(*ZONE_HOUR_KEY)
        .agg(*totals)
    )
    stream_count = F.col("stream_count")
    batch_count = F.col("batch_count")
    status = (
        F.when(batch_count == 0, "stream_only")
        .when(stream_count == 0, "batch_only")
        .otherwise("differs")
    )
    return comparison_df.filter(stream_count != batch_count).withColumns(
        {"difference": stream_count - batch_count, "status": status}
    )
