"""Calendar, lag and rolling features for the hourly panel.

Lag and rolling features use windows partitioned by zone. A zone has at most one panel row per hour, so a window
partition holds under 9,000 rows per year, however skewed the trips are across zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbcast.functions.clock import MICROS_PER_HOUR, hours, instant
from curbcast.schema import (
    COUNT_COL,
    MAX_LOOKBACK,
    HOUR_COL,
    LAGS,
    MEAN_COLUMNS,
    ROLLING_WINDOW_SIZE,
    ROLLING_MEAN_COL,
    ZONE_COL,
)


def zone_window() -> WindowSpec:
    """Return a window partitioned by zone and ordered by hour. Null zones form their own partition."""
    return Window.partitionBy(ZONE_COL).orderBy(HOUR_COL)


def preceding_row_count() -> Column:
    """Return the number of preceding rows in the same zone."""
    return F.row_number().over(zone_window()).cast("long") - 1


def has_full_history() -> Column:
    """Return whether a row has enough preceding rows in its zone to compute all row-based lag features."""
    return preceding_row_count() >= MAX_LOOKBACK


def add_calendar_features(df: DataFrame, time_col: str = HOUR_COL) -> DataFrame:
    """Add `hour`, `dow` (1 is Sunday), `is_weekend` (0 or 1), `month` and `day`."""
    return df.withColumns(
        {
            "hour": F.hour(time_col),
            "dow": F.dayofweek(time_col),
            "is_weekend": (F.weekday(time_col) >= 5).cast("int"),
            "month": F.month(time_col),
            "day": F.day(time_col),
        }
    )


def row_based_lag_columns() -> dict[str, Column]:
    """Return the lag and rolling mean columns using row offsets, which skip missing hours.

    A lag before the zone's first row is null. The rolling mean uses a partial window if too few rows are available.
    """
    window = zone_window()

    def running_total(rows_back: int) -> Column:
        return F.sum(COUNT_COL).over(
            window.rowsBetween(Window.unboundedPreceding, -rows_back)
        )

    lags = {
        name: F.lag(COUNT_COL, offset).over(window) for name, offset in LAGS.items()
    }
    # Spark recomputes a sliding frame for every row; a difference of running totals costs only two additions.
    rolling_sum = running_total(1) - F.coalesce(
        running_total(ROLLING_WINDOW_SIZE + 1), F.lit(0)
    )
    return lags | {
        ROLLING_MEAN_COL: F.try_divide(
            rolling_sum, F.least(preceding_row_count(), F.lit(ROLLING_WINDOW_SIZE))
        )
    }


def time_based_lag_columns() -> dict[str, Column]:
    """Return the lag and rolling mean columns using hour offsets, treating missing hours as zero pickups."""

    def sum_pickups(frame_start: int, hours_back: int) -> Column:
        frame = _zone_time_window().rangeBetween(
            frame_start, -hours_back * MICROS_PER_HOUR
        )
        return F.coalesce(F.sum(COUNT_COL).over(frame), F.lit(0))

    lags = {
        name: sum_pickups(-offset * MICROS_PER_HOUR, offset)
        for name, offset in LAGS.items()
    }
    rolling_sum = sum_pickups(Window.unboundedPreceding, 1) - sum_pickups(
        Window.unboundedPreceding, ROLLING_WINDOW_SIZE + 1
    )
    return lags | {ROLLING_MEAN_COL: rolling_sum / ROLLING_WINDOW_SIZE}


def build_feature_table(panel: DataFrame, leak_free: bool = False) -> DataFrame:
    """Add calendar and row-based lag features to the panel, and drop each zone's first 168 rows.

    The three means come from the same hour as the label, so they are unknown at forecast time.
    `leak_free` avoids this leakage by using the means of the zone's previous row.
    """
    columns = row_based_lag_columns()
    if leak_free:
        columns |= {name: F.lag(name).over(zone_window()) for name in MEAN_COLUMNS}
    return _build_features_after_warm_up(panel, columns, has_full_history())


def build_partial_lag_features(panel: DataFrame) -> DataFrame:
    """Return every panel row's count with the available row-based lag features. `warm_up` flags incomplete history."""
    columns = {
        "history_rows": preceding_row_count(),
        **row_based_lag_columns(),
        "warm_up": ~has_full_history(),
    }
    return panel.select(ZONE_COL, HOUR_COL, COUNT_COL).withColumns(columns)


def build_time_based_feature_table(panel: DataFrame) -> DataFrame:
    """Add calendar and time-based lag features to the panel, and drop each zone's first 168 hours."""
    is_past_warm_up = F.col(HOUR_COL) >= F.first(HOUR_COL).over(
        _zone_time_window()
    ) + hours(MAX_LOOKBACK)
    return _build_features_after_warm_up(
        panel, time_based_lag_columns(), is_past_warm_up
    )


def filter_trailing_period(
    df: DataFrame, period_hours: int = 24, time_col: str = HOUR_COL
) -> DataFrame:
    """Return the rows within `period_hours` of the latest timestamp, inclusive. Older files are skipped."""
    (latest_micros,) = df.agg(F.unix_micros(F.max(time_col))).first()
    return df.filter(F.col(time_col) >= instant(latest_micros) - hours(period_hours))


def _zone_time_window() -> WindowSpec:
    return Window.partitionBy(ZONE_COL).orderBy(F.unix_micros(HOUR_COL))


def _build_features_after_warm_up(
    panel: DataFrame, lag_cols: dict[str, Column], is_past_warm_up: Column
) -> DataFrame:
    return (
        add_calendar_features(panel)
        .withColumns(lag_cols | {"is_warm": is_past_warm_up})
        .filter("is_warm")
        .drop("is_warm")
    )
