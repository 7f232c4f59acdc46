"""Stateful lag features over closed hourly windows. State is bounded to each zone's last 168 hours with rides."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructType

from curbcast.schema import (
    COUNT_COL,
    MAX_LOOKBACK,
    LAG_FEATURE_TYPES,
    HOUR_COL,
    LAGS,
    ROLLING_WINDOW_SIZE,
    ROLLING_MEAN_COL,
    ZONE_COL,
    build_schema,
)
from curbcast.session import register_module_by_value

register_module_by_value(__name__)

# Maps a zone's (epoch hours, pickup counts, indices of new rows) to output columns.
FeatureFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def add_row_based_lags(hourly_df: DataFrame) -> DataFrame:
    """Add the batch feature table's lag features to each closed window, dropping each zone's first 168 rows."""
    return _apply_stateful_by_zone(
        hourly_df,
        _compute_row_based_lags,
        build_schema(
            {HOUR_COL: LongType(), COUNT_COL: LongType(), **LAG_FEATURE_TYPES}
        ),
    )


def build_next_hour_lags(hourly_df: DataFrame) -> DataFrame:
    """Build lag features for the hour after each zone's closed windows, with offsets in hours rather than rows."""
    return _apply_stateful_by_zone(
        hourly_df,
        _compute_next_hour_lags,
        build_schema({HOUR_COL: LongType(), **LAG_FEATURE_TYPES}),
    )


def _apply_stateful_by_zone(
    hourly_df: DataFrame, describe: FeatureFunction, feature_schema: StructType
) -> DataFrame:
    # Cast zone IDs to strings: if any are null, pandas would coerce them to floats and large IDs would lose precision.
    zone_key = F.coalesce(F.col(ZONE_COL).cast("string"), F.lit(""))
    keyed_df = hourly_df.select(
        zone_key.alias(ZONE_COL),
        F.expr("unix_seconds(window_start) div 3600").alias(HOUR_COL),
        COUNT_COL,
    )
    features_df = keyed_df.groupBy(ZONE_COL).applyInPandasWithState(
        partial(_update_zone_state, describe),
        StructType([keyed_df.schema[ZONE_COL], *feature_schema]),
        "hours array<long>, counts array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return features_df.withColumns(
        {
            ZONE_COL: F.col(ZONE_COL).try_cast("long"),
            HOUR_COL: F.timestamp_seconds(F.col(HOUR_COL) * 3600),
        }
    )


def _update_zone_state(
    describe: FeatureFunction,
    key: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Append a zone's new hourly counts to its state and yield their features.

    Windows close in order across micro-batches, so the sorted new rows always follow those already in state.
    """
    (zone,), batch_pdf = key, pd.concat(frames).sort_values(HOUR_COL)
    past_hours, past_counts = state.get if state.exists else ([], [])
    hours = np.concatenate([np.array(past_hours, np.int64), batch_pdf[HOUR_COL]])
    counts = np.concatenate([np.array(past_counts, np.int64), batch_pdf[COUNT_COL]])
    state.update((hours[-MAX_LOOKBACK:].tolist(), counts[-MAX_LOOKBACK:].tolist()))
    columns = describe(hours, counts, np.arange(len(past_hours), len(hours)))
    if len(columns[HOUR_COL]):
        yield pd.DataFrame({ZONE_COL: zone, **columns})


def _compute_row_based_lags(
    hours: np.ndarray, counts: np.ndarray, new: np.ndarray
) -> dict[str, np.ndarray]:
    indices = new[new >= MAX_LOOKBACK]
    prefix_sums = np.append(0, np.cumsum(counts))
    lags = {name: counts[indices - offset] for name, offset in LAGS.items()}
    rolling_mean = (
        prefix_sums[indices] - prefix_sums[indices - ROLLING_WINDOW_SIZE]
    ) / ROLLING_WINDOW_SIZE
    return {
        HOUR_COL: hours[indices],
        COUNT_COL: counts[indices],
        **lags,
        ROLLING_MEAN_COL: rolling_mean,
    }


def _compute_next_hour_lags(
    hours: np.ndarray, counts: np.ndarray, new: np.ndarray
) -> dict[str, np.ndarray]:
    target_hours = hours[new] + 1
    prefix_sums = np.append(0, np.cumsum(counts))

    def sum_pickups(max_lag: int, min_lag: int) -> np.ndarray:
        start = hours.searchsorted(target_hours - max_lag)
        end = hours.searchsorted(target_hours - min_lag, "right")
        return prefix_sums[end] - prefix_sums[start]

    lags = {name: sum_pickups(offset, offset) for name, offset in LAGS.items()}
    return {
        HOUR_COL: target_hours,
        **lags,
        ROLLING_MEAN_COL: sum_pickups(ROLLING_WINDOW_SIZE, 1) / ROLLING_WINDOW_SIZE,
    }
