"""Streaming features and forecasts. Both jobs read the closed hourly windows written by the hourly aggregation."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, TimestampType

from curbcast.models.registry import load_model
from curbcast.operators.features import add_calendar_features
from curbcast.plans.serving import predict_pickups
from curbcast.schema import (
    LAG_FEATURE_COLUMNS,
    LAG_FEATURE_TYPES,
    HOUR_COL,
    HOURLY_COUNT_SCHEMA,
    PREDICTED_PICKUPS_COL,
    WINDOW_COUNT_SCHEMA,
    ZONE_COL,
    build_schema,
)
from curbcast.sources.parquet import stream_parquet
from curbcast.streaming.history import build_next_hour_lags, add_row_based_lags
from curbcast.streaming.runner import stream_to_parquet

LIVE_FEATURE_SCHEMA = build_schema(LAG_FEATURE_TYPES, after=HOURLY_COUNT_SCHEMA)
LIVE_FORECAST_SCHEMA = build_schema(
    {
        ZONE_COL: LongType(),
        HOUR_COL: TimestampType(),
        **LAG_FEATURE_TYPES,
        PREDICTED_PICKUPS_COL: DoubleType(),
    }
)


def append_live_features(
    spark: SparkSession,
    closed_hours_path: str,
    output: str,
    checkpoint: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Append each closed hourly window exactly once, with the same lag features as the batch feature table."""
    hourly_df = stream_parquet(spark, closed_hours_path, WINDOW_COUNT_SCHEMA)
    return stream_to_parquet(
        add_row_based_lags(hourly_df), output, checkpoint, keep_running
    )


def append_live_forecasts(
    spark: SparkSession,
    closed_hours_path: str,
    model_path: str,
    output: str,
    checkpoint: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Append a next-hour forecast from a saved model whenever a zone's hourly window closes."""
    features_df = add_calendar_features(
        build_next_hour_lags(
            stream_parquet(spark, closed_hours_path, WINDOW_COUNT_SCHEMA)
        )
    )
    forecasts_df = predict_pickups(
        load_model(model_path), features_df, *LAG_FEATURE_COLUMNS
    )
    return stream_to_parquet(forecasts_df, output, checkpoint, keep_running)
