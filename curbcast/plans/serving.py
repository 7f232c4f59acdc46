"""Prediction publishing: the nightly scoring job and the serving table of the latest forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.models.registry import load_model
from curbcast.operators.features import filter_trailing_period
from curbcast.operators.monitoring import get_latest_forecasts
from curbcast.operators.sampling import take_ordered
from curbcast.schema import (
    COUNT_COL,
    FORECAST_LOG_SCHEMA,
    HOUR_COL,
    PREDICTED_PICKUPS_COL,
    PREDICTION_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.sources.exports import write_predictions

SCORING_WINDOW_HOURS = 24
PREVIEW_ROWS, STREAM_PREVIEW_ROWS = 10, 5


def predict_pickups(model: PipelineModel, features: DataFrame, *keep: str) -> DataFrame:
    """Return the zone, hour, `keep` columns and prediction in published form: rounded to 2 decimals, not clamped."""
    return model.transform(features).select(
        *ZONE_HOUR_KEY, *keep, F.round(PREDICTION_COL, 2).alias(PREDICTED_PICKUPS_COL)
    )


def score_recent_hours(
    model_path: str,
    features: DataFrame,
    output_path: str,
    period_hours: int = SCORING_WINDOW_HOURS,
    keep: Sequence[str] = (COUNT_COL,),
) -> DataFrame:
    """Load a saved model, score the latest hours of the feature table and overwrite `output_path` with one file.

    Prints a preview and returns all predictions as read back from the output.
    """
    recent_features = filter_trailing_period(features, period_hours)
    predictions = write_predictions(
        predict_pickups(load_model(model_path), recent_features, *keep), output_path
    )
    predictions.orderBy(HOUR_COL, ZONE_COL).show(PREVIEW_ROWS)
    return predictions


def output_heads(
    predictions: DataFrame,
    closed_hours: DataFrame,
    sizes: tuple[int, int] = (PREVIEW_ROWS, STREAM_PREVIEW_ROWS),
) -> DataFrame:
    """Return the first rows by hour and zone of the published predictions and the stream output, tagged by `source`."""
    outputs = {
        "predictions": predictions.select(
            HOUR_COL, ZONE_COL, COUNT_COL, PREDICTED_PICKUPS_COL
        ),
        "stream": closed_hours.select(
            F.col("window_start").alias(HOUR_COL), ZONE_COL, COUNT_COL, "avg_fare"
        ),
    }
    predictions_preview, stream_preview = (
        take_ordered(df, [HOUR_COL, ZONE_COL], size).select(
            F.lit(source).alias("source"), "*"
        )
        for (source, df), size in zip(outputs.items(), sizes)
    )
    return predictions_preview.unionByName(
        stream_preview, allowMissingColumns=True
    ).orderBy("source", "place")


def get_serving_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the serving table at `path`, which holds the latest forecast per model, zone and hour."""
    return DatePartitionedTable(spark, path, FORECAST_LOG_SCHEMA, HOUR_COL)


def upsert_forecasts(table: DatePartitionedTable, batch: DataFrame) -> None:
    """Upsert log entries into the serving table. Keeping the latest per key makes this idempotent and order-independent."""
    table.merge(
        batch,
        lambda existing, incoming: get_latest_forecasts(existing.unionByName(incoming)),
    )


def backfill_forecasts(
    table: DatePartitionedTable, forecast_log: DataFrame, num_batches: int = 2
) -> None:
    """Upsert the full forecast log in `forecast_id` order, in batches that cover equal ID ranges."""
    min_id, max_id = forecast_log.agg(
        F.min("forecast_id"), F.max("forecast_id")
    ).first()
    if min_id is None:
        return
    ids_per_batch = (max_id - min_id) // num_batches + 1
    for start_id in range(min_id, max_id + 1, ids_per_batch):
        upsert_forecasts(
            table,
            forecast_log.filter(
                F.col("forecast_id").between(
                    start_id, min(start_id + ids_per_batch - 1, max_id)
                )
            ),
        )
