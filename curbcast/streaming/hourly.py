"""Streaming pickup counts per zone and hour: final counts for closed windows, and an upserted table of running totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType

from curbcast.functions.clock import floor_to_hour, hours, instant
from curbcast.schema import (
    COUNT_COL,
    FARE_COL,
    PICKUP_TIME_COL,
    WINDOW_COUNT_SCHEMA,
    ZONE_COL,
    build_schema,
)
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.streaming.runner import read_committed, run_stream, stream_to_parquet

# How long an hourly window accepts late rides after it ends.
WATERMARK_DELAY_HOURS = 2

_LIVE_TOTAL_COLUMNS = (COUNT_COL, "fare_total", "fare_count")
_LIVE_SCHEMA = build_schema(
    {"fare_total": DoubleType(), "fare_count": LongType(), "last_batch": LongType()},
    after=WINDOW_COUNT_SCHEMA,
)


def aggregate_hourly_counts(
    rides: DataFrame, allowance_hours: int = WATERMARK_DELAY_HOURS
) -> DataFrame:
    """Compute the ride count and mean fare per zone and hour. No cleaning is applied, but null pickup times are ignored.

    A window closes once a pickup `allowance_hours` past its end has been seen in any zone. Its state is then evicted,
    and late rides for that window are dropped.
    """
    # Clamp to the Unix epoch: Spark's watermark starts there, so earlier meter timestamps would always count as late.
    event_time = F.when(F.col(PICKUP_TIME_COL) < instant(0), instant(0)).otherwise(
        F.col(PICKUP_TIME_COL)
    )
    return (
        rides.withColumn("event_time", event_time)
        .withWatermark("event_time", f"{allowance_hours} hours")
        .groupBy(
            F.window("event_time", "1 hour"),
            floor_to_hour(PICKUP_TIME_COL).alias("window_start"),
            ZONE_COL,
        )
        .agg(F.count("*").alias(COUNT_COL), F.avg(FARE_COL).alias("avg_fare"))
        .withColumn("window_end", F.col("window_start") + hours(1))
        .select(*WINDOW_COUNT_SCHEMA.names)
    )


def append_closed_hours(
    rides: DataFrame,
    output: str,
    checkpoint: str,
    allowance_hours: int = WATERMARK_DELAY_HOURS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Append each row of `aggregate_hourly_counts` to a Parquet directory exactly once, when its window closes."""
    return stream_to_parquet(
        aggregate_hourly_counts(rides, allowance_hours),
        output,
        checkpoint,
        keep_running,
    )


def read_closed_hours(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed output of `append_closed_hours`."""
    return read_committed(spark, output, WINDOW_COUNT_SCHEMA)


def compute_watermark(
    rides: DataFrame, allowance_hours: int = WATERMARK_DELAY_HOURS
) -> Column:
    """Return the watermark a stream would reach after processing the batch DataFrame `rides`."""
    return rides.agg(F.max(PICKUP_TIME_COL) - hours(allowance_hours)).scalar()


def upsert_live_counts(
    rides: DataFrame, path: str, checkpoint: str, keep_running: bool = False
) -> StreamingQuery:
    """Upsert hourly counts, accepting arbitrarily late rides. The table must always be used with the same checkpoint.

    Windows never close, so running totals are stored in the table to avoid unbounded streaming state.
    """
    return run_stream(
        rides.writeStream.foreachBatch(partial(add_to_live_counts, path)),
        checkpoint,
        keep_running,
    )


def add_to_live_counts(path: str, rides: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the live table idempotently. Rows that already include `batch_id` are unchanged."""
    valid_df = rides.filter(F.col(PICKUP_TIME_COL).isNotNull())
    batch_totals_df = valid_df.groupBy(
        floor_to_hour(PICKUP_TIME_COL).alias("window_start"), ZONE_COL
    ).agg(
        F.count("*").alias(COUNT_COL),
        F.sum(FARE_COL).alias("fare_total"),
        F.count(FARE_COL).alias("fare_count"),
    )

    def compute_total(name: str) -> Column:
        existing_total = F.sum(F.when(F.col("last_batch").isNotNull(), F.col(name)))
        return (
            F.when(F.max("last_batch") >= batch_id, existing_total)
            .otherwise(F.sum(name))
            .alias(name)
        )

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        last_batch = F.greatest(F.max("last_batch"), F.lit(batch_id)).alias(
            "last_batch"
        )
        combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
        totals_df = combined_df.groupBy("window_start", ZONE_COL).agg(
            *map(compute_total, _LIVE_TOTAL_COLUMNS), last_batch
        )
        return totals_df.withColumns(
            {
                "window_end": F.col("window_start") + hours(1),
                "avg_fare": F.try_divide("fare_total", "fare_count"),
            }
        )

    _get_live_table(rides.sparkSession, path).merge(batch_totals_df, merge_totals)


def read_live_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the live table with the same columns as `aggregate_hourly_counts`."""
    return _get_live_table(spark, path).read().select(*WINDOW_COUNT_SCHEMA.names)


def _get_live_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, _LIVE_SCHEMA, "window_start")
