"""Ingest and deduplicate rides and trips, regardless of how far apart duplicates arrive.

Stateful deduplication would have to retain every row indefinitely. Since duplicates share a pickup time, each
micro-batch is instead compared with only the matching hours of the output. This also makes batch replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbcast.plans.trip_store import TripStore
from curbcast.schema import PICKUP_TIME_COL, RIDE_SCHEMA
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.streaming.runner import run_stream


def get_deduplicated_rides_table(
    spark: SparkSession, path: str
) -> DatePartitionedTable:
    """Return the table that `append_new_rides` writes to."""
    return DatePartitionedTable(spark, path, RIDE_SCHEMA, PICKUP_TIME_COL)


def append_new_rides(
    rides: DataFrame, path: str, checkpoint: str, keep_running: bool = False
) -> StreamingQuery:
    """Append rides with a non-null pickup time, deduplicated on all four ride columns."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        get_deduplicated_rides_table(batch_df.sparkSession, path).append_new(
            batch_df.distinct()
        )

    valid_df = rides.select(*RIDE_SCHEMA.names).filter(
        F.col(PICKUP_TIME_COL).isNotNull()
    )
    return run_stream(
        valid_df.writeStream.foreachBatch(append_batch), checkpoint, keep_running
    )


def merge_into_store(
    trips: DataFrame, path: str, checkpoint: str, keep_running: bool = False
) -> StreamingQuery:
    """Clean a stream of raw trips using the rules of the existing store at `path`, and insert the new ones."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        TripStore(batch_df.sparkSession, path).merge(batch_df)

    return run_stream(
        trips.writeStream.foreachBatch(merge_batch), checkpoint, keep_running
    )
