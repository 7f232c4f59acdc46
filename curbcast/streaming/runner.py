"""Run streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbcast.session import is_local_mode
from curbcast.sources.parquet import scan_parquet

TRIGGER_INTERVAL = "3 seconds"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_stream(
    writer: DataStreamWriter, checkpoint: str, keep_running: bool = False
) -> StreamingQuery:
    """Process all available input and return the finished query, or start one that polls for new input."""
    writer = writer.option("checkpointLocation", checkpoint)
    if keep_running:
        return writer.trigger(processingTime=TRIGGER_INTERVAL).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_to_parquet(
    df: DataFrame, output: str, checkpoint: str, keep_running: bool = False
) -> StreamingQuery:
    """Append every row of a stream exactly once to a Parquet directory."""
    with _use_local_state_partitions(df.sparkSession):
        return run_stream(
            df.writeStream.format("parquet").option("path", output),
            checkpoint,
            keep_running,
        )


def read_committed(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the committed output of `stream_to_parquet`. The sink's metadata log excludes files from failed batches."""
    return scan_parquet(spark, output, stored=schema)


@contextmanager
def _use_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, give a new stream one state partition per core, unless shuffle partitions are set explicitly.

    Spark never coalesces state partitions, so its default of 200 would write 200 state files per micro-batch.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or not is_local_mode(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
