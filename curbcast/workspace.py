"""Working directories on storage shared by all executors.

They are created under the session's `spark.checkpoint.dir`, so data written there
survives executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbcast.session import is_local_mode
from curbcast.sources.files import resolve_hadoop_path

# DataFrames held by active `cached` contexts, across all threads.
_cached_dataframes: list[DataFrame] = []
_cache_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir or Path(tempfile.mkdtemp(prefix="curbcast-")).as_uri()
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path, for use when the caller has not specified an output location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate data that is deleted when the application exits."""
    scratch_dir = new_output_path(spark, prefix)
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. Unlike writing a table, this preserves partitioning and ordering."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed from their lineage.

    Equivalent plans share one cache entry, so when their contexts overlap, only the last to exit unpersists it.
    """
    with _cache_lock:
        _cached_dataframes.append(rows.persist())
    try:
        yield rows
    finally:
        with _cache_lock:
            _cached_dataframes.remove(rows)
            if not any(map(rows.sameSemantics, _cached_dataframes)):
                rows.unpersist()
