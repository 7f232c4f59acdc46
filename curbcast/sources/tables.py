"""The taxi operator's input tables, stored in a single directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.schema import (
    CSV_LINES_SCHEMA,
    DISPATCH_LOG_SCHEMA,
    FORECAST_LOG_SCHEMA,
    TRIP_SCHEMA,
)
from curbcast.sources.parquet import conform_schema, scan_parquet

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trips_archive": TRIP_SCHEMA,
    "trips_late": TRIP_SCHEMA,
    "trip_csv_lines": CSV_LINES_SCHEMA,
    "dispatch_log": DISPATCH_LOG_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def tables_glob(data_dir: str, *names: str) -> str:
    """Return a glob matching only the named tables, for readers that expect a directory."""
    return table_path(data_dir, "{" + ",".join(names) + "}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    path = table_path(data_dir, name)
    return conform_schema(scan_parquet(spark, path), TABLE_SCHEMAS[name], origin=path)
