"""Ingest raw Parquet or CSV trip files from the landing directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcast.schema import TRIP_SCHEMA
from curbcast.sources.csv import scan_csv
from curbcast.sources.files import Location, find_files
from curbcast.sources.parquet import scan_parquet_many
from curbcast.workspace import materialize

log = logging.getLogger(__name__)


def load_landing_files(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Load the files at `location` into one raw DataFrame with the given schema.

    Parquet takes precedence: CSV is read only if there are no Parquet files. Finding neither raises FileNotFoundError.
    Jobs scan the raw data several times, so CSV is parsed once and materialized to a temporary table.
    """
    if files := find_files(spark, location, "parquet"):
        log.info("Loading %d Parquet file(s) from %s", len(files), location)
        return scan_parquet_many(spark, files, schema)
    if files := find_files(spark, location, "csv"):
        log.info("Loading %d CSV file(s) from %s", len(files), location)
        return materialize(scan_csv(spark, files, schema), "parsed-csv")
    raise FileNotFoundError(
        f"Nothing to load: there is no .parquet or .csv file at {location}"
    )


def load_trips(spark: SparkSession, location: Location) -> DataFrame:
    """Load the raw trips from the landing files at `location`."""
    return load_landing_files(spark, location, TRIP_SCHEMA)
