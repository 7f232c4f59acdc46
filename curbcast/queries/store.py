"""Queries that build and read the clean trip store and propagate late-arriving trips to downstream tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.cleaning import get_earliest_trips
from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_daily_panel, build_hourly_panel
from curbcast.plans import late_delivery
from curbcast.plans.trip_store import TripStore, build_trip_store_from_landing
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.sources.tables import read_table, tables_glob
from curbcast.workspace import new_output_path

REPORT_WEEK = (dt.date(2024, 2, 26), dt.date(2024, 3, 3))


def clean_trip_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop duplicate, invalid and outlier trips, write the rest partitioned by pickup date, and read them back."""
    return _create_trip_store(spark, sf_dir).read()


def earliest_clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 30,000 earliest clean trips, projected to the four live feed columns."""
    return get_earliest_trips(read_table(spark, sf_dir, "trips"))


def landing_folder_to_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the store and its hourly panel from the current and archived dumps, deduplicating trips across both."""
    input_glob = tables_glob(sf_dir, "trips", "trips_archive")
    return build_hourly_panel(
        build_trip_store_from_landing(
            spark, input_glob, new_output_path(spark, "trip-store")
        ).read()
    )


def store_date_range_report(
    spark: SparkSession, sf_dir: str, dates: Sequence[dt.date] = REPORT_WEEK
) -> DataFrame:
    """Report daily demand per zone for a date range, reading only the matching partitions."""
    return build_daily_panel(_create_trip_store(spark, sf_dir).read_range(*dates))


def merge_late_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge late-arriving trips, which may include duplicates, and return the full store."""
    store = _create_trip_store(spark, sf_dir)
    store.merge(read_table(spark, sf_dir, "trips_late"))
    return store.read()


def upsert_panel_late_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the panel rows affected by late-arriving trips, and return the panel with each row's `status`."""
    store = _create_trip_store(spark, sf_dir)
    panel = _create_panel_table(store)
    affected = late_delivery.merge_delivery(
        store, read_table(spark, sf_dir, "trips_late")
    )
    return late_delivery.upsert_panel(panel, store, affected)


def refresh_features_late_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored feature table with late-arriving trips, including rows whose lag features shift."""
    store = _create_trip_store(spark, sf_dir)
    panel = _create_panel_table(store)
    features = late_delivery.get_feature_table(
        spark, new_output_path(spark, "features")
    )
    features.overwrite(build_feature_table(panel.read()))
    late_delivery.apply_delivery(
        store, panel, features, read_table(spark, sf_dir, "trips_late")
    )
    return features.read()


def _create_trip_store(spark: SparkSession, sf_dir: str) -> TripStore:
    store = TripStore(spark, new_output_path(spark, "trip-store"))
    store.rebuild(read_table(spark, sf_dir, "trips"))
    return store


def _create_panel_table(store: TripStore) -> DatePartitionedTable:
    panel = late_delivery.get_panel_table(
        store.spark, new_output_path(store.spark, "panel")
    )
    panel.overwrite(build_hourly_panel(store.read()))
    return panel
