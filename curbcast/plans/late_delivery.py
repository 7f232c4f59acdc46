"""Propagate late-arriving trips from the trip store to the stored panel and feature table.

Each step recomputes the affected rows from its upstream table rather than incrementing stored values.
This makes every step idempotent, and only date partitions with changed rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour
from curbcast.functions.keys import null_safe_join_condition
from curbcast.operators.cleaning import (
    CleaningRules,
    clean_measures,
    filter_valid_trips,
)
from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_hourly_panel, collect_distinct_hours
from curbcast.plans.trip_store import TripStore
from curbcast.schema import (
    COUNT_COL,
    DATE_COL,
    FEATURE_SCHEMA,
    HOUR_COL,
    PANEL_SCHEMA,
    PICKUP_TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.session import create_local_dataframe
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.workspace import materialize


def get_panel_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the hourly panel table stored at `path`."""
    return DatePartitionedTable(spark, path, PANEL_SCHEMA, HOUR_COL)


def get_feature_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the feature table stored at `path`."""
    return DatePartitionedTable(spark, path, FEATURE_SCHEMA, HOUR_COL)


def merge_delivery(store: TripStore, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the store and return the zone-hour keys of its valid trips, even those already stored."""
    store.merge(delivery)
    affected_keys = filter_valid_trips(delivery, store.rules()).select(
        ZONE_COL, floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL)
    )
    return materialize(affected_keys.distinct(), "touched-hours")


def upsert_panel(
    panel: DatePartitionedTable, store: TripStore, affected_keys: DataFrame
) -> DataFrame:
    """Re-aggregate the dates in `affected_keys` from the store and upsert the rows whose count has changed.

    Returns the full panel after the upsert, with a `status` of inserted, updated or unchanged.
    """
    panel.finish_interrupted_merge()
    dates = panel.dates_of(affected_keys)
    recomputed = build_hourly_panel(store.read(dates)).alias("new")
    existing = panel.read(dates).alias("old")
    status = F.when(F.col(f"old.{COUNT_COL}").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        recomputed.join(
            existing, null_safe_join_condition("new", "old", ZONE_HOUR_KEY), "left"
        )
        .filter(~null_safe_join_condition("new", "old", [COUNT_COL]))
        .select("new.*", status.alias("status")),
        "panel-changes",
    )
    panel.upsert(changes.drop("status"), ZONE_HOUR_KEY)
    updated_panel = (
        panel.read()
        .alias("after")
        .join(
            changes.alias("new"),
            null_safe_join_condition("after", "new", ZONE_HOUR_KEY),
            "left",
        )
    )
    return updated_panel.select(
        "after.*", F.coalesce("status", F.lit("unchanged")).alias("status")
    )


def recompute_panel_with_delivery(
    panel: DataFrame, raw: DataFrame, delivery: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the panel for `raw` plus `delivery`, reusing the `panel` built from `raw` with the same fixed distance cap.

    Duplicates share a pickup hour, so only the hours with valid trips in the delivery are cleaned again.
    """
    pickup_hour = floor_to_hour(PICKUP_TIME_COL)
    late_trips = filter_valid_trips(delivery, rules)
    affected_hours = create_local_dataframe(
        raw.sparkSession,
        zip(collect_distinct_hours(late_trips.select(pickup_hour.alias(HOUR_COL)))),
        f"{HOUR_COL} timestamp",
    )
    existing_trips = filter_valid_trips(raw, rules).join(
        affected_hours, pickup_hour == F.col(HOUR_COL), "semi"
    )
    recomputed = build_hourly_panel(
        clean_measures(existing_trips.unionByName(late_trips), rules)
    )
    return recomputed.unionByName(panel.join(affected_hours, HOUR_COL, "anti"))


def refresh_features(
    features: DatePartitionedTable,
    panel: DatePartitionedTable,
    affected_keys: DataFrame,
) -> None:
    """Recompute each affected zone's features from its earliest affected hour onward, and upsert the changed rows.

    Lags are row-based, so one inserted hour shifts later rows of its zone, even on dates with no late trips. For the
    same reason a sparse zone's lookback has no lower date bound, so its full series is read.
    """
    features.finish_interrupted_merge()
    dates = features.dates_of(affected_keys)
    if not dates:
        return
    zone_start_hours = (
        affected_keys.groupBy(ZONE_COL)
        .agg(F.min(HOUR_COL).alias("since"))
        .alias("touched")
    )
    series = (
        panel.read()
        .alias("panel")
        .join(
            zone_start_hours, null_safe_join_condition("panel", "touched", [ZONE_COL])
        )
        .select("panel.*", "since")
    )
    recomputed = (
        build_feature_table(series)
        .filter(F.col(HOUR_COL) >= F.col("since"))
        .drop("since")
        .alias("new")
    )
    existing = features.read_dated().filter(F.col(DATE_COL) >= dates[0]).alias("old")
    changes = recomputed.join(
        existing, null_safe_join_condition("new", "old", FEATURE_SCHEMA.names), "anti"
    )
    features.upsert(materialize(changes, "feature-changes"), ZONE_HOUR_KEY)


def apply_delivery(
    store: TripStore,
    panel: DatePartitionedTable,
    features: DatePartitionedTable,
    delivery: DataFrame,
) -> None:
    """Update the trip store, panel and feature table with a late delivery of raw trips."""
    affected_keys = merge_delivery(store, delivery)
    upsert_panel(panel, store, affected_keys)
    refresh_features(features, panel, affected_keys)
