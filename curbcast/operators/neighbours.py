"""Neighbouring-zone demand features. With no geographic data, neighbours are ranked by ride volume between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import floor_to_hour, hours, instant
from curbcast.functions.keys import null_safe_join_condition
from curbcast.operators.features import has_full_history
from curbcast.operators.splits import quantile_cuts
from curbcast.schema import (
    COUNT_COL,
    DROPOFF_TIME_COL,
    DROPOFF_ZONE_COL,
    HOUR_COL,
    PICKUP_TIME_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.workspace import materialize

DEFAULT_NEIGHBOURS = 5


def aggregate_zone_flows(clean_df: DataFrame) -> DataFrame:
    """Count `rides` by pickup zone, drop-off zone, pickup hour and `dropoff_hour`."""
    hour_cols = floor_to_hour(PICKUP_TIME_COL).alias(HOUR_COL), floor_to_hour(
        DROPOFF_TIME_COL
    ).alias("dropoff_hour")
    return clean_df.groupBy(ZONE_COL, DROPOFF_ZONE_COL, *hour_cols).agg(
        F.count("*").alias("rides")
    )


def get_top_neighbours(
    flows: DataFrame, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return each zone's top neighbours by rides in both directions (`link`).

    `place` is the rank; ties go to the lower `neighbour` id.
    """
    cross_zone_flows = flows.filter(F.col(ZONE_COL) != F.col(DROPOFF_ZONE_COL))
    zone_pairs = F.stack(
        F.lit(2), ZONE_COL, DROPOFF_ZONE_COL, DROPOFF_ZONE_COL, ZONE_COL
    ).alias(ZONE_COL, "neighbour")
    links = (
        cross_zone_flows.select(zone_pairs, "rides")
        .groupBy(ZONE_COL, "neighbour")
        .agg(F.sum("rides").alias("link"))
    )
    rank = F.row_number().over(
        Window.partitionBy(ZONE_COL).orderBy(F.desc("link"), "neighbour")
    )
    return links.withColumn("place", rank).filter(F.col("place") <= num_neighbours)


def build_neighbour_features(
    flows: DataFrame, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """For each feature row, compute the previous hour's link-weighted mean neighbour pickups and in-zone drop-offs.

    Neighbours are derived from the training split only. `flows` is read three times, so materialize it first.
    Counts are joined on zone and hour, so a hub that neighbours every zone does not become a hot key.
    """
    panel = materialize(
        flows.groupBy(*ZONE_HOUR_KEY).agg(F.sum("rides").alias(COUNT_COL)), "panel"
    )
    feature_rows = (
        panel.withColumn("is_warm", has_full_history())
        .filter("is_warm")
        .drop("is_warm")
    )
    train_end = instant(quantile_cuts(feature_rows, allow_empty=True).train_end)
    neighbours = get_top_neighbours(
        flows.filter(F.col(HOUR_COL) < train_end), num_neighbours
    )

    lagged_pickups = panel.withColumn(HOUR_COL, F.col(HOUR_COL) + hours(1)).toDF(
        "neighbour", HOUR_COL, "pickups"
    )
    neighbour_pickups = feature_rows.join(neighbours, ZONE_COL, "left").join(
        lagged_pickups, ["neighbour", HOUR_COL], "left"
    )
    weighted_pickups = F.col("link").cast("double") * F.coalesce("pickups", F.lit(0))
    neighbour_features = neighbour_pickups.groupBy(*ZONE_HOUR_KEY, COUNT_COL).agg(
        F.count("neighbour").cast("int").alias("neighbour_count"),
        F.min_by("neighbour", "place").alias("top_neighbour"),
        (F.sum(weighted_pickups) / F.sum("link")).alias("neighbour_lag_1h"),
    )
    grouped_dropoffs = flows.groupBy(
        F.col(DROPOFF_ZONE_COL).alias(ZONE_COL),
        (F.col("dropoff_hour") + hours(1)).alias(HOUR_COL),
    )
    lagged_dropoffs = grouped_dropoffs.agg(F.sum("rides").alias("rides")).alias(
        "arrivals"
    )
    joined_df = neighbour_features.alias("rows").join(
        lagged_dropoffs,
        null_safe_join_condition("rows", "arrivals", ZONE_HOUR_KEY),
        "left",
    )
    return joined_df.select(
        "rows.*", F.coalesce("rides", F.lit(0)).alias("dropoffs_lag_1h")
    )
