"""Allocate taxi drivers to zones based on forecast pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.keys import null_safe_join_condition
from curbcast.schema import COUNT_COL, HOUR_COL, PREDICTED_PICKUPS_COL, ZONE_COL

# Fraction of each hour that a taxi is expected to spend carrying passengers.
DEFAULT_UTILIZATION = 0.6


def mean_trip_durations(panel_df: DataFrame) -> DataFrame:
    """Return each zone's mean trip duration as `avg_trip_minutes`."""
    avg_minutes = F.sum(F.col("avg_duration") * F.col(COUNT_COL)) / F.sum(COUNT_COL)
    return panel_df.groupBy(ZONE_COL).agg(avg_minutes.alias("avg_trip_minutes"))


def workload_seconds(pickups_col: str) -> Column:
    """Convert a pickup count column to driving time in whole seconds, assuming `avg_trip_minutes` per trip."""
    return F.round(
        F.greatest(F.col(pickups_col) * F.col("avg_trip_minutes") * 60, F.lit(0.0))
    ).cast("long")


def zone_workload(forecast_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Join each zone's mean trip duration to the forecast and compute the expected driving time in whole seconds."""
    return (
        forecast_df.alias("forecast")
        .join(
            mean_trip_durations(panel_df).alias("lengths"),
            null_safe_join_condition("forecast", "lengths", [ZONE_COL]),
            "left",
        )
        .select(
            f"forecast.{ZONE_COL}", HOUR_COL, PREDICTED_PICKUPS_COL, "avg_trip_minutes"
        )
        .withColumn("workload_seconds", workload_seconds(PREDICTED_PICKUPS_COL))
    )


def with_driver_allocation(
    df: DataFrame,
    output_col: str,
    seconds: Column,
    fleet_size: int | None = None,
    utilization: float = DEFAULT_UTILIZATION,
) -> DataFrame:
    """Add an integer column that allocates each hour's fleet across zones in proportion to `seconds`.

    The fleet size defaults to the minimum that covers the total workload at the given utilization. Allocation uses the
    largest remainder method, with equal shares if there is no workload. The null zone gets no drivers, since they
    cannot be dispatched to an unknown location. Each window partition holds one row per zone.
    """
    hour_window = Window.partitionBy(HOUR_COL)
    has_zone = F.col(ZONE_COL).isNotNull()
    workload_df = df.withColumn(
        "load", F.when(has_zone, F.coalesce(seconds, F.lit(0))).otherwise(0)
    )
    total_load = F.sum("load").over(hour_window)
    fleet = (
        F.ceil(total_load / (3600 * utilization))
        if fleet_size is None
        else F.lit(fleet_size)
    )
    weight = F.when(total_load > 0, F.col("load")).otherwise(has_zone.cast("long"))
    # Integer arithmetic makes the allocations sum exactly. Use a decimal because load * fleet can overflow 64 bits.
    quotas_df = workload_df.withColumns({"fleet": fleet, "load": weight}).withColumns(
        {
            "claim": F.expr("cast(load as decimal(38, 0)) * fleet"),
            "whole": F.greatest(total_load, F.lit(1)),
        }
    )
    base_allocation_df = quotas_df.withColumns(
        {"placed": F.expr("claim div whole"), "remainder": F.expr("claim % whole")}
    )
    unallocated = F.col("fleet") - F.sum("placed").over(hour_window)
    rank = F.row_number().over(
        hour_window.orderBy(F.desc("remainder"), F.asc_nulls_last(ZONE_COL))
    )
    return base_allocation_df.select(
        *df.columns,
        (F.col("placed") + (has_zone & (rank <= unallocated)).cast("long")).alias(
            output_col
        ),
    )


def allocate_fleet(
    workload_df: DataFrame,
    fleet_size: int | None = None,
    utilization: float = DEFAULT_UTILIZATION,
) -> DataFrame:
    """Allocate a fleet across the zones of a `zone_workload` result using `with_driver_allocation`.

    `drivers_needed` is the fractional number of drivers a zone requires at the given utilization, `drivers` is its
    integer allocation, and `shortfall` is the unmet requirement.
    """
    seconds = F.col("workload_seconds")
    demand_df = workload_df.withColumn("drivers_needed", seconds / (3600 * utilization))
    allocation_df = with_driver_allocation(
        demand_df, "drivers", seconds, fleet_size, utilization
    )
    return allocation_df.withColumn(
        "shortfall", F.greatest(F.col("drivers_needed") - F.col("drivers"), F.lit(0.0))
    )
