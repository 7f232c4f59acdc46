"""Next-hour forecasting using only data available before the hour begins.

The model uses only the zone, calendar features and time-based lags. It also trains on hours with zero pickups;
trained on the sparse panel, it could never predict less than one.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.functions.clock import MICROS_PER_HOUR, hours, instant
from curbcast.models.catalog import NEXT_HOUR_FOREST, ModelSpec
from curbcast.models.registry import load_model, save_model
from curbcast.models.training import fit_model
from curbcast.operators.allocation import (
    allocate_fleet,
    mean_trip_durations,
    with_driver_allocation,
    workload_seconds,
    zone_workload,
)
from curbcast.operators.features import (
    add_calendar_features,
    time_based_lag_columns,
    build_feature_table,
)
from curbcast.operators.panel import fill_gaps, collect_distinct_hours
from curbcast.operators.scores import PREVIOUS_COUNT_COL
from curbcast.operators.splits import quantile_cuts
from curbcast.plans.serving import predict_pickups
from curbcast.schema import (
    COUNT_COL,
    LAG_FEATURE_COLUMNS,
    MAX_LOOKBACK,
    HOUR_COL,
    PREDICTED_PICKUPS_COL,
    ZONE_COL,
    ZONE_HOUR_KEY,
)
from curbcast.sources.exports import write_table
from curbcast.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DemandHistory:
    """The time series of zones past their warm-up period, and the hour after their latest row.

    `recorded` lists the earlier hours in which any zone had a trip. Hours are in epoch microseconds.
    """

    series: DataFrame
    recorded: list[int]
    coming_hour: int

    @classmethod
    def of(cls, panel: DataFrame) -> DemandHistory:
        """Materialize the panel and build the demand history from it."""
        has_enough_history = (
            F.count("*").over(Window.partitionBy(ZONE_COL)) > MAX_LOOKBACK
        )
        flagged_panel = materialize(
            panel.withColumn("is_warm", has_enough_history), "demand-history"
        )
        series = flagged_panel.filter("is_warm").drop("is_warm")
        (latest_hour,) = series.agg(F.unix_micros(F.max(HOUR_COL))).first()
        if latest_hour is None:
            raise ValueError(
                f"No zone has more than {MAX_LOOKBACK} hours with pickups to forecast from."
            )
        return cls(
            series,
            [
                hour
                for hour in collect_distinct_hours(flagged_panel)
                if hour <= latest_hour
            ],
            latest_hour + MICROS_PER_HOUR,
        )

    def training_rows(self) -> DataFrame:
        """Return the features and pickup count for every zone and recorded hour."""
        dense_panel = fill_gaps(
            self.series.select(*ZONE_HOUR_KEY, COUNT_COL), self.recorded
        )
        return add_calendar_features(dense_panel.withColumns(time_based_lag_columns()))

    def coming_rows(self) -> DataFrame:
        """Return each zone's features for the next hour, computed from the last week of its series."""
        next_hour = instant(self.coming_hour)
        last_week = self.series.filter(
            F.col(HOUR_COL) >= next_hour - hours(MAX_LOOKBACK)
        ).select(*ZONE_HOUR_KEY, COUNT_COL)
        placeholders = (
            self.series.select(ZONE_COL).distinct().withColumn(HOUR_COL, next_hour)
        )
        lag_features = last_week.unionByName(
            placeholders, allowMissingColumns=True
        ).withColumns(time_based_lag_columns())
        return add_calendar_features(lag_features.filter(F.col(HOUR_COL) == next_hour))


def train_forecaster(
    history: DemandHistory, model_path: str, spec: ModelSpec = NEXT_HOUR_FOREST
) -> None:
    """Train the next-hour model on the full history and save it with its encoding."""
    save_model(
        fit_model(spec, materialize(history.training_rows(), "forecast-training")),
        model_path,
    )


def forecast_next_hour(
    history: DemandHistory, model_path: str, output_path: str
) -> DataFrame:
    """Forecast the next hour with a saved model and write to that hour's partition under `output_path`.

    Existing forecasts for the same hour are overwritten; other partitions are untouched.
    """
    forecast = predict_pickups(
        load_model(model_path), history.coming_rows(), *LAG_FEATURE_COLUMNS
    )
    hour = dt.datetime.fromtimestamp(history.coming_hour // 1_000_000, dt.UTC)
    return write_table(forecast, f"{output_path}/forecast_for={hour:%Y-%m-%dT%H}")


def plan_fleet_allocation(
    history: DemandHistory, forecast: DataFrame, fleet_size: int | None = None
) -> DataFrame:
    """Allocate a fleet across zones based on an hour's forecast pickups and each zone's mean trip duration."""
    return allocate_fleet(zone_workload(forecast, history.series), fleet_size)


def backtest_allocation(
    history: DemandHistory, spec: ModelSpec = NEXT_HOUR_FOREST
) -> DataFrame:
    """Allocate drivers for each test split hour from both model and persistence forecasts, and measure unmet demand.

    The model and the trip durations use only data before that split, so zones with no earlier pickups are excluded.
    `unmet_hours` is the driving time of a zone's actual pickups beyond one hour per driver. The totals are logged.
    """
    feature_hours = build_feature_table(history.series).select(HOUR_COL)
    is_before_test = F.col(HOUR_COL) < instant(quantile_cuts(feature_hours).val_end)
    features = materialize(history.training_rows(), "forecast-rows")
    test_features = features.join(
        feature_hours.filter(~is_before_test).distinct(), HOUR_COL, "semi"
    )
    forecast = predict_pickups(
        fit_model(spec, features.filter(is_before_test)),
        test_features,
        COUNT_COL,
        PREVIOUS_COUNT_COL,
    )

    allocations = forecast.join(
        mean_trip_durations(history.series.filter(is_before_test)), ZONE_COL
    )
    driving_hours = F.col(COUNT_COL) * F.col("avg_trip_minutes") / 60
    unmet_cols = {}
    for prefix, pickups_col in {
        "": PREDICTED_PICKUPS_COL,
        "baseline_": PREVIOUS_COUNT_COL,
    }.items():
        allocations = with_driver_allocation(
            allocations, f"{prefix}drivers", workload_seconds(pickups_col)
        )
        unmet_cols[f"{prefix}unmet_hours"] = F.greatest(
            driving_hours - F.col(f"{prefix}drivers"), F.lit(0.0)
        )
    result = materialize(
        allocations.withColumns(unmet_cols).withColumnRenamed(
            "avg_trip_minutes", "avg_duration"
        ),
        "backtest",
    )
    totals = result.agg(
        *(
            F.sum(name).alias(name)
            for name in ("drivers", "baseline_drivers", *unmet_cols)
        )
    ).first()
    log.info("Totals of the allocation backtest: %s", totals.asDict())
    return result
