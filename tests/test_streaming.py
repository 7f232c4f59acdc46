"""Tests for the streaming jobs across micro-batches, restarts and replays."""

import time

import pytest

from curbcast.models.catalog import NEXT_HOUR_FOREST
from curbcast.models.registry import load_model
from curbcast.operators.cleaning import CleaningRules
from curbcast.operators.features import add_calendar_features, build_feature_table
from curbcast.plans.forecasting import DemandHistory, train_forecaster
from curbcast.plans.serving import predict_pickups
from curbcast.plans.trip_store import TripStore
from curbcast.schema import LAG_FEATURE_COLUMNS, RIDE_SCHEMA, TRIP_SCHEMA
from curbcast.session import create_local_dataframe
from curbcast.sources.csv import stream_csv
from curbcast.streaming import forecasts, hourly, ingest
from curbcast.streaming.runner import read_committed
from tests.support import (
    NAN,
    assert_same_rows,
    utc_timestamp,
    make_seasonal_panel,
    collect_rows,
    make_trip,
)


class FileStreamHarness:
    """A CSV streaming source for test rows, with output and checkpoint paths for the job under test."""

    def __init__(self, spark, base_dir, schema=RIDE_SCHEMA):
        self.folder = base_dir / "feed"
        self.schema = schema
        self.folder.mkdir()
        self.rows = stream_csv(spark, str(self.folder), schema)
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def deliver(self, rows):
        lines = [
            self.schema.names,
            *(["" if value is None else str(value) for value in row] for row in rows),
        ]
        staging_file = self.folder / ".arriving"
        staging_file.write_text("\n".join(map(",".join, lines)).replace("nan", "NaN"))
        staging_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.csv")

    def run(self, job, rows=None):
        if rows is not None:
            self.deliver(rows)
        return job(self.rows, self.output, self.checkpoint)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def make_trip_event(hour_offset, fare=10.0, zone=1):
    return (
        None if hour_offset is None else utc_timestamp(hour_offset),
        zone,
        fare,
        2.0,
    )


def test_restart_restores_open_windows_and_does_not_reopen_closed_windows(spark, feed):
    feed.run(
        hourly.append_closed_hours,
        [
            make_trip_event(0.2),
            make_trip_event(0.8, 20.0),
            make_trip_event(1, None, None),
            make_trip_event(3),
            make_trip_event(None),
        ],
    )
    first_window = (utc_timestamp(0), utc_timestamp(1), 1, 2, 15.0)
    assert collect_rows(hourly.read_closed_hours(spark, feed.output)) == [first_window]

    query = feed.run(
        hourly.append_closed_hours,
        [
            make_trip_event(0.5),
            make_trip_event(0.5, zone=2),
            make_trip_event(1.5, NAN, None),
            make_trip_event(4),
        ],
    )
    expected_windows = [
        first_window,
        (utc_timestamp(1), utc_timestamp(2), None, 2, NAN),
    ]
    assert_same_rows(hourly.read_closed_hours(spark, feed.output), expected_windows)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2

    feed.run(hourly.append_closed_hours)
    assert_same_rows(hourly.read_closed_hours(spark, feed.output), expected_windows)


def test_uncommitted_files_are_excluded_from_output(spark, feed, tmp_path):
    feed.run(hourly.append_closed_hours)
    assert hourly.read_closed_hours(spark, feed.output).count() == 0
    feed.run(hourly.append_closed_hours, [make_trip_event(0), make_trip_event(5)])
    for file in list((tmp_path / "output").glob("*.parquet")):
        file.with_name(f"stray-{file.name}").write_bytes(file.read_bytes())
    assert hourly.read_closed_hours(spark, feed.output).count() == 1


def test_running_query_processes_new_files(spark, feed):
    query = hourly.append_closed_hours(
        feed.rows, feed.output, feed.checkpoint, keep_running=True
    )
    try:
        feed.deliver([make_trip_event(0), make_trip_event(5)])
        deadline = time.monotonic() + 90
        while hourly.read_closed_hours(spark, feed.output).isEmpty():
            assert time.monotonic() < deadline and not query.awaitTermination(1)
    finally:
        query.stop()


def test_live_counts_include_late_events_and_ignore_replayed_batches(spark, feed):
    feed.run(
        hourly.upsert_live_counts,
        [
            make_trip_event(0.1),
            make_trip_event(0.2, None),
            make_trip_event(900, None, None),
            make_trip_event(None),
        ],
    )
    second_batch = [make_trip_event(0.3, 40.0), make_trip_event(901)]
    feed.run(hourly.upsert_live_counts, second_batch)
    hourly.add_to_live_counts(
        feed.output,
        create_local_dataframe(spark, second_batch, RIDE_SCHEMA),
        batch_id=1,
    )
    expected = [
        (utc_timestamp(0), utc_timestamp(1), 1, 3, 25.0),
        (utc_timestamp(900), utc_timestamp(901), None, 1, None),
        (utc_timestamp(901), utc_timestamp(902), 1, 1, 10.0),
    ]
    assert_same_rows(hourly.read_live_counts(spark, feed.output), expected)


def test_rides_are_deduplicated_weeks_later_and_after_checkpoint_loss(
    spark, feed, tmp_path
):
    initial_rides = [make_trip_event(0, NAN, None), make_trip_event(900)]
    late_rides = [make_trip_event(0.001)]
    feed.run(ingest.append_new_rides, initial_rides * 2 + [make_trip_event(None)])
    feed.run(ingest.append_new_rides, initial_rides + late_rides)
    ingest.append_new_rides(feed.rows, feed.output, str(tmp_path / "new-checkpoint"))
    assert_same_rows(
        ingest.get_deduplicated_rides_table(spark, feed.output).read(),
        initial_rides + late_rides,
    )


def test_landing_files_are_read_once_cleaned_and_merged_into_store(spark, tmp_path):
    landing = FileStreamHarness(spark, tmp_path, TRIP_SCHEMA)
    store = TripStore(spark, landing.output)
    store.keep_rules(CleaningRules(distance_cap=5.0))
    landing.run(
        ingest.merge_into_store,
        [
            make_trip().values(),
            make_trip(trip_distance=6.0).values(),
            make_trip(utc_timestamp(50)).values(),
        ],
    )
    query = landing.run(
        ingest.merge_into_store,
        [make_trip().values(), make_trip(passenger_count=None).values()],
    )
    # The source counts lines: the new file's header and its two trips.
    assert query.lastProgress["numInputRows"] == 3
    assert_same_rows(
        store.read().select("tpep_pickup_datetime"),
        [(utc_timestamp(10),), (utc_timestamp(10),), (utc_timestamp(50),)],
    )


@pytest.fixture
def stretches():
    """Return three consecutive batches of rides with missing hours, including a gap of over a week in one zone."""
    active_hours_by_zone = {
        2**60 + 1: range(420),
        None: [hour for hour in range(420) if hour % 11],
        7: [*range(175), *range(400, 420)],
    }
    rides = [
        make_trip_event(hour, zone=zone)
        for zone, hours in active_hours_by_zone.items()
        for hour in hours
        for _ in range(1 + hour % 4)
    ]
    return [
        [
            row
            for row in reversed(rides)
            if utc_timestamp(start) <= row[0] < utc_timestamp(start + 140)
        ]
        for start in (0, 140, 280)
    ]


def test_live_features_match_batch_features_across_restarts(
    spark, feed, stretches, tmp_path
):
    output_path = str(tmp_path / "features")
    for rides in stretches:
        feed.run(hourly.append_closed_hours, rides)
        forecasts.append_live_features(
            spark, feed.output, output_path, str(tmp_path / "features-checkpoint")
        )
    closed_hours_df = hourly.read_closed_hours(spark, feed.output).withColumnRenamed(
        "window_start", "pickup_hour"
    )
    live_features_df = read_committed(spark, output_path, forecasts.LIVE_FEATURE_SCHEMA)
    assert live_features_df.select("pulocationid").distinct().count() == 3
    assert_same_rows(
        live_features_df,
        build_feature_table(closed_hours_df).select(*live_features_df.columns),
    )


def test_live_forecasts_use_time_based_lags_and_saved_model_across_restarts(
    spark, feed, stretches, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "forecasts")
    train_forecaster(
        DemandHistory.of(make_seasonal_panel(spark, 2)),
        model_path,
        NEXT_HOUR_FOREST.with_settings(numTrees=3),
    )
    for rides in stretches:
        feed.run(hourly.append_closed_hours, rides)
        forecasts.append_live_forecasts(
            spark,
            feed.output,
            model_path,
            output_path,
            str(tmp_path / "forecasts-checkpoint"),
        )

    counts = {
        (zone, start): n
        for start, _, zone, n, _ in collect_rows(
            hourly.read_closed_hours(spark, feed.output)
        )
    }
    expected = []
    for zone, start in counts:
        lagged_counts = [
            counts.get((zone, start - (utc_timestamp(lag) - utc_timestamp(0))), 0)
            for lag in range(168)
        ]
        expected.append(
            (
                zone,
                start + (utc_timestamp(1) - utc_timestamp(0)),
                lagged_counts[0],
                lagged_counts[23],
                lagged_counts[167],
                sum(lagged_counts[:24]) / 24,
            )
        )
    live_forecasts_df = read_committed(
        spark, output_path, forecasts.LIVE_FORECAST_SCHEMA
    )
    features_df = live_forecasts_df.drop("predicted_pickups")
    assert_same_rows(features_df, expected)
    assert_same_rows(
        live_forecasts_df,
        predict_pickups(
            load_model(model_path),
            add_calendar_features(features_df),
            *LAG_FEATURE_COLUMNS,
        ),
    )
