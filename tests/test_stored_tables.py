"""Tests for date-partitioned tables: reruns, late-arriving data and recovery from interrupted writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbcast.operators.cleaning import CleaningRules
from curbcast.operators.features import build_feature_table
from curbcast.operators.panel import build_hourly_panel
from curbcast.plans import late_delivery
from curbcast.plans.serving import get_serving_table, upsert_forecasts
from curbcast.plans.trip_store import TripStore, build_trip_store_from_landing
from curbcast.schema import FORECAST_LOG_SCHEMA, ZONE_HOUR_KEY
from curbcast.session import create_local_dataframe
from curbcast.sources.dated_table import DatePartitionedTable
from curbcast.workspace import materialize
from tests.support import (
    NAN,
    assert_same_rows,
    utc_timestamp,
    list_data_files,
    make_panel_df,
    collect_rows,
    count_scanned_rows,
    spark_settings,
    make_trip,
    make_trips_df,
)

RULES = CleaningRules(distance_cap=20.0)


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "trips"))


def test_rebuild_reports_distance_cap_and_replaces_all_partitions(spark, store):
    store.rebuild(make_trips_df(spark, [make_trip(utc_timestamp(100))]))
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        report = store.rebuild(
            make_trips_df(
                spark,
                [
                    make_trip(),
                    make_trip(),
                    make_trip(fare_amount=0.0),
                    make_trip(trip_distance=3.0),
                ],
            )
        )
    assert (
        report.distance_cap,
        report.raw_rows,
        report.clean_rows,
        report.kept_pct,
    ) == (3.0, 4, 2, 50.0)
    assert collect_rows(store.read().select("pickup_date").distinct()) == [
        (dt.date(2024, 1, 1),)
    ]


@pytest.mark.parametrize("raw_rows", [0, 2])
def test_rebuild_with_empty_output_reports_zero_clean_rows(spark, store, raw_rows):
    raw_df = make_trips_df(spark, [make_trip(fare_amount=0.0)] * raw_rows)
    for source_df in (raw_df, materialize(raw_df, "raw")):
        report = store.rebuild(source_df, RULES)
        assert (report.raw_rows, report.clean_rows) == (raw_rows, 0)


def test_rebuild_refuses_to_overwrite_non_table_directory(spark, store):
    make_trips_df(spark, [make_trip()]).write.parquet(store.path)
    with pytest.raises(FileExistsError, match="not a table that may be replaced"):
        build_trip_store_from_landing(spark, store.path, store.path)
    assert spark.read.parquet(store.path).count() == 1


def test_merge_appends_only_new_trips_without_rewriting_files(spark, store, tmp_path):
    existing_trips = [
        make_trip(),
        make_trip(utc_timestamp(11), passenger_count=None),
        make_trip(utc_timestamp(12), fare_amount=NAN, vendorid=None),
        make_trip(utc_timestamp(40)),
    ]
    store.rebuild(make_trips_df(spark, existing_trips))
    files_before = list_data_files(tmp_path / "trips")
    new_trips = [
        make_trip(passenger_count=None),
        make_trip(utc_timestamp(11)),
        make_trip(utc_timestamp(70)),
    ]
    batch_df = make_trips_df(
        spark, existing_trips[:3] + new_trips * 2 + [make_trip(trip_distance=2.5)]
    )

    store.merge(batch_df)
    files_after = list_data_files(tmp_path / "trips")
    assert store.read().count() == len(existing_trips) + len(new_trips)
    assert files_before < files_after
    assert not any("2024-01-02" in name for name in files_after - files_before)

    store.merge(batch_df)
    assert list_data_files(tmp_path / "trips") == files_after


def test_rerun_completes_partial_merge(spark, store):
    store.keep_rules(RULES)
    trips = [make_trip(utc_timestamp(hour)) for hour in range(0, 96, 8)]
    store.merge(make_trips_df(spark, trips[2:7]))
    store.merge(make_trips_df(spark, trips))
    assert_same_rows(store.read().select(*make_trip()), make_trips_df(spark, trips))


def test_merge_requires_existing_store_with_fixed_distance_cap(spark, store):
    with pytest.raises(FileNotFoundError, match="no trip store"):
        store.merge(make_trips_df(spark, [make_trip()]))
    with pytest.raises(ValueError, match="fixed distance cap"):
        store.keep_rules(CleaningRules())


def test_read_range_prunes_partitions_outside_range(spark, store, tmp_path):
    store.rebuild(
        make_trips_df(spark, [make_trip(utc_timestamp(24 * day)) for day in range(4)])
    )
    for day in ("2024-01-01", "2024-01-04"):
        (out_of_range_file,) = (tmp_path / "trips" / f"pickup_date={day}").glob(
            "*.parquet"
        )
        # Corrupt the file so that any attempt to read it fails.
        out_of_range_file.write_text("not Parquet")
    assert (
        len(store.read_range(dt.date(2024, 1, 2), dt.date(2024, 1, 3)).collect()) == 2
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20)
    skewed_df = spark.range(0, 120_000, 1, 8).withColumns(
        {"id": F.xxhash64("id"), "t": F.timestamp_seconds(day * 86_400)}
    )
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150000"}
    with spark_settings(spark, small_partition_conf):
        DatePartitionedTable(spark, str(tmp_path), skewed_df.schema, "t").overwrite(
            skewed_df
        )
    assert sum("1970-01-01" in name for name in list_data_files(tmp_path)) > 2


def test_read_around_scans_only_rows_near_batch_hours(spark, tmp_path):
    day_df = spark.range(480_000).select(
        F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(86_400_000_000))).alias("t")
    )
    table = DatePartitionedTable(spark, str(tmp_path), day_df.schema, "t")
    with spark_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        table.overwrite(day_df)
    for hours in ([5], [2, 3, 4, 9, 20, 21]):
        batch_df = day_df.filter(F.hour("t").isin(hours))
        assert batch_df.count() == table.read_around(batch_df).count()
        assert (
            count_scanned_rows(table.read_around(batch_df))
            <= 20_000 * 2 * len(hours) + 20_000
        )


def test_read_latest_does_not_list_earlier_partitions(spark, tmp_path):
    table = late_delivery.get_panel_table(spark, str(tmp_path / "panel"))
    assert table.read_latest(24).isEmpty()
    table.overwrite(make_panel_df(spark, [(1, hour, 1) for hour in range(100)]))
    assert sorted(
        file.split("/")[-2][-2:] for file in table.read_latest(24).inputFiles()
    ) == ["04", "05"]


def test_rebuild_computes_audit_and_distance_cap_in_same_scan(spark, store):
    scan_count = spark.sparkContext.accumulator(0)
    raw_df = make_trips_df(
        spark, [make_trip(), make_trip(fare_amount=0.0), make_trip(trip_distance=None)]
    ).coalesce(1)
    report = store.rebuild(
        raw_df.mapInArrow(lambda batches: scan_count.add(1) or batches, raw_df.schema)
    )
    assert {rule for rule, count in report.faults.items() if count} == {
        "nonpositive_fare",
        "null_distance",
    }
    assert scan_count.value == 2


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = late_delivery.get_panel_table(spark, str(tmp_path))
    table.overwrite(make_panel_df(spark, [(1, 0, 5), (None, 0, 6), (1, 30, 7)]))

    def clear_partition_and_fail(*_):
        for file in (tmp_path / "pickup_date=2024-01-01").iterdir():
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "_writer", clear_partition_and_fail)
        table.upsert(make_panel_df(spark, [(None, 0, 60)]), ZONE_HOUR_KEY)
    for after_failure_df in (table.read(), table.read_latest(24)):
        assert_same_rows(
            after_failure_df,
            make_panel_df(spark, [(1, 0, 5), (None, 0, 60), (1, 30, 7)]),
        )
    assert_same_rows(
        table.read([dt.date(2024, 1, 2)]), make_panel_df(spark, [(1, 30, 7)])
    )
    table.upsert(make_panel_df(spark, [(2, 30, 8)]), ZONE_HOUR_KEY)
    assert_same_rows(
        table.read(),
        make_panel_df(spark, [(1, 0, 5), (None, 0, 60), (1, 30, 7), (2, 30, 8)]),
    )


def test_late_arriving_hour_rewrites_only_affected_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    zone_hours = [
        (zone, hour)
        for zone in (1, None)
        for hour in range(264)
        if (zone, hour) != (None, 200)
    ]
    raw_trips = [
        make_trip(utc_timestamp(hour, second), pulocationid=zone)
        for zone, hour in zone_hours
        for second in range(1 + hour % 5)
    ]
    panel_table = late_delivery.get_panel_table(spark, str(tmp_path / "panel"))
    feature_table = late_delivery.get_feature_table(spark, str(tmp_path / "features"))
    store.rebuild(make_trips_df(spark, raw_trips))
    panel_table.overwrite(build_hourly_panel(store.read()))
    feature_table.overwrite(build_feature_table(panel_table.read()))

    def get_rewritten_days(files_before):
        return {
            name: sorted(
                {
                    file[20:22]
                    for file in list_data_files(tmp_path / name) - files_before[name]
                }
            )
            for name in files_before
        }

    late_trips_df = make_trips_df(
        spark,
        [
            make_trip(utc_timestamp(200), pulocationid=None),
            make_trip(utc_timestamp(170)),
        ],
    )
    for expected in (
        {"panel": ["09"], "features": ["09", "10", "11"]},
        {"panel": [], "features": []},
    ):
        files_before = {name: list_data_files(tmp_path / name) for name in expected}
        late_delivery.apply_delivery(store, panel_table, feature_table, late_trips_df)
        assert get_rewritten_days(files_before) == expected
        assert_same_rows(
            feature_table.read(), build_feature_table(build_hourly_panel(store.read()))
        )


def test_upsert_forecasts_ignores_stale_and_replayed_forecasts(spark, tmp_path):
    table = get_serving_table(spark, str(tmp_path))
    first_batch = [
        ("m", None, utc_timestamp(5), 1, utc_timestamp(4), 1.0),
        ("m", 1, utc_timestamp(5), 2, utc_timestamp(3), 2.0),
    ]
    second_batch = [
        ("m", None, utc_timestamp(5), 3, utc_timestamp(2), 3.0),
        ("m", 1, utc_timestamp(5), 4, utc_timestamp(3), None),
        ("M", 1, utc_timestamp(5), 5, utc_timestamp(9), 5.0),
    ]
    for batch in (first_batch, second_batch, first_batch):
        upsert_forecasts(
            table, create_local_dataframe(spark, batch, FORECAST_LOG_SCHEMA)
        )
    assert_same_rows(table.read(), [first_batch[0], *second_batch[1:]])
