"""Tests for duplicate detection and deduplication on tables that span multiple partitions."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from curbcast.operators import cleaning
from curbcast.plans.trip_store import TripStore
from curbcast.schema import DATE_COL, PICKUP_TIME_COL
from curbcast.workspace import materialize
from tests.support import (
    NAN,
    assert_same_rows,
    utc_timestamp,
    get_query_plan,
    make_trip,
    make_trips_df,
)


@pytest.fixture
def raw(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_ROWS_PER_TASK", 10)
    monkeypatch.setattr(cleaning, "_PROBES_PER_TASK", 10)
    edge_cases = [
        make_trip(extra=0.0),
        make_trip(extra=-0.0),
        make_trip(extra=NAN),
        make_trip(extra=None),
        make_trip(passenger_count=None),
    ]
    return materialize(
        make_trips_df(
            spark,
            [
                *(make_trip(utc_timestamp(hour)) for hour in range(11, 301)),
                *edge_cases * 2,
            ],
        ),
        "raw",
    )


def get_repartition_counts(df):
    return [
        int(count)
        for count in re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_query_plan(df))
    ]


def test_find_duplicate_rows_scales_partitions_with_row_count(spark, raw):
    duplicates_df = cleaning.find_duplicate_rows(raw)
    assert get_repartition_counts(duplicates_df) == [
        max(30, spark.sparkContext.defaultParallelism)
    ]
    assert "ENSURE_REQUIREMENTS" not in get_query_plan(duplicates_df)
    assert_same_rows(
        duplicates_df, raw.groupBy(*raw.columns).count().filter("count > 1")
    )


def test_heavily_duplicated_row_is_aggregated_before_shuffle(spark, raw):
    skewed_df = materialize(
        raw.unionByName(
            make_trips_df(spark, [make_trip(utc_timestamp(5), extra=NAN)] * 100)
        ),
        "rows",
    )
    counts_df = cleaning.count_row_occurrences(skewed_df)
    assert get_query_plan(counts_df).count("ENSURE_REQUIREMENTS") == 1
    assert_same_rows(counts_df, skewed_df.groupBy(*skewed_df.columns).count())


def test_clean_trips_deduplicates_and_scales_partitions_with_row_count(spark, raw):
    rules = cleaning.CleaningRules(distance_cap=20.0)
    cleaned_df = cleaning.clean_trips(raw, rules, raw.count())
    assert get_repartition_counts(cleaned_df) == [
        max(30, spark.sparkContext.defaultParallelism)
    ]
    assert_same_rows(
        cleaned_df.select(*raw.columns), raw.distinct().fillna({"passenger_count": 1.0})
    )


def test_clean_measures_partitions_by_zone_and_hour(spark, raw):
    trips_df = raw.unionByName(
        make_trips_df(
            spark, [make_trip(utc_timestamp(hour, 90)) for hour in range(11, 111)]
        )
    )
    cleaned_df = cleaning.clean_measures(
        trips_df.filter(F.col(PICKUP_TIME_COL) >= utc_timestamp(11))
    )
    assert get_repartition_counts(cleaned_df) == [
        max(39, spark.sparkContext.defaultParallelism)
    ]
    assert (
        cleaned_df.select(F.date_trunc("hour", PICKUP_TIME_COL), F.spark_partition_id())
        .distinct()
        .count()
        == 290
    )


def test_skewed_zone_hour_is_partitioned_by_full_row(spark, raw):
    hot_key_trips = [
        make_trip(utc_timestamp(5, second), pulocationid=None) for second in range(50)
    ] * 2
    skewed_df = materialize(
        raw.unionByName(make_trips_df(spark, hot_key_trips)), "rows"
    )
    rules = cleaning.CleaningRules(20.0)
    cleaned_df = cleaning.clean_measures(skewed_df, rules)
    assert (
        get_repartition_counts(cleaned_df)
        and get_query_plan(cleaned_df).count("ENSURE_REQUIREMENTS") == 1
    )
    assert_same_rows(
        cleaned_df, cleaning.clean_trips(skewed_df, rules).select(*cleaned_df.columns)
    )


def test_store_rebuild_shuffles_trips_once(spark, raw, tmp_path):
    raw = raw.unionByName(raw).filter(F.col(PICKUP_TIME_COL) >= utc_timestamp(11))
    store = TripStore(spark, str(tmp_path / "store"))
    rules = cleaning.CleaningRules(20.0)
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        report = store.rebuild(raw, rules)
    expected_df = cleaning.clean_trips(raw, rules).drop(cleaning.PASSENGERS_FILLED)
    assert get_query_plan(write_spy.call_args.args[0]._df).count(") Exchange") == 1
    assert report.clean_rows == expected_df.count()
    assert_same_rows(store.read().drop(DATE_COL), expected_df)


def test_time_range_partitions_stay_balanced_under_date_and_timestamp_skew(spark, raw):
    hot_key_trips = [
        *(make_trip(utc_timestamp(5, second)) for second in range(200)),
        *(make_trip(utc_timestamp(6), extra=1.0 * i) for i in range(40)),
    ]
    skewed_df = materialize(
        raw.unionByName(make_trips_df(spark, hot_key_trips * 2)), "rows"
    )
    rules = cleaning.CleaningRules(20.0)
    cleaned_df = cleaning.clean_trips_by_time(skewed_df, rules, skewed_df.count())
    assert (
        max(
            size
            for _, size in cleaned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 20
    )
    assert_same_rows(cleaned_df, cleaning.clean_trips(skewed_df, rules))
