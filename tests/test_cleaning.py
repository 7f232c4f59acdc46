"""Tests for cleaning rule boundaries, the data quality audit, and quantiles."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbcast.operators.cleaning import (
    CleaningRules,
    clean_measures,
    clean_trips,
    get_earliest_trips,
    get_rejected_trips,
    resolve_distance_cap,
)
from curbcast.operators.quality import profile_nulls, run_quality_audit
from curbcast.operators.quantiles import compute_exact_quantiles
from curbcast.operators.stages import count_rows_by_stage
from curbcast.queries.features import split_cuts_approx
from curbcast.queries.features_sql import FEATURE_TABLE
from curbcast.queries.quality import distance_cap_approx, zone_distance_quantiles_approx
from curbcast.session import create_local_dataframe
from tests.support import (
    NAN,
    assert_same_rows,
    utc_timestamp,
    collect_rows,
    run_sql,
    make_trip,
    make_trips_df,
)

RULES = CleaningRules(distance_cap=20.0)

VALID_TRIPS = [
    make_trip(),
    make_trip(passenger_count=None),
    make_trip(passenger_count=NAN),
    make_trip(fare_amount=NAN),
    make_trip(trip_distance=20.0),
    make_trip(seconds=60),
    make_trip(utc_timestamp(10, 0.9), seconds=59.2),
    make_trip(seconds=10_800.9),
    make_trip(pulocationid=None),
    make_trip(dt.datetime(2009, 1, 1)),
    make_trip(dt.datetime(2030, 12, 31, 23, 59, 59, 999_999)),
]

REJECTED_TRIPS_BY_REASON = {
    "fare": [
        make_trip(fare_amount=0.0),
        make_trip(fare_amount=None),
        make_trip(fare_amount=-5.0, trip_distance=None),
    ],
    "distance": [make_trip(trip_distance=0.0), make_trip(trip_distance=None)],
    "distance_cap": [make_trip(trip_distance=20.01), make_trip(trip_distance=NAN)],
    "time_order": [make_trip(seconds=0), make_trip(seconds=None), make_trip(None)],
    "year": [
        make_trip(dt.datetime(2008, 12, 31, 23, 59, 59)),
        make_trip(dt.datetime(2031, 1, 1), seconds=5),
    ],
    "duration": [make_trip(seconds=59.9), make_trip(seconds=10_801)],
}

ALL_TRIPS = VALID_TRIPS + [
    row for rows in REJECTED_TRIPS_BY_REASON.values() for row in rows
]


def test_clean_trips_keeps_boundary_values_and_deduplicates_before_filling_nulls(spark):
    imputed_trips = [
        row | {"passenger_count": 1.0} if row["passenger_count"] is None else row
        for row in VALID_TRIPS
    ]
    clean_df = clean_trips(make_trips_df(spark, ALL_TRIPS * 2), RULES)
    assert_same_rows(
        clean_df.select(*VALID_TRIPS[0]), make_trips_df(spark, imputed_trips)
    )
    assert {
        minutes for (minutes,) in collect_rows(clean_df.select("trip_duration_min"))
    } == {1.0, 10.0, 180.0}


def test_clean_measures_and_clean_trips_deduplicate_identically(spark):
    near_duplicates = [make_trip(**{name: None}) for name in make_trip()] + [
        make_trip(store_and_fwd_flag=flag) for flag in ("n", "N ", "")
    ]
    near_duplicates += [
        make_trip(extra=None, mta_tax=0.5),
        make_trip(extra=0.5, mta_tax=None),
    ]
    duplicates = [
        make_trip(extra=-0.0),
        make_trip(tip_amount=NAN),
        make_trip(tip_amount=-NAN),
    ]
    raw_df = make_trips_df(spark, ALL_TRIPS * 2 + near_duplicates + duplicates)
    measures_df = clean_measures(raw_df, RULES)
    assert_same_rows(
        measures_df, clean_trips(raw_df, RULES).select(*measures_df.columns)
    )


def test_rejected_trips_report_first_failed_rule(spark):
    expected = [
        (*row.values(), reason, 2)
        for reason, rows in REJECTED_TRIPS_BY_REASON.items()
        for row in rows
    ]
    assert_same_rows(
        get_rejected_trips(make_trips_df(spark, ALL_TRIPS * 2), RULES), expected
    )


def test_distance_cap_includes_duplicates_and_invalid_trips_but_ignores_nan(spark):
    raw_trips = (
        [make_trip(fare_amount=-1.0)] * 199
        + [make_trip(trip_distance=50.0)]
        + [make_trip(trip_distance=NAN)] * 9
    )
    assert resolve_distance_cap(make_trips_df(spark, raw_trips)).distance_cap == 2.0
    assert (
        resolve_distance_cap(make_trips_df(spark, raw_trips[1:])).distance_cap == 50.0
    )


def test_earliest_trips_skip_duplicates_and_break_ties(spark):
    tied_trips = [
        make_trip(utc_timestamp(2), pulocationid=None),
        make_trip(utc_timestamp(2), fare_amount=NAN),
        make_trip(utc_timestamp(2)),
        make_trip(utc_timestamp(2), tip_amount=9.0),
    ]
    raw_df = make_trips_df(
        spark,
        [make_trip(utc_timestamp(1))] * 50
        + tied_trips
        + [make_trip(utc_timestamp(hour)) for hour in range(3, 20)],
    )
    expected = [
        (utc_timestamp(1), 1, 10.0, 2.0),
        (utc_timestamp(2), 1, 10.0, 2.0),
        (utc_timestamp(2), 1, 10.0, 2.0),
        (utc_timestamp(2), 1, NAN, 2.0),
    ]
    assert_same_rows(get_earliest_trips(raw_df, 4, RULES), expected)


def test_audit_percentages_round_half_to_even(spark):
    rules = {f"first_{count}": F.col("id") < count for count in (1, 3, 5)}
    assert [
        pct
        for _, _, pct in collect_rows(run_quality_audit(spark.range(200_000), rules))
    ] == [0.0, 0.002, 0.002]


def test_reports_return_zero_counts_for_empty_input(spark):
    empty_df = make_trips_df(spark, [])
    assert [row[1:] for row in collect_rows(run_quality_audit(empty_df))] == [
        (0, None)
    ] * 6
    assert [row[1:] for row in collect_rows(count_rows_by_stage(empty_df))] == [
        (0, None)
    ] * 7
    assert [row[2:] for row in collect_rows(profile_nulls({"empty": empty_df}))] == [
        (0, 0, 0, None)
    ] * 18


def quantiles_by_sorting(values, percentiles):
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return tuple(
        (
            sorted_values[max(0, -(-percentile * len(sorted_values) // 100) - 1)]
            if sorted_values
            else None
        )
        for percentile in percentiles
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats() | st.sampled_from([1.0, 2.0]), max_size=40))
def test_exact_quantiles_match_sort_based_reference(spark, values):
    result = compute_exact_quantiles(
        create_local_dataframe(spark, zip(values), "x double"),
        F.col("x"),
        [0, 0.07, 0.7, 1],
    )
    assert (result.values, result.row_count) == (
        quantiles_by_sorting(values, [0, 7, 70, 100]),
        len(values),
    )


def test_exact_quantiles_match_reference_above_collect_limit(spark):
    rng = random.Random(3)
    values = (
        [rng.lognormvariate(0, 3) for _ in range(9_000)]
        + [1.0] * 4_500
        + [None, NAN, math.inf, -math.inf]
    )
    result = compute_exact_quantiles(
        create_local_dataframe(spark, zip(values), "x double"),
        F.col("x"),
        [0, 0.5, 0.99, 1],
        100,
    )
    assert (result.values, result.row_count) == (
        quantiles_by_sorting(values, [0, 50, 99, 100]),
        len(values),
    )


def assert_within_rank_error(estimate, values, quantile, relative_error):
    values = np.array(values)
    assert estimate in values
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1


@pytest.fixture
def distances_by_zone(any_data_dir):
    sql = "SELECT pulocationid, list(trip_distance) FROM trips WHERE NOT isnan(trip_distance) GROUP BY 1"
    return dict(collect_rows(run_sql(any_data_dir, sql)))


def test_approx_distance_cap_is_within_rank_error(
    spark, any_data_dir, distances_by_zone
):
    distances = [value for values in distances_by_zone.values() for value in values]
    ((count, cap),) = collect_rows(distance_cap_approx(spark, any_data_dir))
    assert count == len(distances)
    assert_within_rank_error(cap, distances, 0.995, 0.0001)


def test_approx_zone_quantiles_are_within_rank_error(
    spark, any_data_dir, distances_by_zone
):
    quantile_rows = collect_rows(zone_distance_quantiles_approx(spark, any_data_dir))
    assert_same_rows(
        [row[:2] for row in quantile_rows],
        [(zone, len(values)) for zone, values in distances_by_zone.items()],
    )
    for zone, _, median, upper_quantile in quantile_rows:
        assert_within_rank_error(median, distances_by_zone[zone], 0.5, 0.001)
        assert_within_rank_error(upper_quantile, distances_by_zone[zone], 0.995, 0.001)


def test_approx_split_cutoffs_are_within_rank_error(spark, any_data_dir):
    hours = run_sql(any_data_dir, FEATURE_TABLE)["pickup_hour"].to_pylist()
    ((count, first_hour, train_end, val_end, last_hour),) = collect_rows(
        split_cuts_approx(spark, any_data_dir)
    )
    assert (count, first_hour, last_hour) == (len(hours), min(hours), max(hours))
    assert_within_rank_error(train_end, hours, 0.70, 0.001)
    assert_within_rank_error(val_end, hours, 0.85, 0.001)
