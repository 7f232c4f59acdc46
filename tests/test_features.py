"""Tests for lag features across gaps, splits, sampling, metrics and fleet allocation, using hand-checkable data."""

import math
from collections import Counter

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from curbcast.operators.allocation import allocate_fleet, zone_workload
from curbcast.operators.features import (
    build_time_based_feature_table,
    build_feature_table,
    build_partial_lag_features,
    filter_trailing_period,
)
from curbcast.operators.panel import (
    fill_gaps,
    build_hourly_panel,
    compute_zone_coverage,
)
from curbcast.operators.profiles import get_hourly_top_zones, top_zones
from curbcast.operators.sampling import (
    take_ordered,
    sample_with_caps,
    sample_exact,
    sample_fraction,
)
from curbcast.operators.scores import (
    PERSISTENCE_MODEL,
    build_leaderboard,
    compute_regression_metrics,
    get_split_leaderboard,
)
from curbcast.operators.splits import (
    span_cuts,
    split_by_quantile,
    split_by_span,
    summarize_splits,
)
from curbcast.queries import samples
from curbcast.queries.features_sql import ROW_QUANTILE_SPLITS
from curbcast.schema import LAG_FEATURE_COLUMNS, HOUR_COL, ZONE_COL, ZONE_HOUR_KEY
from curbcast.session import create_local_dataframe
from curbcast.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_timestamp,
    make_panel_df,
    collect_rows,
    spark_settings,
)

# Zone 1 is complete, the null zone is missing hour 180, and zone 3 only covers the warm-up period. Each count is hour + 1.
COUNTS_WITH_GAP = [
    *((1, hour, hour + 1) for hour in range(200)),
    *((None, hour, hour + 1) for hour in range(200) if hour != 180),
    *((3, hour, hour + 1) for hour in range(168)),
]


def collect_history_by_zone_hour(features_df):
    return {
        row[:2]: row[2:]
        for row in collect_rows(
            features_df.select(*ZONE_HOUR_KEY, *LAG_FEATURE_COLUMNS)
        )
    }


def test_panel_means_are_identical_after_repartitioning(spark):
    measures = {
        "trip_distance": F.col("id") % 977 / 100,
        "fare_amount": F.col("id") % 641 / 10,
    }
    keys = {
        ZONE_COL: F.col("id") % 5,
        "tpep_pickup_datetime": F.timestamp_seconds(F.col("id") % 7_200),
    }
    trips_df = spark.range(200_000).withColumns(
        keys | measures | {"trip_duration_min": F.col("id") % 9_001 / 60}
    )
    assert sorted(collect_rows(build_hourly_panel(trips_df))) == sorted(
        collect_rows(build_hourly_panel(trips_df.repartition(11)))
    )


def test_row_based_lags_skip_gaps_and_time_based_lags_zero_fill_them(spark):
    panel_df = make_panel_df(spark, COUNTS_WITH_GAP)
    row_lags = collect_history_by_zone_hour(build_feature_table(panel_df))
    time_lags = collect_history_by_zone_hour(build_time_based_feature_table(panel_df))
    assert Counter(zone for zone, _ in row_lags) == {1: 32, None: 31}
    assert row_lags[1, utc_timestamp(168)] == (168, 145, 1, 156.5)
    assert row_lags[None, utc_timestamp(181)] == (180, 157, 13, 168.5)
    assert time_lags[None, utc_timestamp(181)] == pytest.approx(
        (0, 158, 14, 161.958333)
    )
    assert all(time_lags[key] == lags for key, lags in row_lags.items() if key[0] == 1)


def test_leak_free_features_ignore_current_and_future_hours(spark):
    panel_df = make_panel_df(spark, COUNTS_WITH_GAP)
    factor = F.when(F.col(HOUR_COL) >= F.lit(str(utc_timestamp(190))), 100).otherwise(1)
    perturbed_df = panel_df.withColumns(
        {name: F.col(name) * factor for name in panel_df.columns[2:]}
    )
    before_df, after_df = (
        build_feature_table(df, leak_free=True)
        .filter(F.col(HOUR_COL) <= F.lit(str(utc_timestamp(190))))
        .drop("pickup_count")
        for df in (panel_df, perturbed_df)
    )
    assert_same_rows(after_df, before_df)


def test_zone_coverage_counts_gaps_and_misaligned_lags(spark):
    expected = [
        (1, 200, utc_timestamp(0), utc_timestamp(199), 0, 0, 32, 0),
        (None, 199, utc_timestamp(0), utc_timestamp(199), 1, 1, 31, 19),
        (3, 168, utc_timestamp(0), utc_timestamp(167), 0, 0, 0, 0),
    ]
    assert_same_rows(
        compute_zone_coverage(make_panel_df(spark, COUNTS_WITH_GAP)), expected
    )


def test_fill_gaps_zero_fills_every_zone_for_observed_hours_only(spark):
    filled_df = fill_gaps(
        make_panel_df(spark, [(1, 0, 4), (1, 9, 6), (None, 5, 2)])
    ).select(*ZONE_HOUR_KEY, "pickup_count")
    counts = {1: (4, 0, 6), None: (0, 2, 0)}
    assert_same_rows(
        filled_df,
        [
            (zone, utc_timestamp(hour), n)
            for zone in counts
            for hour, n in zip((0, 5, 9), counts[zone])
        ],
    )
    assert fill_gaps(make_panel_df(spark, [])).count() == 0


def test_trailing_period_bounds_are_inclusive(spark):
    assert (
        filter_trailing_period(make_panel_df(spark, COUNTS_WITH_GAP))
        .filter(F.col(ZONE_COL) == 1)
        .count()
        == 25
    )


def test_top_zones_break_ties_by_ascending_zone_with_nulls_last(spark):
    panel_df = make_panel_df(spark, [(None, 0, 3), (9, 0, 3), (10, 0, 3), (2, 0, 1)])
    assert collect_rows(top_zones(panel_df, 3)) == [(1, 9, 3), (2, 10, 3), (3, None, 3)]
    assert_same_rows(
        get_hourly_top_zones(panel_df, 2),
        [(utc_timestamp(0), 1, 9, 3, 0.3), (utc_timestamp(0), 2, 10, 3, 0.3)],
    )


def count_rows_by_split(df):
    return dict(collect_rows(df.groupBy("split").count()))


def test_row_at_cutoff_is_assigned_to_later_split(spark):
    assert count_rows_by_split(
        split_by_quantile(make_panel_df(spark, [(1, hour, 1) for hour in range(20)]))
    ) == {
        "train": 13,
        "validation": 3,
        "test": 4,
    }
    assert count_rows_by_split(
        split_by_span(make_panel_df(spark, [(1, hour, 1) for hour in range(21)]))
    ) == {
        "train": 14,
        "validation": 3,
        "test": 4,
    }


@pytest.mark.parametrize("counts", [[], [(zone, 0, 1) for zone in range(9)]])
def test_split_by_quantile_raises_on_empty_split(spark, counts):
    with pytest.raises(ValueError, match="split is empty"):
        split_by_quantile(make_panel_df(spark, counts))


def test_gap_can_produce_empty_time_span_split(spark):
    panel_df = make_panel_df(spark, [(1, 0, 1), (1, 100, 1)])
    assert ("span", "validation", 0, None, None) in collect_rows(
        summarize_splits(panel_df, {"span": span_cuts(panel_df)})
    )


@pytest.mark.parametrize(
    "draw, size, slack",
    [
        (lambda df, seed: sample_fraction(df, 0.2, ["id"], seed), 4_000, 283),
        (
            lambda df, seed: sample_with_caps(df, {"capped": 2_500}, ["id"], seed),
            2_500,
            250,
        ),
        (lambda df, seed: sample_exact(df, 777, ["id"], seed), 777, 0),
    ],
    ids=["fraction", "capped", "exact"],
)
def test_samples_depend_on_seed_but_not_on_partitioning(spark, draw, size, slack):
    df = spark.range(0, 20_000, 1, 3)
    sampled_ids = sorted(row[0] for row in collect_rows(draw(df, 42)))
    assert abs(len(sampled_ids) - size) <= slack
    assert len(set(sampled_ids)) == len(sampled_ids)
    assert sum(row_id < 10_000 for row_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.5, abs=0.06)
    assert (
        sorted(row[0] for row in collect_rows(draw(df.repartition(7), 42)))
        == sampled_ids
    )
    assert sorted(row[0] for row in collect_rows(draw(df, 43))) != sampled_ids


def test_duplicate_trips_are_sampled_independently(spark, any_data_dir):
    trips_df = read_table(spark, any_data_dir, "trips")
    sample_df = samples.sample_trips_fraction(spark, any_data_dir)
    assert sample_df.exceptAll(trips_df).count() == 0
    for group_col in (F.lit("all"), ZONE_COL, F.to_date("tpep_pickup_datetime")):
        total_counts, sample_counts = (
            dict(collect_rows(df.groupBy(group_col).count()))
            for df in (trips_df, sample_df)
        )
        assert all(
            abs(sample_counts[key] - 0.1 * n) <= 1.8 * math.sqrt(n)
            for key, n in total_counts.items()
            if n >= 1_000
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        small_partition_sample = collect_rows(
            samples.sample_trips_fraction(spark, any_data_dir)
        )
    assert_same_rows(small_partition_sample, sample_df)


def test_sample_larger_than_split_returns_all_rows(spark, data_dir):
    holdout_sql = (
        f"SELECT * EXCLUDE split FROM ({ROW_QUANTILE_SPLITS}) WHERE split = 'test'"
    )
    assert_matches_sql(
        samples.sample_holdout_exact(spark, data_dir), data_dir, holdout_sql
    )
    train_per_model_sql = f"""
        SELECT unnest(['svr_rbf', 'mlp_regressor']) AS model, pulocationid, pickup_hour, pickup_count, 1e0 AS fraction
        FROM ({ROW_QUANTILE_SPLITS}) WHERE split = 'train'
    """
    assert_matches_sql(
        samples.sample_train_capped(spark, data_dir), data_dir, train_per_model_sql
    )


def test_regression_metrics_match_mllib(spark):
    predictions_df = create_local_dataframe(
        spark,
        zip([2, 4, 6, 8], [3.0, 4.0, 4.0, 9.0]),
        "pickup_count long, prediction double",
    )
    evaluators = [
        RegressionEvaluator(labelCol="pickup_count", metricName=name)
        for name in ("rmse", "mae", "r2")
    ]
    assert_same_rows(
        compute_regression_metrics(predictions_df),
        [(4, *(evaluator.evaluate(predictions_df) for evaluator in evaluators))],
    )
    assert (
        compute_regression_metrics(predictions_df.withColumn("pickup_count", F.lit(3)))
        .first()
        .r2
        is None
    )


def test_deployed_model_is_selected_on_validation_even_if_baseline_is_better(spark):
    rmse_by_split = {
        "validation": {PERSISTENCE_MODEL: 1.0, "b": 2.0, "a": 2.0},
        "test": {PERSISTENCE_MODEL: 4.0, "b": 1.0, "a": 5.0},
    }
    scores = [
        (name, split, 9, rmse, 0.5, 0.1)
        for split in rmse_by_split
        for name, rmse in rmse_by_split[split].items()
    ]
    schema = (
        "model string, split string, row_count long, rmse double, mae double, r2 double"
    )
    leaderboard_df = build_leaderboard(create_local_dataframe(spark, scores, schema))
    assert collect_rows(
        leaderboard_df.select("place", "model", "deployed", "gain_pct")
    ) == [
        (1, PERSISTENCE_MODEL, False, 0.0),
        (2, "a", True, -25.0),
        (3, "b", False, 75.0),
    ]
    assert [
        row[0] for row in collect_rows(get_split_leaderboard(leaderboard_df, "test"))
    ] == ["b_TEST", f"{PERSISTENCE_MODEL}_TEST", "a_TEST"]


@pytest.fixture
def workload(spark):
    pickups_by_zone = {1: 45.0, 2: 22.5, 3: 22.5, 4: -1.0, None: 90.0}
    rows = (
        (zone, utc_timestamp(1), pickups) for zone, pickups in pickups_by_zone.items()
    )
    forecast_df = create_local_dataframe(
        spark,
        rows,
        "pulocationid long, pickup_hour timestamp, predicted_pickups double",
    )
    return zone_workload(
        forecast_df, make_panel_df(spark, [(zone, 0, 5) for zone in pickups_by_zone])
    )


@pytest.mark.parametrize(
    "fleet, drivers",
    [(None, [10, 5, 5]), (6, [3, 2, 1]), (7, [3, 2, 2]), (0, [0, 0, 0])],
)
def test_entire_fleet_is_allocated_by_largest_remainder(workload, fleet, drivers):
    allocations = {
        row[ZONE_COL]: row for row in allocate_fleet(workload, fleet).collect()
    }
    assert [allocations[zone].drivers for zone in (1, 2, 3, 4, None)] == [
        *drivers,
        0,
        0,
    ]
    assert (allocations[1].drivers_needed, allocations[1].shortfall) == (
        10.0,
        10.0 - drivers[0],
    )


@pytest.mark.parametrize(
    "seconds, fleet, placed",
    [(5 * 10**10, None, 231_481_482), (0, 13, 13), (0, None, 0)],
)
def test_fleet_is_allocated_evenly_for_very_large_or_zero_workloads(
    spark, seconds, fleet, placed
):
    rows = [(zone, utc_timestamp(0), seconds) for zone in (*range(10), None)]
    workload_df = create_local_dataframe(
        spark, rows, f"{ZONE_COL} long, {HOUR_COL} timestamp, workload_seconds long"
    )
    expected = {zone: placed // 10 + (zone < placed % 10) for zone in range(10)} | {
        None: 0
    }
    assert (
        dict(
            collect_rows(allocate_fleet(workload_df, fleet).select(ZONE_COL, "drivers"))
        )
        == expected
    )


def test_rolling_mean_uses_partial_window_for_short_history(spark):
    features_df = build_partial_lag_features(
        make_panel_df(spark, [(1, 3 * i, i) for i in range(27)])
    ).orderBy(HOUR_COL)
    assert [row.roll_mean_24h for row in features_df.collect()] == [
        None,
        *(i / 2 for i in range(24)),
        12.5,
        13.5,
    ]


def test_take_ordered_numbers_rows_in_sort_order_with_nulls_first(spark):
    panel_df = make_panel_df(
        spark, [(zone, hour, 1) for hour in (2, 0, 1) for zone in (7, None, 3)]
    ).repartition(4)
    head_df = take_ordered(panel_df, [HOUR_COL, ZONE_COL], 4).select(
        "place", HOUR_COL, ZONE_COL
    )
    assert collect_rows(head_df) == [
        (1, utc_timestamp(0), None),
        (2, utc_timestamp(0), 3),
        (3, utc_timestamp(0), 7),
        (4, utc_timestamp(1), None),
    ]
