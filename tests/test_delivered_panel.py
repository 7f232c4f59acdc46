"""Tests for incrementally updating the hourly panel with late-arriving trips, skipping unaffected hours."""

from unittest.mock import Mock

import pytest

from curbcast.operators.cleaning import CleaningRules, clean_measures
from curbcast.operators.panel import build_hourly_panel
from curbcast.plans import late_delivery
from tests.support import NAN, assert_same_rows, utc_timestamp, make_trip, make_trips_df

RULES = CleaningRules(distance_cap=20.0)
INVALID_TRIPS = [make_trip(None), make_trip(utc_timestamp(7), trip_distance=99.0)]
LATE_TRIPS = [
    make_trip(utc_timestamp(3)),
    make_trip(utc_timestamp(3, 60), pulocationid=None),
    make_trip(utc_timestamp(4), fare_amount=NAN),
    make_trip(utc_timestamp(50)),
    make_trip(utc_timestamp(50)),
]


@pytest.mark.parametrize(
    "sent, cleaned_rows",
    [(INVALID_TRIPS, 0), (LATE_TRIPS + INVALID_TRIPS, len(LATE_TRIPS) + 4)],
)
def test_late_delivery_reprocesses_only_affected_hours(
    spark, monkeypatch, sent, cleaned_rows
):
    raw_df = make_trips_df(
        spark,
        [
            make_trip(utc_timestamp(hour), pulocationid=zone)
            for hour in range(20)
            for zone in (1, None)
        ],
    )
    delivery_df = make_trips_df(spark, sent)
    clean_spy = Mock(wraps=clean_measures)
    monkeypatch.setattr(late_delivery, "clean_measures", clean_spy)
    actual_df = late_delivery.recompute_panel_with_delivery(
        build_hourly_panel(clean_measures(raw_df, RULES)), raw_df, delivery_df, RULES
    )
    assert_same_rows(
        actual_df,
        build_hourly_panel(clean_measures(raw_df.unionByName(delivery_df), RULES)),
    )
    assert clean_spy.call_args.args[0].count() == cleaned_rows
