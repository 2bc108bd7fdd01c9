"""Tests for GPS tracker fault detection and cross-feed consistency checks."""

import math

from kerbtime.plans.fleet.trust import delay_agreement, count_tracker_faults
from kerbtime.plans.quality.audits import union_feeds, compare_feed_trip_coverage
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    DAY,
    MIDNIGHT_EPOCH,
    MORNING_EPOCH,
    forecast,
    october,
    position,
    table,
)


def test_counts_each_fault_type_and_each_faulty_snapshot_once(spark):
    def make_reading(offset_seconds, clock_skew_seconds=0, **overrides):
        timestamp = MORNING_EPOCH + offset_seconds
        return (
            position(
                feed_timestamp=timestamp,
                vehicle_timestamp=timestamp + clock_skew_seconds,
            )
            | overrides
        )

    rows = [
        make_reading(0, 90, speed=None),
        make_reading(1, -90, speed=120.0),
        make_reading(2, 91, latitude=None),
        make_reading(3, -91, speed=math.nan),
        make_reading(4, vehicle_timestamp=None, longitude=0.0),
        make_reading(5, vehicle_id=None),
    ]
    result_df = count_tracker_faults(table(spark, "vehicle_position", rows * 2))
    assert result_df.collect() == [("V", 5, 2, 1, 1, 1, 1, 0, 60.0)]


def test_flags_every_repeated_reading_as_frozen_but_not_stationary_vehicles(spark):
    timestamps = [MORNING_EPOCH + 30 * step for step in range(4)]
    rows = [
        position(feed_timestamp=ts, vehicle_timestamp=MORNING_EPOCH, speed=None)
        for ts in timestamps
    ]
    rows += [
        position(feed_timestamp=ts, vehicle_timestamp=ts, vehicle_id="W")
        for ts in timestamps
    ]
    faults_df = count_tracker_faults(table(spark, "vehicle_position", rows * 2))
    result_df = faults_df.select("vehicle_id", "frozen", "clock_slow", "faulty_pct")
    assert_same_rows(result_df.collect(), [("V", 3, 0, 75.0), ("W", 0, 0, 0.0)])


def test_joins_each_passing_to_latest_forecast_of_its_service_day(spark):
    gps_delay_by_stop = {
        "agrees": 100,
        "flattered": 400,
        "voided": 0,
        "unreported": 0,
        "untimed": None,
    }
    passings_df = create_literal_df(
        spark,
        [
            ("T", stop, 1, october(1), seconds)
            for stop, seconds in gps_delay_by_stop.items()
        ],
        "trip_id string, stop_id string, stop_sequence int, service_date date, "
        "gps_delay_seconds bigint",
    )
    forecasts = [
        forecast(stop_id="agrees", feed_timestamp=MIDNIGHT_EPOCH - 30, arrival_delay=9),
        forecast(
            stop_id="agrees",
            feed_timestamp=MIDNIGHT_EPOCH,
            arrival_delay=2,
            route_id="alias",
        ),
        forecast(stop_id="flattered", arrival_delay=5),
        forecast(stop_id="voided"),
        forecast(
            stop_id="voided", feed_timestamp=MORNING_EPOCH + 30, arrival_delay=None
        ),
        forecast(stop_id="unreported", feed_timestamp=MORNING_EPOCH + DAY),
        forecast(stop_id="untimed"),
        forecast(trip_id=None, feed_timestamp=None),
    ]
    route_mapping_df = table(
        spark, "route_id_mapping", [{"route_id_rt": "alias", "route_id_static": "R"}]
    )
    result_df = delay_agreement(
        passings_df, table(spark, "trip_updates", forecasts * 2), route_mapping_df
    )
    assert result_df.collect() == [("R", 2, 1, -40.0, 100.0, 50.0)]


def test_trips_match_across_feeds_only_on_same_service_day(spark):
    rows_by_feed = {
        "trip_updates": [forecast(), forecast(trip_id="U"), forecast(trip_id=None)],
        "vehicle_position": [
            position(feed_timestamp=MIDNIGHT_EPOCH + 60),
            position(trip_id="U", feed_timestamp=MORNING_EPOCH + DAY),
        ],
    }
    result_df = compare_feed_trip_coverage(
        union_feeds(
            {name: table(spark, name, rows_by_feed[name]) for name in rows_by_feed}
        )
    )
    assert_same_rows(
        result_df.collect(), [(october(1), 1, 1, 0), (october(2), 0, 0, 1)]
    )
