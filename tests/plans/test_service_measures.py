"""Tests for service metrics, using cases small enough to verify by hand."""

import pytest

from kerbtime.plans.operations.passengers import excess_waits
from kerbtime.plans.operations.runs import compute_extra_running_time
from kerbtime.plans.punctuality.breakdowns import compute_timepoint_departure_otp
from kerbtime.plans.punctuality.estimates import compute_otp_margins
from kerbtime.plans.timetable.service import compute_stop_service_levels
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    DAY,
    MIDNIGHT_EPOCH,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    table,
)


def test_departure_otp_counts_only_served_timepoint_departures(spark):
    cases = {
        "arrives early and waits": ({"timepoint": "1"}, {"arrival_delay": -4}),
        "leaves early": ({}, {"arrival_delay": None, "departure_delay": -2}),
        "untimed": ({"timepoint": "0"}, {}),
        "no boarding": ({"pickup_type": 1}, {}),
        "skipped": ({}, {"schedule_relationship": 1}),
        "no departure": ({}, {"departure_delay": None}),
        "end of the trip": ({"stop_sequence": 2}, {"stop_sequence": 2}),
    }
    stop_times = [
        make_stop_time(stop_id=stop, **scheduled)
        for stop, (scheduled, _) in cases.items()
    ]
    forecasts = [
        forecast(stop_id=stop, departure_delay=0) | reported
        for stop, (_, reported) in cases.items()
    ]
    result_df = compute_timepoint_departure_otp(
        table(spark, "trip_updates", forecasts),
        table(spark, "stop_times", stop_times * 2),
        table(spark, "route_id_mapping"),
    )
    assert result_df.collect() == [("R", "2025-10", 2, 1, 1, 0, 50.0)]


def test_otp_margin_is_wide_when_delays_are_correlated_within_runs(spark):
    run_delays_by_route = {
        "erratic": [(0, 0), (9, 9)],
        "steady": [(0, 9), (9, 0)],
        "seen once": [(0, 9)],
        None: [(0, 0)],
    }
    rows = [
        (route, "T", october(day), delay, 1)
        for route, runs in run_delays_by_route.items()
        for day, delays in enumerate(runs, start=1)
        for delay in delays
    ]
    schema = (
        "route_id string, trip_id string, dt date, arrival_delay bigint, weight bigint"
    )
    assert_same_rows(
        compute_otp_margins(create_literal_df(spark, rows, schema)).collect(),
        [
            ("erratic", 2, 4, 2, 50.0, 98.0),
            ("steady", 2, 4, 2, 50.0, 0.0),
            ("seen once", 1, 2, 1, 50.0, None),
        ],
    )


def test_running_time_is_bucketed_by_service_day_and_excludes_unmeasured_runs(spark):
    sunday_1am_epoch = MORNING_EPOCH + 3 * DAY + 15 * 3600
    run_delays = [(2, 1), (0, 3), (1, 9), (4,), (0, 500)]
    forecasts = [
        forecast(
            feed_timestamp=sunday_1am_epoch,
            trip_id=f"T{trip}",
            stop_sequence=sequence,
            arrival_delay=delay,
        )
        for trip, delays in enumerate(run_delays)
        for sequence, delay in enumerate(delays)
    ]
    result_df = compute_extra_running_time(
        table(spark, "trip_updates", forecasts), table(spark, "route_id_mapping")
    )
    assert result_df.collect() == [("R", "saturday", 1, 3, 3, 8, 8)]


@pytest.mark.parametrize(("delays", "wait"), [((7, 7, 7), 300.0), ((0, 10, 0), 600.0)])
def test_bunching_increases_wait_but_uniform_delay_does_not(spark, delays, wait):
    forecasts = [
        forecast(
            trip_id=f"T{n}",
            arrival_delay=delay,
            arrival_time=MORNING_EPOCH + 600 * n + 60 * delay,
        )
        for n, delay in enumerate(delays)
    ]
    trips_df = table(spark, "trips", forecasts)
    result_df = excess_waits(table(spark, "trip_updates", forecasts * 2), trips_df)
    assert result_df.collect() == [("R", None, 2, 300.0, wait, wait - 300)]


def test_late_hourly_bus_increases_wait_but_scheduled_service_gap_does_not(spark):
    delays = {0: 0, 3600: 20, 7200: 0, 7200 + 3601: -30}
    forecasts = [
        forecast(
            trip_id=f"T{scheduled_offset}",
            arrival_delay=delay,
            arrival_time=MORNING_EPOCH + scheduled_offset + 60 * delay,
        )
        for scheduled_offset, delay in delays.items()
    ]
    result_df = excess_waits(
        table(spark, "trip_updates", forecasts), table(spark, "trips", forecasts)
    )
    assert result_df.collect() == [("R", None, 2, 1800.0, 2000.0, 200.0)]


def test_overnight_runs_are_not_split_at_midnight_or_merged_across_days(spark):
    forecasts = [
        forecast(
            feed_timestamp=midnight + 600 * n - 900,
            stop_sequence=n,
            arrival_delay=4 * n,
        )
        for midnight in (MIDNIGHT_EPOCH, MIDNIGHT_EPOCH + DAY)
        for n in range(4)
    ]
    result_df = compute_extra_running_time(
        table(spark, "trip_updates", forecasts), table(spark, "route_id_mapping")
    )
    assert result_df.collect() == [("R", "weekday", 1, 2, 12, 12, 12)]


def test_service_levels_exclude_last_stop_of_trip(spark):
    stop_times = [
        make_stop_time(stop_id="A", departure_time="06:30:00"),
        make_stop_time(stop_id="END", stop_sequence=2, departure_time="07:00:00"),
    ]
    trips_df = table(
        spark, "trips", [{"trip_id": "T", "route_id": "R", "service_id": "daily"}]
    )
    services_df = create_literal_df(
        spark, [("daily", october(1))], "service_id string, service_date date"
    )
    result_df = compute_stop_service_levels(
        table(spark, "stop_times", stop_times), trips_df, services_df
    )
    assert result_df.collect() == [(october(1), "A", 1, 1, 23_400, 23_400)]
