"""Tests for the service calendar, stop service levels, layovers and SCD Type 2 stop history."""

import pytest

from kerbtime.plans.timetable.editions import StopHistory
from kerbtime.plans.timetable.schedule import compute_layovers
from kerbtime.plans.timetable.service import (
    get_active_services,
    compute_stop_service_levels,
)
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_stop_time, october, table


def test_service_removal_overrides_weekly_calendar_and_addition(spark):
    weekday_flags = {"wednesday": 1, "thursday": 1, "friday": 0}
    date_range = {"start_date": 20251002, "end_date": 20251009}
    exceptions = [
        ("A", 20251008, 2),
        ("A", 20251008, 1),
        ("B", 20251004, 1),
        ("B", 20251099, 1),
    ]
    calendar_dates = [
        {"service_id": s, "date": day, "exception_type": exception_type}
        for s, day, exception_type in exceptions
    ]
    active_services_df = get_active_services(
        table(
            spark, "calendar", [{"service_id": "A", **weekday_flags, **date_range}] * 2
        ),
        table(spark, "calendar_dates", calendar_dates),
        october(1),
        october(31),
    )
    assert_same_rows(
        active_services_df.collect(),
        [("A", october(2)), ("A", october(9)), ("B", october(4))],
    )


def test_service_levels_count_boardable_departures_on_active_dates(spark):
    stop_times = [
        make_stop_time(trip_id="early", departure_time="6:00:00"),
        make_stop_time(trip_id="night", departure_time="25:00:00"),
        make_stop_time(trip_id="untimed"),
        make_stop_time(
            trip_id="sets down only", departure_time="5:00:00", pickup_type=1
        ),
    ]
    trips = [
        {"trip_id": row["trip_id"], "route_id": "R", "service_id": "A"}
        for row in stop_times
    ]
    stop_times.append(make_stop_time(trip_id="unlisted"))
    last_stop_times = [
        make_stop_time(trip_id=row["trip_id"], stop_id="end", stop_sequence=2)
        for row in stop_times
    ]
    result_df = compute_stop_service_levels(
        table(spark, "stop_times", [*stop_times, *stop_times, *last_stop_times]),
        table(spark, "trips", trips),
        create_literal_df(
            spark, [("A", october(1))], "service_id string, service_date date"
        ),
    )
    assert result_df.collect() == [(october(1), "S", 3, 1, 6 * 3600, 25 * 3600)]


def test_layover_is_measured_from_latest_trip_end_and_negative_on_overlap(spark):
    hours_by_trip = {
        "long": (6, 9),
        "inside": (7, 8),
        "next": (10, 11),
        "other day": (5, 12),
    }
    stop_times = [
        make_stop_time(trip_id=trip, arrival_time=f"{hour}:00:00")
        for trip in hours_by_trip
        for hour in hours_by_trip[trip]
    ]
    trips = [
        {
            "trip_id": trip,
            "block_id": "1",
            "service_id": "B" if trip == "other day" else "A",
        }
        for trip in [*hours_by_trip, "T"]
    ]
    result_df = compute_layovers(
        table(spark, "trips", trips),
        table(spark, "stop_times", [*stop_times, make_stop_time()]),
    )
    assert_same_rows(
        result_df.drop("service_id", "block_id").collect(),
        [("inside", 7 * 3600, "long", -7200), ("next", 10 * 3600, "long", 3600)],
    )


def test_stop_history_merge_opens_and_closes_versions_idempotently(spark, tmp_path):
    def make_stops_df(**names_by_id):
        return table(
            spark,
            "stops",
            [{"stop_id": k, "stop_name": v} for k, v in names_by_id.items()],
        )

    history = StopHistory(spark, str(tmp_path))
    history.merge(2024, make_stops_df(same=None, renamed="Old", paused="P"))
    for _ in range(2):
        history.merge(2025, make_stops_df(same=None, renamed="New"))
    history.merge(2026, make_stops_df(same=None, paused="P"))
    assert_same_rows(
        history.read().drop("stop_lat", "stop_lon").collect(),
        [
            ("same", 2024, None, None),
            ("renamed", 2024, 2025, "Old"),
            ("renamed", 2025, 2026, "New"),
            ("paused", 2024, 2025, "P"),
            ("paused", 2026, None, "P"),
        ],
    )
    with pytest.raises(ValueError, match="2025"):
        history.merge(2025, make_stops_df())
