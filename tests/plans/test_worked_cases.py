"""Test the built-in queries against hand-computed results, focusing on boundary conditions."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark import inheritable_thread_target

from kerbtime.catalogue import discover_queries
from kerbtime.functions.geo import METRES_PER_DEGREE
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    DAY,
    MIDNIGHT_EPOCH,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    position,
    epoch_to_utc,
    write_lake,
)

HUB_STOP_ID = "0000001"
STOP_TIMES = [make_stop_time(stop_sequence=seq) for seq in range(100)]
WEDNESDAY_SERVICE = {"wednesday": 1, "start_date": 20251001, "end_date": 20251231}


def run(*delays, day=1, **values):
    """Build one forecast per delay for the first stops in ``STOP_TIMES``; day 1 is 1 October."""
    common_fields = {"feed_timestamp": MORNING_EPOCH + (day - 1) * DAY} | values
    return [
        forecast(stop_sequence=seq, arrival_delay=delay, **common_fields)
        for seq, delay in enumerate(delays)
    ]


def make_run_along_stops(stops, *delays, **values):
    """Build forecasts for a trip run along the given stops, scheduled ten minutes apart."""
    return [
        row
        | {
            "stop_id": stop,
            "arrival_time": row["feed_timestamp"] + 600 * seq + 60 * delay,
        }
        for seq, (stop, delay, row) in enumerate(
            zip(stops, delays, run(*delays, **values))
        )
    ]


def make_positions(*offsets, **values):
    return [
        position(feed_timestamp=MORNING_EPOCH + offset, **values) for offset in offsets
    ]


def make_trip_stop_times(trip_id, **times_by_stop):
    """Build a trip's stop times for the given stops; ``hub`` is an alias for the central station."""
    return [
        make_stop_time(
            trip_id=trip_id,
            stop_id=HUB_STOP_ID if stop == "hub" else stop,
            stop_sequence=seq,
        )
        | {"arrival_time": time_str, "departure_time": time_str}
        for seq, (stop, time_str) in enumerate(times_by_stop.items())
    ]


def trip(name="T", **values):
    return {"trip_id": name, "route_id": "R", "service_id": "W", **values}


def make_otp_tables(*runs):
    return {
        "trip_updates": [row for rows in runs for row in rows],
        "stop_times": STOP_TIMES,
    }


SINGLE_DAY_CALENDAR = {
    "calendar_dates": [{"service_id": "W", "date": 20251001, "exception_type": 1}]
}
NETWORK_TABLES = {
    "stop_times": [
        *make_trip_stop_times("early", hub="05:59:59", A="06:01:00"),
        *make_trip_stop_times("first", hub="06:00:00", A="06:10:00"),
        *make_trip_stop_times("onward", Z="06:05:00", A="06:10:00", B="25:00:00"),
        *make_trip_stop_times("cancelled", A="06:11:00", B="06:12:00"),
    ],
    "stops": [{"stop_id": "lone"}],
    "trips": [*map(trip, ["early", "first"]), trip("onward", service_id="added")]
    + [trip("cancelled", service_id="removed")],
    "calendar": [
        {"service_id": name, **WEDNESDAY_SERVICE} for name in ("W", "removed")
    ],
    "calendar_dates": [
        {"service_id": "added", "date": 20251112, "exception_type": 1},
        {"service_id": "removed", "date": 20251112, "exception_type": 2},
    ],
}
STOPPED_AT_FIELDS = {"current_status": "STOPPED_AT", "stop_id": "S"}

# Maps each query name to (input tables, expected rows).
QUERY_CASES = {
    "otp_rolling_week": (
        make_otp_tables(run(0), run(9, day=7), run(9, day=8)),
        [
            ("R", october(1), 1, 1, 100.0, None),
            ("R", october(7), 2, 1, 50.0, None),
            ("R", october(8), 2, 0, 0.0, 100.0),
        ],
    ),
    "route_rank_movement": (
        make_otp_tables(
            *(run(*[0] * 100), run(*[0] * 100, trip_id="T", route_id="tied", day=2)),
            *(run(*[9] * 99, route_id="rare", day=3), run(*[9] * 100, day=32)),
            run(*[0] * 100, route_id="tied", day=62),
        ),
        [
            ("2025-10", "R", 100, 100, 1, None),
            ("2025-10", "tied", 100, 100, 1, None),
            ("2025-11", "R", 100, 0, 1, 1),
            ("2025-12", "tied", 100, 100, 1, None),
        ],
    ),
    "poor_service_streaks": (
        make_otp_tables(
            run(0, 9),
            run(9, day=2),
            run(9, day=9),
            run(0, 0, 0, 9, 9, day=10),
            run(9, day=11),
        ),
        [("R", october(1), october(9), 3, 4, 1)],
    ),
    "otp_change_points": (
        make_otp_tables(*(run(0 if day < 5 else 9, day=day) for day in range(1, 12))),
        [("R", october(6), 80.0, 0.0)],
    ),
    "otp_by_stop": (
        make_otp_tables(run(-2, -1, 5, 6))
        | {"stops": [{"stop_id": "S", "stop_name": n} for n in "AB"]},
        [("S", "B", None, None, 4, 1, 2, 1, 50.0)],
    ),
    "otp_by_weekday_hour": (
        make_otp_tables(
            run(5, 6, feed_timestamp=MIDNIGHT_EPOCH - 7200), run(0, day=29)
        ),
        [("R", 4, 0, 2, 1, 50.0, 5.5), ("R", 3, 9, 1, 1, 100.0, 0.0)],
    ),
    "otp_month_route_totals": (
        make_otp_tables(run(-2, day=31, route_id=None), run(5, day=32, route_id=None)),
        [
            *[
                (level, "2025-10", None, 1, 1, 0, 0, 1, 0.0)
                for level in ("month_route", "month")
            ],
            *[
                (level, "2025-11", None, 1, 0, 1, 0, 1, 100.0)
                for level in ("month_route", "month")
            ],
            *[(level, None, None, 2, 1, 1, 0, 1, 50.0) for level in ("route", "total")],
        ],
    ),
    "otp_window_sensitivity": (
        make_otp_tables(run(-1, 5)),
        [
            ("R", earliest, latest, 2, early + late, 50.0 * (early + late))
            for earliest, early in {-2: 1, -1: 1, 0: 0}.items()
            for latest, late in {1: 0, 3: 0, 5: 1, 10: 1}.items()
        ],
    ),
    "otp_with_skipped_stops": (
        make_otp_tables(
            run(0, None, 5, 6), run(0, schedule_relationship=1), run(None, day=2)
        ),
        [(october(1), "R", 1, 1, 1, 1, 100 / 3), (october(2), "R", 0, 1, 0, 0, None)],
    ),
    "delay_percentiles": (
        make_otp_tables(run(-61, -60, 120, 121)),
        [("R", "2025-10", 2, -60, -60, 120, 120, 30.0, 90 * math.sqrt(2))],
    ),
    "timetable_integrity": (
        {
            "trips": [
                trip(),
                *[trip("idle", route_id="?", service_id=None, shape_id="?")] * 2,
            ],
            "stop_times": [
                *make_trip_stop_times("T", S="9:59:59", U="24:00:00"),
                *make_trip_stop_times("stray", S="10:00:00", U="9:59:59", V="10:60:00")
                * 2,
            ],
            "stops": [{"stop_id": name} for name in "SU"],
            "routes": [{"route_id": "R"}],
            **SINGLE_DAY_CALENDAR,
        },
        [
            (rule, "idle")
            for rule in ("repeated_trip", "unknown_route", "unknown_service")
        ]
        + [("unknown_shape", "idle"), ("no_calls", "idle"), ("unknown_trip", "stray")]
        + [
            (rule, "stray")
            for rule in ("unknown_stop", "repeated_sequence", "bad_time")
        ]
        + [("time_goes_back", "stray")],
    ),
    "timetable_year_diff": (
        {
            "stop_times": [
                make_stop_time(trip_id=name, arrival_time="7:00:00") for name in "abcd"
            ],
            "static_files": [
                {"archive_year": 2026, "file_name": "stop_times.txt"}
                | {"line_no": line_no, "line_text": f"{line},1,,,,,"}
                for line_no, line in enumerate(
                    "a,07:00:00,,S b,7:00:01,,S c,,,U e,,,S".split(), 2
                )
            ],
        },
        [("a", "unchanged", 1, 1), ("b", "retimed", 1, 1), ("c", "rerouted", 1, 1)]
        + [("d", "removed", 1, 0), ("e", "added", 0, 1)],
    ),
    "trip_coverage": (
        {
            "trip_updates": [
                forecast(feed_timestamp=MIDNIGHT_EPOCH + offset)
                for offset in (7199, 7200)
            ],
            "trips": [trip(), trip("unseen")],
            **SINGLE_DAY_CALENDAR,
        },
        [(october(1), "R", 2, 1, 0), (october(2), "R", 0, 0, 1)],
    ),
    "scheduled_route_supply": (
        {
            "trips": [trip(shape_id="P"), trip("U", shape_id="P"), trip("unmeasured")],
            "shapes": [
                {"shape_id": "P", "shape_pt_lat": 41 + lat_offset, "shape_pt_lon": 16.8}
                | {"shape_pt_sequence": seq}
                for seq, lat_offset in ((9, 0.0), (1, 0.0), (5, 0.25))
            ],
            **SINGLE_DAY_CALENDAR,
        },
        [(october(1), "R", 3, 1, METRES_PER_DEGREE / 1000)],
    ),
    "stop_times_interpolated": (
        {
            "stop_times": make_trip_stop_times(
                "T", A="0:00:10", B="", C="x", D="0:00:00", E=None
            )
        },
        [("T", 0, "A", 10, "given"), ("T", 1, "B", 6, "interpolated")]
        + [("T", 2, "C", 3, "interpolated"), ("T", 3, "D", 0, "given")]
        + [("T", 4, "E", None, "missing")],
    ),
    "schedule_deviation": (
        {
            "trip_updates": make_run_along_stops("AB", 1, 1),
            "stop_times": make_trip_stop_times("T", A="9:59:00", B="34:11:01"),
        },
        [
            ("T", "A", 0, october(1), october(1), 120, 1, False),
            ("T", "B", 1, october(1), date(2025, 9, 30), -1, 1, True),
        ],
    ),
    "headway_regularity": (
        {
            "trip_updates": [
                forecast(stop_sequence=seq, arrival_time=MORNING_EPOCH + offset)
                for seq, offset in enumerate([0, 0, 180, 361, 3961, 7562])
            ],
            "trips": [trip()],
        },
        [("R", None, "S", 4, 2, 3961 / 4, (180**2 + 181**2 + 3600**2) / 7922)],
    ),
    "transfer_reliability": (
        {
            "trip_updates": [forecast(arrival_time=MORNING_EPOCH + 60, arrival_delay=1)]
            + [
                forecast(
                    trip_id=str(scheduled_offset), route_id=route, departure_delay=delay
                )
                | {"departure_time": MORNING_EPOCH + scheduled_offset + 60 * delay}
                for route, scheduled_offset, delay in [
                    ("A", 119, 9),
                    ("A", 120, -1),
                    ("A", 121, 0),
                ]
                + [("B", 1200, -18), ("C", 1201, 0)]
            ]
        },
        [("S", "R", "A", 1, 0), ("S", "R", "B", 1, 1)],
    ),
    "prediction_error_by_horizon": (
        {
            "trip_updates": [
                forecast(
                    feed_timestamp=MORNING_EPOCH - lead_time,
                    arrival_time=MORNING_EPOCH + error,
                )
                for lead_time, error in [
                    (120, -61),
                    (119, 60),
                    (119, 60),
                    (0, -20),
                    (-1, 500),
                    (-2, 0),
                ]
            ]
        },
        [("R", 2, 1, 0, -61.0, 61.0), ("R", 0, 2, 2, 20.0, 40.0)],
    ),
    "trip_run_summary": (
        {"trip_updates": make_run_along_stops("ABCD", -2, 5, 6, -1)},
        [("T", october(1), "R", 4, 2, -2, -1, 6, "C")],
    ),
    "segment_delay_gain": (
        {
            "trip_updates": make_run_along_stops("ABC", 0, 120, 121)
            + make_run_along_stops("AB", 2, 0, day=2)
        },
        [("A", "B", 2, 118, 59.0, 7800)],
    ),
    "ride_time_reliability": (
        {
            "trip_updates": make_run_along_stops("ABA", 0, 0, -10)
            + make_run_along_stops("AB", 0, 3, day=2)
        },
        [("R", "A", "B", 2, 600, 780, 180)],
    ),
    "knock_on_delay": (
        {
            "trip_updates": run(0, 6, trip_id="1")
            + run(6, 5, trip_id="2")
            + run(6, trip_id="3"),
            "trips": [trip(name, block_id="B") for name in "123"],
        },
        [("R", 2, 1, 2, 1)],
    ),
    "position_delay_asof": (
        {
            "vehicle_position": make_positions(-1, 300, 301),
            "trip_updates": [forecast(trip_delay=delay) for delay in (2, 3, None)],
        },
        [
            ("V", MORNING_EPOCH + offset, "T", 41.1, 16.8, *report)
            for offset, report in {
                -1: (None, None),
                300: (3, 300),
                301: (None, None),
            }.items()
        ],
    ),
    "vehicle_daily_distance": (
        {
            "vehicle_position": make_positions(0, 333)
            + make_positions(300, 634, latitude=41.11)
        },
        [("V", october(1), 4, 1, METRES_PER_DEGREE / 100_000, 300)],
    ),
    "stop_visits_from_gps": (
        {
            "vehicle_position": make_positions(0, 300, 601, 603, **STOPPED_AT_FIELDS)
            + make_positions(602)
        },
        [("V", epoch_to_utc(MORNING_EPOCH), "T", "S", 300, 2)]
        + [
            ("V", epoch_to_utc(MORNING_EPOCH + offset), "T", "S", 0, 1)
            for offset in (601, 603)
        ],
    ),
    "stop_location_audit": (
        {
            "vehicle_position": make_positions(0, 1, 2, **STOPPED_AT_FIELDS)
            + make_positions(3, 4, 5, latitude=41.2, **STOPPED_AT_FIELDS)
            + make_positions(6, **STOPPED_AT_FIELDS | {"stop_id": "new"}),
            "stops": [{"stop_id": "S", "stop_lat": 41.101, "stop_lon": 16.8}],
        },
        [
            ("S", 6, 41.1, 16.8, 111.195, "misplaced"),
            ("new", 1, 41.1, 16.8, None, "unlisted"),
        ],
    ),
    "peak_fleet": (
        {
            "vehicle_position": make_positions(0, 100)
            + make_positions(50, 60, trip_id="U")
            + make_positions(100, 200, vehicle_id="W")
            + make_positions(201, vehicle_id="X")
        },
        [(october(1), 3, 2, epoch_to_utc(MORNING_EPOCH + 100))],
    ),
    "slow_zone_clusters": (
        {
            "vehicle_position": [
                position(feed_timestamp=MORNING_EPOCH + 10 * cell + i, speed=speed)
                | {
                    "latitude": 41.1005 + cell / 1000,
                    "longitude": 16.8005 + cell / 1000,
                }
                for cell, speeds in enumerate(
                    [(1, 14.9, 15, 120), (1, 1, 1), (1, 1, 0)]
                )
                for i, speed in enumerate(speeds)
            ]
        },
        [(41100, 16800, 4, 2, 41100, 16800, 2), (41101, 16801, 3, 3, 41100, 16800, 2)],
    ),
    "otp_row_funnel": (
        {
            "trip_updates": run(0, None, 0) + run(0) + run(0, trip_id=None),
            "stop_times": STOP_TIMES[:1] * 3,
        },
        [(october(1), 5, 1, 1, 1, 1, 1, 2)],
    ),
    "feed_folder_inventory": (
        {
            "trip_updates": [
                forecast(feed_timestamp=ts, dt=october(1))
                for ts in (
                    MORNING_EPOCH,
                    MORNING_EPOCH,
                    MORNING_EPOCH - 1,
                    MIDNIGHT_EPOCH,
                    None,
                )
            ]
        },
        [("trip_updates", october(1), "10", 5, 3, 1, 1, 1)],
    ),
    "collection_windows": (
        {"vehicle_position": make_positions(0, 0, 300, 601)},
        [
            (
                "vehicle_position",
                epoch_to_utc(MORNING_EPOCH),
                epoch_to_utc(MORNING_EPOCH + 300),
                2,
                None,
            ),
            (
                "vehicle_position",
                epoch_to_utc(MORNING_EPOCH + 601),
                epoch_to_utc(MORNING_EPOCH + 601),
                1,
                301,
            ),
        ],
    ),
    "route_id_reconciliation": (
        {
            "trip_updates": run(0)
            + run(0, route_id="r")
            + run(0, route_id="?", trip_id=None),
            "vehicle_position": [position(route_id="r")],
            "routes": [{"route_id": "R"}],
            "trips": [trip(), trip(route_id="Z"), trip(route_id="Z")],
        },
        [("r", 2, 1, "R", 1), ("?", 1, 0, None, 0)],
    ),
    "quality_duplicate_keys": (
        {
            "trip_updates": [
                forecast(entity_id=None),
                forecast(entity_id=None, hour="11"),
            ],
            "stops": [
                {"stop_id": stop, "stop_name": n} for stop in ("S", None) for n in "AB"
            ],
        },
        [("trip_updates", None, MORNING_EPOCH, 2, 1), ("stops", "S", None, 2, 2)],
    ),
    "quality_range_violations": (
        {
            "trip_updates": run(-61, -60, 120, None),
            "vehicle_position": make_positions(0, speed=math.nan),
        },
        [
            ("trip_updates", "arrival_delay", "e1", "T", MORNING_EPOCH, -61.0, "low"),
            ("vehicle_position", "speed", "e1", "T", MORNING_EPOCH, math.nan, "high"),
        ],
    ),
    "retimed_timetable_export": (
        {
            "trip_updates": [
                row
                for day in range(1, 6)
                for row in make_run_along_stops("AB", -day, 7, day=day)
            ]
            + make_run_along_stops("ABC", -3, 7, 50, day=6),
            "stop_times": make_trip_stop_times(
                "T", A="0:02:00", B="23:55:00", C="24:01:00", D="soon"
            ),
        },
        [
            ("T", 0, "A", -3, "00:00:00", "00:00:00"),
            ("T", 1, "B", 7, "24:02:00", "24:02:00"),
            ("T", 2, "C", 0, "24:02:00", "24:02:00"),
            ("T", 3, "D", 0, None, None),
        ],
    ),
    "unknown_trip_matching": (
        {
            "trip_updates": make_run_along_stops("AB", 4, 9, trip_id="?")
            + make_run_along_stops("AB", 0, 0, trip_id="?", day=2),
            "stop_times": make_trip_stop_times("T", A="10:00:00", B="10:11:01")
            + make_trip_stop_times("U", A="9:59:00", B="10:11:00"),
            "trips": [trip(), trip("U"), trip("U")],
            **SINGLE_DAY_CALENDAR,
        },
        [("?", october(1), "U", 2), ("?", october(2), None, 0)],
    ),
    "earliest_arrival": (
        NETWORK_TABLES,
        [(HUB_STOP_ID, 21_600), ("A", 22_200), ("B", 90_000)],
    ),
    "fewest_boardings": (NETWORK_TABLES, [(HUB_STOP_ID, 0), ("A", 1), ("B", 2)]),
    "network_components": (
        NETWORK_TABLES,
        [
            *((stop, HUB_STOP_ID, 4) for stop in (HUB_STOP_ID, *"ABZ")),
            ("lone", "lone", 1),
        ],
    ),
    "stop_importance": (
        {"stop_times": make_trip_stop_times("T", A="", B="")},
        [("A", 20 / 57), ("B", 37 / 57)],
    ),
    "approx_speed_quantiles": (
        {
            "vehicle_position": [
                position(speed=speed) for speed in (0, 10, 50, 120, 121)
            ]
        },
        [("R", 10, 3, 10.0, 50.0, 120.0)],
    ),
    "approx_distinct_trips": (
        {
            "trip_updates": run(0, 0)
            + run(0, day=32)
            + run(0, day=32, trip_id="U", stop_id=None)
        },
        [("R", "2025-10", 2, 1, 1), ("R", "2025-11", 2, 2, 1), ("R", "all", 4, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_query(name):
        return discover_queries()[name](
            spark, write_lake(lakes_dir / name, **QUERY_CASES[name][0])
        ).collect()

    lakes_dir = tmp_path_factory.mktemp("lakes")
    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in names
        }


@pytest.mark.parametrize("name", QUERY_CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), QUERY_CASES[name][1])
