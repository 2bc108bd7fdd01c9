"""Tests for GPS map matching, using a simulated bus with known stop passing times."""

import math
import random

import pytest

from kerbtime.functions.geo import MAP_SCALE_X, MAP_SCALE_Y
from kerbtime.plans.fleet import matching
from kerbtime.session import settings
from tests.support.executions import recorded
from tests.support.rows import (
    MORNING_EPOCH,
    make_stop_time,
    position,
    table,
    epoch_to_utc,
)
from tests.support.sessions import NO_BROADCAST_CONF

# The bus drives 2 km east and back along the same street, at a steady 10 m/s.
HALF_WAY = 2000
METRES_PER_SECOND = 10
LATE_SECONDS = 120
STOP_DISTANCES_METRES = [0, 700, 1400, 2600, 3300, 4000]


def place(metres, north_offset=0.0):
    east_offset = min(metres, 2 * HALF_WAY - metres)
    return 41.1 + north_offset / MAP_SCALE_Y, 16.8 + east_offset / MAP_SCALE_X


def stop_id_at(metres):
    return f"S{min(metres, 2 * HALF_WAY - metres)}"


def make_gps_fix(metres, noise=0.0, **overrides):
    latitude, longitude = place(metres, noise)
    next_stop_sequence = next(
        (n for n, distance in enumerate(STOP_DISTANCES_METRES) if distance >= metres),
        None,
    )
    row = {
        "latitude": latitude,
        "longitude": longitude,
        "current_stop_sequence": next_stop_sequence,
    }
    timestamp = MORNING_EPOCH + LATE_SECONDS + metres // METRES_PER_SECOND
    return position(feed_timestamp=timestamp, **(row | overrides))


def passings(spark, gps_fixes):
    shape_points = [
        dict(zip(["shape_pt_lat", "shape_pt_lon"], place(metres), strict=True))
        | {"shape_id": "P", "shape_pt_sequence": metres}
        for metres in range(0, 2 * HALF_WAY + 1, 100)
    ]
    stops = [
        {
            "stop_id": stop_id_at(metres),
            "stop_lat": place(metres)[0],
            "stop_lon": place(metres)[1],
        }
        for metres in STOP_DISTANCES_METRES
    ]
    stop_times = [
        make_stop_time(
            stop_id=stop_id_at(metres),
            stop_sequence=sequence,
            arrival_time="10:{:02}:{:02}".format(
                *divmod(metres // METRES_PER_SECOND, 60)
            ),
        )
        for sequence, metres in enumerate(STOP_DISTANCES_METRES)
    ]
    trips_df = table(
        spark, "trips", [{"trip_id": "T", "shape_id": "P"}, {"trip_id": "no shape"}]
    )
    polylines_df = matching.build_route_polylines(
        table(spark, "shapes", shape_points[::-1] + shape_points[:5])
    )
    projected_stops_df = matching.project_stop_times_onto_shapes(
        table(spark, "stop_times", stop_times + stop_times[:2]),
        trips_df,
        table(spark, "stops", stops),
        polylines_df,
    )
    passings_df = matching.stop_passings(
        table(spark, "vehicle_position", gps_fixes),
        trips_df,
        projected_stops_df,
        polylines_df,
    )
    return {row.stop_sequence: row for row in passings_df.collect()}


def test_distinguishes_travel_directions_despite_noise_and_invalid_fixes(spark):
    rng = random.Random(1)
    gps_fixes = [
        make_gps_fix(metres, rng.gauss(0, 8))
        for metres in range(0, 2 * HALF_WAY + 1, 250)
    ]
    invalid_fixes = [
        make_gps_fix(900, noise=800),
        make_gps_fix(1100, latitude=0.0, longitude=0.0),
        make_gps_fix(1200, latitude=math.nan),
        make_gps_fix(1300, vehicle_id=None),
        make_gps_fix(1600, vehicle_id="W", trip_id="no shape"),
    ]
    actual = passings(spark, gps_fixes + gps_fixes[:3] + invalid_fixes)
    assert sorted(actual) == [1, 2, 3, 4, 5]
    for sequence, row in actual.items():
        assert row.progress_metres == pytest.approx(
            STOP_DISTANCES_METRES[sequence], abs=1
        )
        assert row.scheduled_at == epoch_to_utc(
            MORNING_EPOCH + STOP_DISTANCES_METRES[sequence] // METRES_PER_SECOND
        )
        assert row.gps_delay_seconds == pytest.approx(LATE_SECONDS, abs=2)


def test_does_not_interpolate_across_long_gps_gaps(spark):
    assert sorted(
        passings(
            spark,
            [
                make_gps_fix(500),
                make_gps_fix(750),
                make_gps_fix(3900),
                make_gps_fix(4000),
            ],
        )
    ) == [1, 5]


def test_shuffles_each_fix_at_most_five_times_without_broadcast_joins(spark):
    vehicle_ids = [f"V{n}" for n in range(10)]
    gps_fixes = [
        make_gps_fix(metres, vehicle_id=vehicle_id)
        for vehicle_id in vehicle_ids
        for metres in range(0, 4001, 10)
    ]
    with settings(spark, NO_BROADCAST_CONF), recorded(spark) as executions:
        assert sorted(passings(spark, gps_fixes)) == [1, 2, 3, 4, 5]
    assert executions.shuffled_rows < 6 * len(gps_fixes)
