"""Tests comparing the graph algorithms with brute-force results on a small, dirty timetable."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from kerbtime.plans.network import journeys, structure
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.executions import recorded
from tests.support.rows import make_stop_time, table

ORIGIN, START = "s00", 6 * 3600


def clock(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def parse_time_to_seconds(text):
    match = re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", text or "")
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])


@pytest.fixture(scope="module")
def calls():
    """Return stop_times rows that cover edge cases.

    Includes cycles, duplicates, conflicting keys, nulls, decreasing times, a disconnected
    component and one very long trip.
    """
    rng = random.Random(11)
    rows = []
    for trip in range(65):
        first_stop = 100 if trip >= 60 else 3 * trip // 4
        arrival_seconds = START - 300 + 300 * trip
        for stop_index in range(80 if trip == 20 else 7):
            arrival_seconds += rng.choice([60, 60, 120, 120, 240, -300])
            row = make_stop_time(
                trip_id=f"t{trip}",
                stop_id=f"s{first_stop + rng.randrange(12):02}",
                stop_sequence=10 * stop_index + rng.choice([0, 0, 0, 0, 10]),
                arrival_time=clock(arrival_seconds),
                departure_time=rng.choices(
                    [clock(arrival_seconds + 20), "", "7:99:00"], [20, 1, 1]
                )[0],
            )
            rows.append(
                {name: None if rng.random() < 0.03 else v for name, v in row.items()}
            )
    origin_trip_rows = [
        make_stop_time(
            stop_id=f"s{stop_index:02}",
            stop_sequence=stop_index,
            arrival_time=time_str,
            departure_time=time_str,
        )
        for stop_index, time_str in enumerate(map(clock, range(START, START + 300, 30)))
    ]
    return [*origin_trip_rows, *rows, *rng.sample(rows, 20)]


def rides(stop_times):
    """Return every (boarding, alighting) pair of stop times within a trip, boarding first."""
    valid_rows = [
        row for row in stop_times if None not in map(row.get, make_stop_time())
    ]
    return [
        (boarding, alighting)
        for boarding, alighting in product(valid_rows, valid_rows)
        if boarding["trip_id"] == alighting["trip_id"]
        and boarding["stop_sequence"] < alighting["stop_sequence"]
    ]


def bellman_ford(initial_cost, edges, cost_fn):
    """Return the minimum cost of each reachable stop by relaxing all edges until convergence."""
    min_costs, changed = {ORIGIN: initial_cost}, True
    while changed:
        changed = False
        for boarding, alighting in edges:
            cost = (
                cost_fn(min_costs[boarding["stop_id"]], boarding, alighting)
                if boarding["stop_id"] in min_costs
                else None
            )
            if cost is not None and cost < min_costs.get(alighting["stop_id"], np.inf):
                min_costs[alighting["stop_id"]], changed = cost, True
    return min_costs


def test_min_boardings_match_bellman_ford(spark, calls):
    expected = bellman_ford(0, rides(calls), lambda boardings, *_: boardings + 1)
    assert max(expected.values()) > 4
    result_df = journeys.compute_min_boardings(
        table(spark, "stop_times", calls), ORIGIN
    )
    assert_same_rows(result_df.collect(), expected.items())


def test_earliest_arrivals_match_bellman_ford(spark, calls, small_blocks):
    def get_arrival_time(ready_time, boarding, alighting):
        times = (
            ready_time,
            parse_time_to_seconds(boarding["departure_time"]),
            parse_time_to_seconds(alighting["arrival_time"]),
        )
        return (
            times[2] if None not in times and times[0] <= times[1] <= times[2] else None
        )

    active_trip_ids = {row["trip_id"] for row in calls} - {"t3", "t9"}
    expected = bellman_ford(
        START,
        rides([row for row in calls if row["trip_id"] in active_trip_ids]),
        get_arrival_time,
    )
    assert len(expected) > 30
    trips_df = create_literal_df(
        spark, [(trip,) for trip in active_trip_ids] * 2, "trip_id string"
    )
    result_df = journeys.compute_earliest_arrivals(
        table(spark, "stop_times", calls), trips_df, ORIGIN, START
    )
    assert_same_rows(result_df.collect(), expected.items())


def test_origin_without_service_reaches_only_itself(spark):
    assert journeys.compute_min_boardings(
        table(spark, "stop_times"), ORIGIN
    ).collect() == [(ORIGIN, 0)]


def test_connected_components_handle_long_chains(spark, calls):
    chain = [
        make_stop_time(trip_id=f"c{n}", stop_id=f"c{n + step}")
        for n in range(600)
        for step in (0, 1)
    ]
    rows = [*calls, *chain, make_stop_time(trip_id=None, stop_id="unnamed trip")]
    component_by_stop = {row["stop_id"]: {row["stop_id"]} for row in rows} | {
        "never served": set()
    }
    stops_by_trip = defaultdict(set)
    for row in rows:
        if row["trip_id"] and row["stop_id"]:
            stops_by_trip[row["trip_id"]].add(row["stop_id"])
    for stops in stops_by_trip.values():
        merged_component = set().union(*(component_by_stop[stop] for stop in stops))
        component_by_stop.update(dict.fromkeys(merged_component, merged_component))
    expected = [
        (stop, min({stop, *component}), len({stop, *component}))
        for stop, component in component_by_stop.items()
        if stop
    ]
    stops_df = table(
        spark, "stops", [{"stop_id": stop} for stop in ("never served", ORIGIN, None)]
    )
    result_df = structure.find_connected_components(
        table(spark, "stop_times", rows), stops_df
    )
    assert_same_rows(result_df.collect(), expected)


def test_pagerank_matches_linear_system_solution(spark, calls, small_blocks):
    def dedup_sort_key(row):
        values = map(row.get, ("arrival_time", "departure_time", "stop_id"))
        return [(value is not None, value or "") for value in values]

    sorted_rows = sorted(calls, key=dedup_sort_key)
    stop_by_key = {
        (row["trip_id"], row["stop_sequence"]): row["stop_id"] for row in sorted_rows
    }
    valid_stop_times = sorted(
        (key, stop) for key, stop in stop_by_key.items() if None not in (*key, stop)
    )
    stops = sorted({stop for _, stop in valid_stop_times})
    weights = np.zeros((len(stops), len(stops)))
    for ((trip, _), source), ((next_trip, _), target) in pairwise(valid_stop_times):
        weights[stops.index(target), stops.index(source)] += trip == next_trip
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(stops)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(stops), 0.15 / len(stops)))

    actual = dict(
        structure.compute_pagerank(table(spark, "stop_times", calls)).collect()
    )
    assert actual == pytest.approx(dict(zip(stops, expected, strict=True)), rel=1e-8)


def test_unreachable_trips_are_not_reshuffled_on_every_iteration(spark):
    def make_trip_stop_times(trip_id, *stops):
        common_fields = {
            "trip_id": trip_id,
            "arrival_time": "7:00:00",
            "departure_time": "7:00:00",
        }
        return [
            make_stop_time(stop_id=stop, stop_sequence=n, **common_fields)
            for n, stop in enumerate(stops)
        ]

    chain = [
        row
        for step in range(3)
        for row in make_trip_stop_times(f"T{step}", f"s0{step}", f"s0{step + 1}")
    ]
    stop_times_df = table(
        spark,
        "stop_times",
        chain + make_trip_stop_times("far away", *map(str, range(500))),
    )
    with recorded(spark) as executions:
        result_df = journeys.compute_earliest_arrivals(
            stop_times_df, stop_times_df.select("trip_id"), ORIGIN, START
        )
    assert result_df.count() == 4 and 1000 < executions.shuffled_rows < 1200
