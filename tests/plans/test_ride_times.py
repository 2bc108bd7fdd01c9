"""Tests that rides are shuffled once and give the same results with or without skew handling."""

from contextlib import nullcontext

import pytest

from kerbtime.plans.operations.passengers import ride_times
from kerbtime.session import settings
from tests.support.comparison import assert_same_rows
from tests.support.executions import recorded
from tests.support.rows import MORNING_EPOCH, forecast, table
from tests.support.sessions import NO_BROADCAST_CONF, tiny_blocks


def run(trip, stops, interval_seconds, **overrides):
    """Build the forecasts for a trip with ``interval_seconds`` between consecutive stops."""
    arrivals = [
        {
            "stop_id": stop,
            "stop_sequence": sequence,
            "arrival_time": MORNING_EPOCH + sequence * interval_seconds,
        }
        for sequence, stop in enumerate(stops)
    ]
    return [forecast(trip_id=trip, **arrival | overrides) for arrival in arrivals]


def compute_links_with_executions(spark, forecasts):
    feed_df = table(spark, "trip_updates", forecasts)
    route_mapping_df = table(spark, "route_id_mapping")
    with settings(spark, NO_BROADCAST_CONF), recorded(spark) as executions:
        links = ride_times(feed_df, route_mapping_df).collect()
    return links, executions


def test_shuffles_each_ride_once(spark):
    links, executions = compute_links_with_executions(
        spark, run("T", [f"S{n}" for n in range(60)], 90)
    )
    n_rides = 60 * 59 // 2
    assert sum(link.rides for link in links) == n_rides
    assert executions.shuffled_rows < 1.2 * n_rides


def test_pre_aggregates_skewed_links_before_shuffle(spark, small_blocks):
    shuttle_forecasts = [
        row for trip in range(10) for row in run(f"T{trip}", "AB" * 30, 90)
    ]
    links, executions = compute_links_with_executions(spark, shuttle_forecasts)
    n_rides = 10 * 30 * 30
    assert sum(link.rides for link in links) == n_rides
    assert executions.shuffled_rows < n_rides / 3


@pytest.mark.parametrize(
    "blocks", [nullcontext, tiny_blocks], ids=["quiet hub", "busy hub"]
)
def test_duplicate_and_incomplete_rows_do_not_affect_results(spark, blocks):
    durations = [60] * 50 + [70] * 44 + [80] * 6
    hub_rows = [
        row
        for trip, duration in enumerate(durations)
        for row in run(f"T{trip}", "HA", duration)
    ]
    edge_case_rows = [
        *run("no route", ["H", "", None, "H"], 10, route_id=None),
        *run(None, "HA", 5),
        *run("no time", "HA", 5, feed_timestamp=None),
        *run("no arrival", "HA", 5, arrival_time=None),
        *run("skipped", "HA", 5, schedule_relationship=1),
        *run("standing", "HA", 0),
    ]
    with blocks():
        links, _ = compute_links_with_executions(spark, 2 * (hub_rows + edge_case_rows))
    expected = [
        ("R", "H", "A", 100, 60, 80, 20),
        (None, "H", "", 1, 10, 10, 0),
        (None, "", "H", 1, 20, 20, 0),
    ]
    assert_same_rows(links, expected)


def test_empty_feed_returns_no_rides(spark):
    assert compute_links_with_executions(spark, [])[0] == []
