"""Test that approximate aggregates stay within their stated error bounds."""

import math
import random
from collections import defaultdict

from pyspark.sql.functions import rand

from kerbtime.plans.fleet.speeds import compute_speed_quantiles
from kerbtime.plans.punctuality.estimates import (
    DistinctCountSketches,
    estimate_otp_from_sample,
)
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    position,
    table,
    epoch_to_utc,
)

ALIASES = [{"route_id_rt": "alias", "route_id_static": "R"}]


def test_sampling_is_by_stop_visit_and_independent_of_row_order(spark):
    visits = [{"trip_id": f"T{n // 20}", "stop_sequence": n % 20} for n in range(6000)]
    superseded_rows = [forecast(**visit, arrival_delay=0) for visit in visits]
    latest_rows = [
        forecast(
            **visit,
            feed_timestamp=MORNING_EPOCH + 30,
            arrival_delay=9 if n % 10 < 7 else 0,
        )
        for n, visit in enumerate(visits)
    ]
    invalid_rows = [forecast(**visit, feed_timestamp=None) for visit in visits[:500]]
    invalid_rows += [
        forecast(**visit, feed_timestamp=MORNING_EPOCH + DAY, route_id=None)
        for visit in visits[:99]
    ]
    updates_df = table(
        spark, "trip_updates", superseded_rows + latest_rows + invalid_rows
    )
    stop_times = [make_stop_time(**visit) for visit in visits]
    lookup_dfs = table(spark, "stop_times", stop_times), table(
        spark, "route_id_mapping"
    )

    (estimate,) = estimate_otp_from_sample(updates_df, *lookup_dfs).collect()
    assert abs(estimate.sampled_observations - 600) <= 5 * math.sqrt(600)
    assert abs(estimate.otp_estimate - 30) <= 250 / math.sqrt(
        estimate.sampled_observations
    )
    assert estimate_otp_from_sample(
        updates_df.orderBy(rand(1)), *lookup_dfs
    ).collect() == [estimate]


def test_merged_daily_sketches_approximate_distinct_counts_per_period(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        forecast(
            feed_timestamp=MORNING_EPOCH + rng.randrange(45) * DAY,
            route_id=rng.choice(["R", "R", "alias", None]),
            trip_id=rng.choice([None, *[f"T{rng.randrange(9000)}"] * 9]),
            stop_id=f"S{rng.randrange(7)}",
        )
        for _ in range(15_000)
    ]
    rows += [*rows[:3000], forecast(route_id="no ids", trip_id=None, stop_id=None)]
    rows_by_group = defaultdict(list)
    for row in rows:
        route = "R" if row["route_id"] == "alias" else row["route_id"]
        for period in (f"{epoch_to_utc(row['feed_timestamp']):%Y-%m}", "all"):
            rows_by_group[route, period].append(row)

    sketches = DistinctCountSketches(spark, str(tmp_path))
    updates_df = table(spark, "trip_updates", [*rows, forecast(feed_timestamp=None)])
    for _ in range(2):
        sketches.store(updates_df, table(spark, "route_id_mapping", ALIASES))
    results = {tuple(row[:2]): row[2:] for row in sketches.by_period().collect()}
    assert results.keys() == rows_by_group.keys()
    for group, (row_count, *estimates) in results.items():
        assert row_count == len(rows_by_group[group])
        for estimate, column in zip(estimates, ("trip_id", "stop_id"), strict=True):
            exact_count = len({row[column] for row in rows_by_group[group]} - {None})
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_speed_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(4)
    speeds = {"R": [rng.uniform(1, 120) for _ in range(12_000)], None: [120.0]}
    rows = [
        position(route_id=route, speed=v)
        for route, values in speeds.items()
        for v in values
    ]
    rows += [
        position(speed=speed) for speed in (0.0, -1.0, 121.0, math.nan, None)
    ] * 300
    rows += [position(feed_timestamp=None)]
    positions_df = table(spark, "vehicle_position", rows)
    result_df = compute_speed_quantiles(positions_df, table(spark, "route_id_mapping"))
    stats_by_route = {route: stats for route, *stats in result_df.collect()}
    assert stats_by_route.keys() == speeds.keys()
    for route, (local_hour, reading_count, *quantiles) in stats_by_route.items():
        assert (local_hour, reading_count) == (10, len(speeds[route]))
        for probability, value in zip((0.15, 0.5, 0.85), quantiles, strict=True):
            assert value in speeds[route]
            assert (
                sum(speed < value for speed in speeds[route]) / reading_count
                <= probability + 0.002
            )
            assert (
                sum(speed <= value for speed in speeds[route]) / reading_count
                >= probability - 0.002
            )
