"""Test that streaming jobs include late data and replay batches idempotently after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from kerbtime.operators import sizes
from kerbtime.session import settings
from kerbtime.sinks.folders import list_child_names
from kerbtime.sinks.scratch import get_shared_root
from kerbtime.streaming.late_positions import LatePositions
from kerbtime.streaming.monitors import DelayWindows, FleetBoard, LiveMart
from kerbtime.streaming.spells import DelayAlerts, DutySessions
from tests.support.comparison import assert_same_rows
from tests.support.executions import recorded
from tests.support.rows import (
    DAY,
    MIDNIGHT_EPOCH,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    position,
    table,
    epoch_to_utc,
)
from tests.support.sessions import NO_BROADCAST_CONF


def process_batch(job, **rows_by_feed):
    """Append rows to each feed's input directory and run the job on all available data."""
    streams = []
    for feed, rows in rows_by_feed.items():
        batch_df = table(job.spark, feed, rows)
        input_dir = f"{job.folder}/inbox/{feed}"
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        streams.append(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))
    job.catch_up(*streams)


def process_and_read(job, **rows_by_feed):
    """Process a batch and return the job's result rows."""
    process_batch(job, **rows_by_feed)
    return job.result().collect()


def process_and_read_with_crash(job, **rows_by_feed):
    """Crash between writing a batch and committing its checkpoint, then rerun and return the result."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "store", store_and_crash)
        process_and_read(job, **rows_by_feed)
    return process_and_read(job, **dict.fromkeys(rows_by_feed, []))


def test_newer_forecast_updates_mart_and_can_retract_a_day(spark, tmp_path):
    lookup_dfs = table(spark, "stop_times", [make_stop_time()]), table(
        spark, "route_id_mapping"
    )
    job = LiveMart(spark, str(tmp_path), *lookup_dfs)
    initial_rows = [forecast(), forecast(feed_timestamp=MORNING_EPOCH + DAY)]
    assert len(process_and_read(job, trip_updates=initial_rows)) == 2
    updated_rows = [
        forecast(feed_timestamp=MORNING_EPOCH + 30, route_id="other", arrival_delay=8),
        forecast(feed_timestamp=MORNING_EPOCH + DAY + 30, arrival_delay=None),
    ]
    expected = [(october(1), "other", 1, 0, 0.0)]
    assert process_and_read_with_crash(job, trip_updates=updated_rows) == expected
    assert process_and_read(job, trip_updates=initial_rows) == expected


def test_late_forecast_updates_its_event_time_windows(spark, tmp_path):
    job = DelayWindows(spark, str(tmp_path), table(spark, "route_id_mapping"))
    process_and_read(
        job,
        trip_updates=[forecast(), forecast(feed_timestamp=MORNING_EPOCH + 40 * DAY)],
    )
    late_rows = [
        forecast(feed_timestamp=MORNING_EPOCH + 299, arrival_delay=7),
        forecast(arrival_delay=121),
    ]
    actual = process_and_read_with_crash(job, trip_updates=late_rows)
    expected = [
        ("R", epoch_to_utc(MORNING_EPOCH - offset), 2, 1, 3.5, 7)
        for offset in (0, 300, 600)
    ]
    assert_same_rows([row for row in actual if row.window_start.month == 10], expected)
    assert len(actual) == 6


def test_closed_window_keeps_aggregates_and_ignores_late_rows(spark, tmp_path):
    job = DelayWindows(
        spark, str(tmp_path), table(spark, "route_id_mapping"), close_after="7 days"
    )
    rows = [forecast(), forecast(feed_timestamp=MORNING_EPOCH + 40 * DAY)]
    process_and_read(job, trip_updates=rows)
    actual = process_and_read(job, trip_updates=rows)
    assert {(row.window_start.month, row.forecasts) for row in actual} == {
        (10, 1),
        (11, 2),
    }


def test_keeps_latest_valid_position_per_vehicle(spark, tmp_path):
    stops_df = table(
        spark, "stops", [{"stop_id": "S", "stop_name": name} for name in "AB"]
    )
    job = FleetBoard(spark, str(tmp_path), table(spark, "route_id_mapping"), stops_df)
    process_and_read(
        job, vehicle_position=[position(stop_id="S"), position(vehicle_id="W")]
    )
    second_batch = [
        position(feed_timestamp=MORNING_EPOCH - 30),
        position(feed_timestamp=MORNING_EPOCH + 30, latitude=0.0),
        position(feed_timestamp=MORNING_EPOCH + 30, vehicle_id="W"),
    ]
    result_rows = process_and_read_with_crash(job, vehicle_position=second_batch)
    actual = [(row.vehicle_id, row.feed_at, row.stop_name) for row in result_rows]
    assert_same_rows(
        actual,
        [
            ("V", epoch_to_utc(MORNING_EPOCH), "B"),
            ("W", epoch_to_utc(MORNING_EPOCH + 30), None),
        ],
    )


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path):
    job = DutySessions(spark, str(tmp_path))
    initial_rows = [
        position(feed_timestamp=MIDNIGHT_EPOCH + offset) for offset in (-700, 500, 500)
    ]
    assert len(process_and_read(job, vehicle_position=initial_rows)) == 2
    late_row = position(feed_timestamp=MIDNIGHT_EPOCH - 100, trip_id="U")
    actual = process_and_read_with_crash(job, vehicle_position=[late_row])
    assert actual == [
        (
            "V",
            epoch_to_utc(MIDNIGHT_EPOCH - 700),
            epoch_to_utc(MIDNIGHT_EPOCH + 500),
            3,
            2,
        )
    ]


def test_new_row_extends_multi_day_session_without_truncating_it(spark, tmp_path):
    job = DutySessions(spark, str(tmp_path))
    *earlier_rows, last_row = (
        position(feed_timestamp=MORNING_EPOCH + offset)
        for offset in range(0, 9 * DAY, 600)
    )
    process_and_read(job, vehicle_position=earlier_rows)
    actual = process_and_read(job, vehicle_position=[last_row])
    assert actual == [
        (
            "V",
            epoch_to_utc(MORNING_EPOCH),
            epoch_to_utc(last_row["feed_timestamp"]),
            len(earlier_rows) + 1,
            1,
        )
    ]


def test_late_report_can_retract_an_alert_and_raise_another(spark, tmp_path):
    def make_reports(delay, *offsets):
        return [
            forecast(feed_timestamp=MIDNIGHT_EPOCH + offset, trip_delay=delay)
            for offset in offsets
        ]

    def make_alert(first_offset, third_offset, last_offset, *metrics):
        return (
            "T",
            *(
                epoch_to_utc(MIDNIGHT_EPOCH + offset)
                for offset in (first_offset, third_offset, last_offset)
            ),
            *metrics,
        )

    job = DelayAlerts(spark, str(tmp_path))
    assert process_and_read(job, trip_updates=make_reports(6, -60, 0, 60)) == [
        make_alert(-60, 60, 60, 3, 6)
    ]
    assert process_and_read_with_crash(job, trip_updates=make_reports(5, -30)) == []
    assert process_and_read(job, trip_updates=make_reports(9, 60, 660, 690, 1291)) == [
        make_alert(0, 660, 690, 4, 9)
    ]


def test_join_is_independent_of_feed_arrival_order(spark, tmp_path):
    job = LatePositions(spark, str(tmp_path))
    reports = [
        forecast(feed_timestamp=ts, trip_delay=6)
        for ts in (MORNING_EPOCH, MIDNIGHT_EPOCH - 5)
    ]
    positions = [
        position(feed_timestamp=ts)
        for ts in (MORNING_EPOCH - 45, MIDNIGHT_EPOCH + 40, MORNING_EPOCH + 46)
    ]
    assert (
        process_and_read(job, trip_updates=reports[:1], vehicle_position=positions[1:])
        == []
    )
    actual = process_and_read_with_crash(
        job, trip_updates=reports, vehicle_position=positions
    )
    pairs = [(row.report_timestamp, row.position_timestamp) for row in actual]
    assert_same_rows(
        pairs,
        [
            (MORNING_EPOCH, MORNING_EPOCH - 45),
            (MIDNIGHT_EPOCH - 5, MIDNIGHT_EPOCH + 40),
        ],
    )


def test_large_batch_is_joined_in_one_pass(spark, tmp_path, monkeypatch):
    def make_batch(start_ts):
        event_keys = [
            {"trip_id": f"T{i}", "feed_timestamp": start_ts + i} for i in range(200)
        ]
        return {
            "trip_updates": [forecast(**key, trip_delay=9) for key in event_keys],
            "vehicle_position": [position(**key) for key in event_keys],
        }

    monkeypatch.setattr(sizes, "SMALL_BYTES", 0)
    job = LatePositions(spark, str(tmp_path))
    n_events = 400
    process_batch(job, **make_batch(MORNING_EPOCH))
    with settings(spark, NO_BROADCAST_CONF), recorded(spark) as metrics:
        process_batch(job, **make_batch(MORNING_EPOCH + 3600))
    assert job.result().count() == n_events
    assert metrics.scanned_rows <= 4 * n_events
    assert max(plan.count("Sort [dt#") for plan in metrics.plans) == 1


@pytest.mark.parametrize("small_bytes", [0, sizes.SMALL_BYTES], ids=["large", "small"])
def test_join_deduplicates_events_and_handles_nulls(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(sizes, "SMALL_BYTES", small_bytes)
    job = LatePositions(spark, str(tmp_path))
    edge_cases = [{}, {}, {"trip_id": ""}, {"trip_id": None}, {"feed_timestamp": None}]
    reports = [forecast(**values, trip_delay=6) for values in edge_cases] + [
        forecast(trip_delay=None)
    ]
    positions = [position(**values, vehicle_id=None) for values in edge_cases] + [
        position(latitude=None)
    ]
    expected_initial = [
        (trip_id, MORNING_EPOCH, 6, MORNING_EPOCH, None, 41.1, 16.8)
        for trip_id in ("T", "")
    ]
    for _ in range(2):
        assert_same_rows(
            process_and_read(job, trip_updates=reports, vehicle_position=positions),
            expected_initial,
        )

    actual = process_and_read_with_crash(
        job,
        trip_updates=[*reports, forecast(trip_delay=7)],
        vehicle_position=[*positions, position()],
    )
    new_pairs = [(6, "V"), (7, "V"), (7, None)]
    expected_new = [
        ("T", MORNING_EPOCH, delay, MORNING_EPOCH, vehicle_id, 41.1, 16.8)
        for delay, vehicle_id in new_pairs
    ]
    assert_same_rows(actual, expected_initial + expected_new)


@pytest.mark.parametrize("kind", [LiveMart, LatePositions, DutySessions, DelayAlerts])
def test_single_row_batch_shuffles_only_its_key_and_cleans_up_scratch_tables(
    spark, tmp_path, kind
):
    def make_batch(key, *timestamps):
        rows_by_feed = {"trip_updates": [], "vehicle_position": []}
        for seq, ts in enumerate(timestamps):
            common_fields = {"trip_id": key, "feed_timestamp": ts}
            rows_by_feed["trip_updates"] += [
                forecast(**common_fields, trip_delay=9, stop_sequence=seq)
            ]
            position_row = position(
                **common_fields, vehicle_id=key, vehicle_timestamp=ts
            )
            rows_by_feed["vehicle_position"] += [position_row]
        return {feed: rows_by_feed[feed] for feed in kind.streams}

    hot_key_timestamps = range(MORNING_EPOCH - 2 * DAY, MORNING_EPOCH + DAY, 120)
    stop_times = [
        make_stop_time(trip_id=key, stop_sequence=n)
        for key in "T?"
        for n in range(len(hot_key_timestamps))
    ]
    lookups = {"stop_times": stop_times, "route_id_mapping": []}
    job = kind(
        spark,
        str(tmp_path),
        *(table(spark, name, lookups[name]) for name in kind.lookups),
    )
    target_rows = make_batch("T", MORNING_EPOCH - 60, MORNING_EPOCH - 30)
    hot_key_rows = make_batch("?", *hot_key_timestamps)
    scratch_dirs_before = list_child_names(spark, get_shared_root(spark), "*")
    process_batch(
        job, **{feed: target_rows[feed] + hot_key_rows[feed] for feed in kind.streams}
    )
    with settings(spark, NO_BROADCAST_CONF), recorded(spark) as metrics:
        process_batch(job, **make_batch("T", MORNING_EPOCH))
    assert 0 < metrics.shuffled_rows < 100
    assert list_child_names(spark, get_shared_root(spark), "*") == scratch_dirs_before
