"""Tests for OTP mart aggregation, incremental loads and late-arriving data repair."""

import pytest

from kerbtime.plans.warehouse.mart import OtpMart, daily_otp, is_late_arriving
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    list_parquet_files,
    table,
)

ALIASES = [
    {"route_id_rt": "alias", "route_id_static": "R"},
    {"route_id_rt": "older alias", "route_id_static": "alias"},
]


def collect_mart_rows(spark, forecasts, stop_times):
    sources = {
        "trip_updates": forecasts,
        "stop_times": stop_times,
        "route_id_mapping": ALIASES,
    }
    return daily_otp(*(table(spark, *source) for source in sources.items())).collect()


def make_forecast_on_day(day, **overrides):
    return forecast(feed_timestamp=MORNING_EPOCH + (day - 1) * DAY, **overrides)


@pytest.fixture
def mart(spark, tmp_path):
    stop_times_df = table(
        spark, "stop_times", [make_stop_time(), make_stop_time(stop_id="other")]
    )
    return OtpMart(
        str(tmp_path / "mart"), stop_times_df, table(spark, "route_id_mapping")
    )


def totals(mart):
    return {row.dt.day: row.total_observations for row in mart.table.read().collect()}


def test_on_time_is_from_one_minute_early_to_five_late(spark):
    delays = [-2, -1, 5, 6, 500, None]
    forecasts = [
        forecast(stop_sequence=n, arrival_delay=delay) for n, delay in enumerate(delays)
    ]
    stop_times = [make_stop_time(stop_sequence=n) for n in range(len(delays))]
    assert collect_mart_rows(spark, forecasts, stop_times) == [
        (october(1), "R", 5, 2, 40.0)
    ]


def test_uses_latest_forecast_even_if_its_delay_is_null(spark):
    forecasts = [
        forecast(feed_timestamp=MORNING_EPOCH + 30, arrival_delay=9, entity_id="e1"),
        forecast(feed_timestamp=MORNING_EPOCH + 30, arrival_delay=0, entity_id="e0"),
        forecast(arrival_delay=0, entity_id="e2"),
        forecast(stop_id="void", arrival_delay=2),
        forecast(stop_id="void", feed_timestamp=MORNING_EPOCH + 30, arrival_delay=None),
    ]
    stop_times = [make_stop_time(), make_stop_time(stop_id="void")]
    assert collect_mart_rows(spark, forecasts, stop_times) == [
        (october(1), "R", 1, 0, 0.0)
    ]


def test_counts_duplicate_stop_times_and_excludes_unmatched_or_null_keys(spark):
    forecasts = [forecast(), forecast(), forecast(stop_id="s"), forecast(trip_id=None)]
    stop_times = [make_stop_time(), make_stop_time(), make_stop_time(trip_id=None)]
    assert collect_mart_rows(spark, forecasts, stop_times) == [
        (october(1), "R", 2, 2, 100.0)
    ]


def test_groups_by_utc_snapshot_date_and_applies_route_mapping_once(spark):
    just_before_midnight = MORNING_EPOCH + 16 * 3600 - 1
    forecasts = [
        forecast(feed_timestamp=just_before_midnight, dt=october(2), route_id="alias"),
        forecast(feed_timestamp=just_before_midnight + 1, route_id="older alias"),
        forecast(feed_timestamp=None, route_id=None),
    ]
    actual = [
        row[:2] for row in collect_mart_rows(spark, forecasts, [make_stop_time()])
    ]
    assert_same_rows(actual, [(october(1), "R"), (october(2), "alias"), (None, None)])


def test_extend_adds_only_days_after_high_water_mark(spark, mart, tmp_path):
    mart.extend(table(spark, "trip_updates"))
    assert mart.high_water_mark() is None
    mart.extend(table(spark, "trip_updates", [make_forecast_on_day(2)]))
    files_before = list_parquet_files(tmp_path / "mart")
    full_feed_df = table(
        spark,
        "trip_updates",
        [
            make_forecast_on_day(1),
            make_forecast_on_day(2),
            make_forecast_on_day(2, stop_id="other"),
            make_forecast_on_day(3),
        ],
    )
    for _ in range(2):
        mart.extend(full_feed_df)
        assert (totals(mart), mart.high_water_mark()) == ({2: 1, 3: 1}, october(3))
    assert files_before < list_parquet_files(tmp_path / "mart")

    mart.extend(full_feed_df, redo_days=2)
    assert totals(mart) == {2: 2, 3: 1}


def test_drift_reports_rows_skipped_by_extend_without_modifying_mart(spark, mart):
    mart.extend(table(spark, "trip_updates", [make_forecast_on_day(2)]))
    full_feed_df = table(
        spark,
        "trip_updates",
        [
            make_forecast_on_day(1, route_id=None),
            make_forecast_on_day(2),
            make_forecast_on_day(3),
        ],
    )
    mart.extend(full_feed_df)
    assert mart.drift(full_feed_df).collect() == [(october(1), None, 0, 1, 0, 1)]
    assert totals(mart) == {2: 1, 3: 1}


def test_rebuild_drops_partitions_missing_from_source(spark, mart):
    mart.rebuild(
        table(spark, "trip_updates", [make_forecast_on_day(1), make_forecast_on_day(2)])
    )
    mart.rebuild(table(spark, "trip_updates", [make_forecast_on_day(1)]))
    assert totals(mart) == {1: 1}


def test_repair_rewrites_or_empties_only_partitions_with_late_arriving_rows(
    spark, mart, tmp_path
):
    late_rows = [
        make_forecast_on_day(2, stop_id="other", arrival_delay=9, dt=october(4)),
        forecast(
            feed_timestamp=MORNING_EPOCH + 2 * DAY + 30,
            arrival_delay=None,
            dt=october(5),
        ),
    ]
    feed_df = table(
        spark,
        "trip_updates",
        [
            make_forecast_on_day(1),
            make_forecast_on_day(2),
            make_forecast_on_day(3),
            *late_rows,
        ],
    )
    mart.rebuild(feed_df.where(~is_late_arriving()))
    unaffected_files = list_parquet_files(tmp_path / "mart" / "dt=2025-10-01")

    corrections = [(october(2), "R", 1, 2, 1, 1), (october(3), "R", 1, 0, 1, 0)]
    assert mart.repair(feed_df, since=october(6)).isEmpty()
    assert_same_rows(mart.repair(feed_df).collect(), corrections)
    assert (totals(mart), mart.high_water_mark()) == ({1: 1, 2: 2}, october(2))
    assert unaffected_files < list_parquet_files(tmp_path / "mart")
    assert mart.repair(feed_df).isEmpty()
