"""Test that large feeds are split into small tasks, even if the session is configured for a single task."""

import pyarrow.parquet as pq
import pytest

from kerbtime.operators import task_sizes
from kerbtime.plans.operations import queries as operations
from kerbtime.plans.quality import queries as quality
from kerbtime.plans.warehouse import queries as warehouse
from kerbtime.session import settings
from tests.support.comparison import assert_same_rows
from tests.support.executions import recorded
from tests.support.rows import MORNING_EPOCH, forecast, position, write_lake

N_TRIPS, N_STOPS = 2000, 4
SINGLE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1GB",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def largest_task(spark, tmp_path, monkeypatch):
    """Return a function that measures the fraction of feed rows in a query's largest task.

    Size thresholds are lowered so that the test feed is treated as large.
    """
    forecasts = [
        forecast(
            trip_id=f"T{trip}",
            stop_id=f"S{trip % 200}-{stop}",
            stop_sequence=stop,
            arrival_time=MORNING_EPOCH + trip + stop * (60 + trip % 7),
        )
        for trip in range(N_TRIPS)
        for stop in range(N_STOPS)
    ]
    lake = write_lake(tmp_path, trip_updates=forecasts, trips=forecasts[::N_STOPS])
    feed_path = tmp_path / "trip_updates.parquet"
    pq.write_table(pq.read_table(feed_path), feed_path, row_group_size=200)
    target_bytes = feed_path.stat().st_size // max(
        2 * spark.sparkContext.defaultParallelism, 24
    )

    def measure_max_task_fraction(query):
        expected = query(spark, lake).collect()
        monkeypatch.setattr(task_sizes, "FILE_BYTES_PER_TASK", target_bytes)
        monkeypatch.setattr(task_sizes, "FILE_BYTES_PER_PARTITION", target_bytes)
        monkeypatch.setattr(task_sizes, "SHUFFLED_BYTES_PER_TASK", target_bytes // 2)
        with settings(spark, SINGLE_TASK_CONF), recorded(spark) as executions:
            query(spark, lake).write.parquet(str(tmp_path / "result"))
            assert {
                key: spark.conf.get(key) for key in SINGLE_TASK_CONF
            } == SINGLE_TASK_CONF
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "result")).collect(), expected
        )
        return max(executions.task_rows) / len(forecasts)

    return measure_max_task_fraction


def test_latest_forecast_selection_uses_small_tasks(largest_task):
    assert largest_task(warehouse.int_trip_updates) < 1 / 3


def test_ride_time_reliability_uses_small_tasks(largest_task):
    assert largest_task(operations.ride_time_reliability) < 1 / 3


def test_excess_wait_time_uses_small_tasks(largest_task):
    assert largest_task(operations.excess_wait_time) < 1 / 3


def test_duplicate_key_check_uses_small_tasks_despite_key_skew(largest_task):
    assert largest_task(quality.quality_duplicate_keys) < 1 / 3


@pytest.mark.parametrize("is_large", [False, True])
def test_null_key_and_duplicate_counts_are_independent_of_input_size(
    spark, tmp_path, monkeypatch, is_large
):
    null_keys = {"entity_id": None, "feed_timestamp": None}
    lake = write_lake(
        tmp_path,
        trip_updates=[
            forecast(**null_keys, stop_id=stop) for stop in (None, None, "", "S")
        ],
        vehicle_position=[position(), position(hour="11"), position(entity_id="")],
        stops=[{"stop_id": stop} for stop in (None, None, "", "")],
    )
    if is_large:
        monkeypatch.setattr(task_sizes, "FILE_BYTES_PER_PARTITION", 64)
    expected = [
        ("trip_updates", None, None, 4, 3),
        ("vehicle_position", "e1", MORNING_EPOCH, 2, 1),
        ("stops", "", None, 2, 1),
    ]
    assert_same_rows(quality.quality_duplicate_keys(spark, lake).collect(), expected)
