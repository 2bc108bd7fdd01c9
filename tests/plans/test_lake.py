"""Test that incremental runs on an ingested lake prune partitions without missing any rows."""

from datetime import date

import pytest

from kerbtime.plans.ingest.feeds import overwrite_months
from kerbtime.plans.warehouse.build import build_warehouse, get_mart_path
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.sources.tables import Tables
from tests.support.executions import recorded
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    table,
)

FEED = "trip_updates"
DECEMBER = date(2025, 12, 1)


@pytest.fixture
def mart(spark, tmp_path):
    otp_mart = OtpMart(
        get_mart_path(f"{tmp_path}/warehouse"),
        table(spark, "stop_times", [make_stop_time()]),
    )
    otp_mart.rebuild(table(spark, FEED, [forecast()]))
    return otp_mart


@pytest.fixture
def history(spark, tmp_path):
    """Return a feed history with the row already in the mart and two out-of-order rows.

    One has an ingestion date two months after its event time, the other two months before.
    """
    rows = [
        forecast(),
        forecast(feed_timestamp=MORNING_EPOCH + 30, arrival_delay=9, dt=DECEMBER),
        forecast(feed_timestamp=MORNING_EPOCH + 61 * DAY, dt=october(1)),
    ]
    lake = Tables(spark, str(tmp_path / "lake"))
    overwrite_months(lake, FEED, table(spark, FEED, rows))
    return lake.history(FEED)


def read_on_time_counts(mart):
    return dict(mart.table.read().select("dt", "on_time_count").collect())


def test_extend_prunes_partitions_by_snapshot_date(spark, mart, history):
    with recorded(spark) as executions:
        mart.extend(history)
    assert {
        ">= 2025-10-02" in predicate for predicate in executions.partition_filters(FEED)
    } == {True}
    assert read_on_time_counts(mart) == {october(1): 1, DECEMBER: 1}


def test_repair_prunes_partitions_by_ingestion_month_then_affected_dates(
    spark, mart, history
):
    with recorded(spark) as executions:
        mart.repair(history, since=DECEMBER)
    first_filter, *_, last_filter = partition_filters = executions.partition_filters(
        FEED
    )
    assert (
        all(partition_filters)
        and ">= 2025-12" in first_filter
        and "2025-10-01" in last_filter
    )
    assert read_on_time_counts(mart) == {october(1): 0}


def test_build_with_check_since_prunes_partitions_and_deduplicates_once(
    spark, mart, history, tmp_path
):
    sources = {
        name: table(spark, name) for name in ("vehicle_position", "routes", "stops")
    }
    sources |= {
        FEED: history,
        "stop_times": table(spark, "stop_times", [make_stop_time()]),
    }
    with recorded(spark) as executions:
        results = build_warehouse(
            spark, sources, f"{tmp_path}/warehouse", check_since=DECEMBER
        )
    assert {
        ">= 2025-12" in predicate for predicate in executions.partition_filters(FEED)
    } == {True}
    assert (
        sum("partial_max(struct(feed_timestamp" in plan for plan in executions.plans)
        == 1
    )
    assert results[0] == ("stg_trip_updates", "passed", 2)
    assert read_on_time_counts(mart) == {october(1): 1, DECEMBER: 1}
