"""Check that the core jobs prune scans, minimise shuffles and broadcast only small tables."""

import re

import pytest
from pyspark.sql.functions import col

from kerbtime.plans.dashboard import tiles
from kerbtime.plans.warehouse.mart import OtpMart, daily_otp
from kerbtime.plans.warehouse.models import OTP_MART, STAGED_TRIP_UPDATES
from kerbtime.session import settings
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sources.tables import Tables
from tests.support.rows import october
from tests.support.sessions import NO_BROADCAST_CONF, get_physical_plan


@pytest.fixture
def tables(spark, samples):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield Tables(spark, str(samples / "sf0.001"))


@pytest.fixture
def mart(tables, tmp_path):
    otp_mart = OtpMart(str(tmp_path), tables["stop_times"], tables["route_id_mapping"])
    otp_mart.rebuild(tables["trip_updates"].where(col("dt") <= october(20)))
    return otp_mart


def find_table_scan(plan, table):
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and table in line
    ]
    return scan


def test_staging_never_shuffles(tables):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        STAGED_TRIP_UPDATES.rows(tables)
    )


def test_mart_prunes_feed_columns_and_partially_aggregates_before_shuffle(tables):
    plan = get_physical_plan(OTP_MART.rows(tables))
    read_schema = find_table_scan(plan, "trip_updates").partition("ReadSchema")[2]
    assert len(re.findall(r"\w+:\w+", read_schema)) == 7
    assert "partial_max" in plan and "Window" not in plan
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastExchange"),
    ) == (4, 1)


def test_incremental_mart_load_pushes_down_watermark_filter(tables, mart, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda _, rows, covering: written_dfs.append(rows),
    )
    mart.extend(tables["trip_updates"])
    assert "GreaterThanOrEqual(feed_timestamp" in find_table_scan(
        get_physical_plan(*written_dfs), "trip_updates"
    )


def test_date_range_prunes_mart_partitions(tables, mart):
    dashboard_df = tiles.dataset(mart.table.read(), tables["routes"])
    date_range = tiles.DateRange(october(5), october(9))
    for tile_df in (
        tiles.get_route_trend(dashboard_df, "064", date_range),
        tiles.rank_worst_routes(dashboard_df, date_range),
        tiles.compute_kpis(dashboard_df, {"chosen": date_range}),
    ):
        partition_filters = find_table_scan(
            get_physical_plan(tile_df), "total_observations"
        ).partition("PartitionFilters")[2]
        assert (
            ">= 2025-10-05" in partition_filters
            and "<= 2025-10-09" in partition_filters
        )


def test_large_route_mapping_is_not_broadcast(spark, tables):
    id_col = col("id").cast("string")
    large_mapping_df = spark.range(10**7).select(
        id_col.alias("route_id_rt"), id_col.alias("route_id_static")
    )
    summary_df = daily_otp(
        tables["trip_updates"], tables["stop_times"], large_mapping_df
    )
    assert "Broadcast" not in get_physical_plan(summary_df)
