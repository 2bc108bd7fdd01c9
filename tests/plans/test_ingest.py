"""Test raw file ingestion. All input files, including the malformed ones, are synthetic."""

import pytest

from kerbtime.plans.ingest import feeds, triage
from kerbtime.plans.ingest.flow import ingest_and_rebuild_mart
from kerbtime.plans.ingest.timetable import load_table, load_timetable
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.sources.tables import Tables
from tests.support.comparison import assert_same_rows
from tests.support.executions import recorded
from tests.support.raw_files import (
    make_csv_header,
    write_landing_file,
    make_position_snapshot,
    make_trip_snapshot,
    write,
)
from tests.support.rows import make_stop_time, october, list_parquet_files, table

FEED = "trip_updates"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, FEED, "2025-10-01", "a", make_trip_snapshot(1, 2))
    write_landing_file(
        landing_dir, FEED, "2025-10-31", "copy-of-a", make_trip_snapshot(1, 2)
    )
    write_landing_file(
        landing_dir, FEED, "2025-11-01", "b", make_trip_snapshot(7, trip="U")
    )
    return landing_dir


@pytest.fixture
def lake(spark, tmp_path):
    return Tables(spark, str(tmp_path / "lake"))


def read_stored_delays(lake):
    return sorted(row.arrival_delay for row in lake[FEED].collect())


def test_months_between():
    assert feeds.months_between("2025-11", "2026-01") == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]
    assert feeds.months_between("2025-11", "2025-10") == []


def test_reingesting_month_overwrites_only_its_partition(landing, lake, tmp_path):
    results = feeds.ingest_months(
        str(landing), lake, FEED, ["2025-09", "2025-10", "2025-11"]
    )
    assert [result[2:] for result in results] == [
        ("skipped", 0, 0),
        ("loaded", 2, 4),
        ("loaded", 1, 1),
    ]
    november_files = list_parquet_files(
        tmp_path / "lake" / f"{FEED}.parquet" / "month=2025-11"
    )
    write_landing_file(landing, FEED, "2025-10-31", "copy-of-a", make_trip_snapshot(3))
    feeds.ingest_month(str(landing), lake, FEED, "2025-10")
    assert read_stored_delays(lake) == [1, 2, 3, 7]
    assert november_files < list_parquet_files(tmp_path / "lake")


def test_reingesting_month_with_no_rows_deletes_existing_rows(landing, lake):
    feeds.ingest_months(str(landing), lake, FEED, ["2025-10", "2025-11"])
    write_landing_file(landing, FEED, "2025-11-01", "b", "{}")
    assert feeds.ingest_month(str(landing), lake, FEED, "2025-11")[2:] == (
        "loaded",
        1,
        0,
    )
    assert read_stored_delays(lake) == [1, 1, 2, 2]


@pytest.mark.parametrize("body", ["", '{"Header": {"Time'])
def test_malformed_file_fails_month_without_publishing(landing, lake, body):
    feeds.ingest_month(str(landing), lake, FEED, "2025-11")
    write_landing_file(landing, FEED, "2025-11-02", "fine", make_trip_snapshot(9))
    write_landing_file(landing, FEED, "2025-11-02", "broken", body)
    assert feeds.ingest_month(str(landing), lake, FEED, "2025-11")[2:] == (
        "failed",
        3,
        0,
    )
    assert read_stored_delays(lake) == [7]


def test_month_with_only_an_empty_file_fails(landing, lake):
    write_landing_file(landing, FEED, "2025-12-01", "empty", "")
    assert feeds.ingest_month(str(landing), lake, FEED, "2025-12")[2:] == (
        "failed",
        1,
        0,
    )


def test_restarted_backfill_keeps_loaded_months_and_retries_the_rest(
    landing, lake, tmp_path
):
    write_landing_file(landing, FEED, "2025-11-02", "c", "<html>")
    write_landing_file(
        landing,
        "vehicle_position",
        "2025-11-02",
        "d",
        make_position_snapshot("V1", "V2"),
    )
    status_df = feeds.backfill(str(landing), lake, "2025-10", "2025-11")
    assert_same_rows(
        status_df.collect(),
        [
            (FEED, "2025-10", "loaded", 2, 4),
            (FEED, "2025-11", "failed", 2, 0),
            ("vehicle_position", "2025-10", "skipped", 0, 0),
            ("vehicle_position", "2025-11", "loaded", 1, 2),
        ],
    )
    files_before = list_parquet_files(tmp_path / "lake" / f"{FEED}.parquet")
    write_landing_file(landing, FEED, "2025-11-02", "c", make_trip_snapshot(8))
    status_df = feeds.backfill(str(landing), lake, "2025-10", "2025-11")
    assert (FEED, "2025-11", "loaded", 2, 2) in status_df.collect()
    assert files_before < list_parquet_files(tmp_path / "lake" / f"{FEED}.parquet")


def test_pipeline_is_idempotent_and_counts_duplicate_files_once(
    spark, landing, lake, tmp_path
):
    stop_times_df = table(
        spark,
        "stop_times",
        [make_stop_time(stop_id="S1"), make_stop_time(stop_id="S1", trip_id="U")],
    )
    mart = OtpMart(
        str(tmp_path / "mart"), stop_times_df, table(spark, "route_id_mapping")
    )
    write_landing_file(landing, FEED, "2025-12-01", "cut-off", "{")
    for _ in range(2):
        results = ingest_and_rebuild_mart(
            str(landing), lake, mart, ["2025-10", "2025-11", "2025-12"]
        )
        assert [result.status for result in results] == ["loaded", "loaded", "failed"]
        assert_same_rows(mart.table.read().collect(), [(october(1), "R", 2, 1, 50.0)])
        assert read_stored_delays(lake) == [1, 1, 2, 2, 7]


def test_timetable_load_overwrites_only_tables_with_valid_files(lake, tmp_path):
    files = {
        "2024/calendar_dates": ["A,20240101,1", "A,20240101,1"],
        "2024/shapes": ["P,41.1,16.8,1"],
        "2024/stops": ["1,Old,,41,16"],
        "2025/calendar_dates": ["B,20250101,2"],
        "2025/stops": ["1,New,,41,16", "2,Bad,,forty,16"],
        "2025/trips": [],
    }
    for name, lines in files.items():
        write(tmp_path / f"{name}.txt", make_csv_header(name.partition("/")[2]), *lines)
    path_template = f"{tmp_path}/{{year}}/{{table}}.txt"
    load_timetable(path_template, lake, 2024)
    results = {
        name: tuple(rest) for name, *rest in load_timetable(path_template, lake, 2025)
    }
    assert results["calendar_dates"] == ("loaded", 1)
    assert results["trips"] == ("loaded", 0)
    assert results["stops"] == ("failed", 1)
    assert results["shapes"] == ("skipped", 1)
    assert results["routes"] == ("skipped", None)
    assert lake["stops"].first().stop_name == "Old"


def test_empty_file_loads_as_empty_table_when_mapping_by_position(lake, tmp_path):
    result = load_table(write(tmp_path / "stops.txt"), lake, "stops", by_header=False)
    assert result == ("stops", "loaded", 0)


def test_columns_are_mapped_by_header_by_default(spark, lake, tmp_path):
    lines = (
        '\ufeffroute_id, Service_ID,"trip_id",my.own `note`,fault,direction_id',
        "R,W,007,,, 1",
    )
    assert (
        load_table(write(tmp_path / "trips.txt", *lines), lake, "trips").status
        == "loaded"
    )
    assert lake["trips"].collect() == [("007", "R", "W", None, 1, None, None)]
    assert spark.read.parquet(lake.path("trips")).columns[3:5] == [
        "my.own `note`",
        "fault",
    ]


@pytest.mark.parametrize(
    "lines", [[], ["007,R,W"], ["trip_id,trip_id"], ["trip_id,", "1,2"]]
)
def test_load_fails_on_missing_or_invalid_header(lake, tmp_path, lines):
    assert (
        load_table(write(tmp_path / "trips.txt", *lines), lake, "trips").status
        == "failed"
    )


def test_month_is_ingested_in_single_write(spark, landing, lake):
    with recorded(spark) as executions:
        feeds.ingest_month(str(landing), lake, FEED, "2025-10")
    assert len(executions.plans) == 1


def make_feed_files_df(spark, bodies):
    files = [
        {
            "file_path": path,
            "feed": path.partition("/")[0],
            "dt": october(day),
            "body": body,
        }
        for day, (path, body) in enumerate(bodies.items(), start=1)
    ]
    return table(spark, "feed_files", files)


def test_classify_files_assigns_first_matching_status(spark):
    no_timestamp = '{"Entities": [{}, null]}'
    empty = '{"header": {"timestamp": 5}}'
    bodies = {
        "x/2": no_timestamp,
        "x/1": no_timestamp,
        "y/1": no_timestamp,
        "x/3": empty,
        "x/4": "{",
        "x/5": "{",
    }
    assert_same_rows(
        triage.classify_files(make_feed_files_df(spark, bodies)).collect(),
        [
            ("x/1", "no_timestamp", None, 2, None),
            ("x/2", "copy", None, 2, "x/1"),
            ("y/1", "no_timestamp", None, 2, None),
            ("x/3", "empty", 5, 0, None),
            ("x/4", "unreadable", None, None, None),
            ("x/5", "unreadable", None, None, None),
        ],
    )


def test_json_key_profiling_is_case_sensitive_and_traverses_arrays(spark):
    bodies = {
        "x/1": '{"Entities": [[{"Id": 1}, {"Id": null, "Alert": {}}]]}',
        "x/2": '{"entities": [], "Entities": 5}',
        "x/3": '[{"Entities": 1}]',
        "x/4": '{"Entities": NaN}',
    }
    assert_same_rows(
        triage.member_census(make_feed_files_df(spark, bodies)).drop("feed").collect(),
        [
            ("Entities", 2, october(1), october(2), True),
            ("entities", 1, october(2), october(2), True),
            ("Entities.Id", 1, october(1), october(1), True),
            ("Entities.Alert", 1, october(1), october(1), False),
        ],
    )


def test_json_key_profiling_handles_arbitrary_depth_without_python_udfs(spark):
    bodies = {
        "x/1": '{"a":' * 20 + '"{}"' + "}" * 20,
        "x/2": '{"twice": 1, "twice": 2}',
        "x/3": '{"followed": 1}, "by more"]',
    }
    with recorded(spark) as executions:
        key_paths = {
            row.key_path
            for row in triage.member_census(make_feed_files_df(spark, bodies)).collect()
        }
    assert key_paths == {"twice", *(".".join("a" * depth) for depth in range(1, 21))}
    assert not any("Python" in plan for plan in executions.plans)
