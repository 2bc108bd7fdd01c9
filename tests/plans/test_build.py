"""Test the warehouse build's data quality gates and the options for recovering from failed checks."""

import pytest

from kerbtime.plans.quality.findings import check_models, quarantine
from kerbtime.plans.warehouse.build import build_warehouse
from kerbtime.plans.warehouse.upkeep import compact_positions
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    position,
    list_parquet_files,
    table,
)

VALID_TABLES = {
    "trip_updates": [forecast(arrival_delay=120)],
    "vehicle_position": [position(latitude=41.3, longitude=16.6, speed=None)],
    "routes": [{"route_id": "R"}],
    "stops": [{"stop_id": "S"}],
    "stop_times": [make_stop_time()],
    "route_id_mapping": [],
}
NEXT_DAY_FORECAST = forecast(feed_timestamp=MORNING_EPOCH + DAY)


def sources(spark, **extra_rows):
    return {
        name: table(spark, name, rows + extra_rows.get(name, []))
        for name, rows in VALID_TABLES.items()
    }


def get_non_passing_statuses(results):
    return {model: status for model, status, _ in results if status != "passed"}


def test_boundary_values_pass_all_26_checks(spark):
    assert [row.status for row in check_models(sources(spark)).collect()] == [
        "pass"
    ] * 26


def test_warnings_are_logged_and_stored_without_blocking_build(spark, tmp_path, caplog):
    tables = sources(spark, trip_updates=[forecast(arrival_delay=121)])
    assert get_non_passing_statuses(build_warehouse(spark, tables, str(tmp_path))) == {}
    assert "accepted_range(arrival_delay) fails 1 times" in caplog.text
    assert "unique_combination(entity_id,feed_at) fails 1 times" in caplog.text
    status_counts_df = (
        spark.read.parquet(f"{tmp_path}/check_results").groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {"pass": 24, "warn": 2}
    assert spark.table("mart_otp_summary").collect() == [(october(1), "R", 1, 0, 0.0)]


@pytest.mark.parametrize(
    ("added", "expected"),
    [
        (
            {"trip_updates": [NEXT_DAY_FORECAST, forecast(entity_id=None)]},
            {
                "stg_trip_updates": "failed",
                "int_trip_updates": "skipped",
                "mart_otp_summary": "skipped",
            },
        ),
        (
            {
                "trip_updates": [NEXT_DAY_FORECAST],
                "stop_times": [make_stop_time(stop_id=None)],
            },
            {"stg_stop_times": "failed", "mart_otp_summary": "skipped"},
        ),
    ],
)
def test_error_skips_downstream_models_and_leaves_mart_unchanged(
    spark, tmp_path, added, expected
):
    build_warehouse(spark, sources(spark), str(tmp_path))
    files_before = list_parquet_files(tmp_path / "mart_otp_summary")
    results = build_warehouse(
        spark, sources(spark, **added), str(tmp_path), full_refresh=True
    )
    assert get_non_passing_statuses(results) == expected
    assert list_parquet_files(tmp_path / "mart_otp_summary") == files_before


def test_error_in_unrelated_model_does_not_block_mart(spark, tmp_path):
    results = build_warehouse(
        spark, sources(spark, stops=VALID_TABLES["stops"]), str(tmp_path)
    )
    assert get_non_passing_statuses(results) == {"stg_stops": "failed"}


def test_check_since_limits_checks_but_covers_all_rows_loaded_into_mart(
    spark, tmp_path
):
    def run_build(extra_rows, **options):
        tables = sources(spark, trip_updates=extra_rows)
        return build_warehouse(
            spark, tables, str(tmp_path), check_since=october(2), **options
        )

    old_invalid_row = forecast(entity_id=None)
    assert "mart_otp_summary" in get_non_passing_statuses(run_build([old_invalid_row]))
    assert get_non_passing_statuses(run_build([])) == {}
    assert "mart_otp_summary" in get_non_passing_statuses(
        run_build([old_invalid_row], full_refresh=True)
    )
    assert "mart_otp_summary" in get_non_passing_statuses(
        run_build([old_invalid_row], redo_days=1)
    )

    results = run_build([old_invalid_row, NEXT_DAY_FORECAST])
    assert (results[0].row_count, spark.table("stg_trip_updates").count()) == (1, 3)
    assert results[-1] == ("mart_otp_summary", "passed", 2)


def test_build_passes_after_quarantining_invalid_rows(spark, tmp_path):
    invalid_rows = [forecast(stop_id=None, feed_timestamp=None)] * 2
    tables = sources(spark, trip_updates=[*invalid_rows, forecast(entity_id="")])
    source_df = tables["trip_updates"]
    paths = (f"{tmp_path}/clean", f"{tmp_path}/aside")
    quarantined_df = quarantine("trip_updates", source_df, *paths)
    clean_df = spark.read.parquet(paths[0])
    assert [row.missing for row in quarantined_df.collect()] == [
        "feed_timestamp,stop_id"
    ] * 2
    assert_same_rows(
        clean_df.union(quarantined_df.drop("missing")).collect(), source_df.collect()
    )
    results = build_warehouse(
        spark, tables | {"trip_updates": clean_df}, f"{tmp_path}/warehouse"
    )
    assert get_non_passing_statuses(results) == {}


def test_compaction_keeps_earliest_ingested_duplicate_and_is_idempotent(
    spark, tmp_path
):
    partitions = [{"dt": october(2), "hour": "01"}, {"dt": october(1), "hour": "23"}]
    rows = [position(speed=None, **partition) for partition in partitions] + [
        position(feed_timestamp=None)
    ]
    report_df = compact_positions(
        table(spark, "vehicle_position", rows), f"{tmp_path}/once"
    )
    assert_same_rows(report_df.collect(), [(october(1), 2, 1, 0), (None, 1, 1, 1)])
    compacted_df = spark.read.parquet(f"{tmp_path}/once")
    compact_positions(compacted_df.drop("feed_date"), f"{tmp_path}/twice")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/twice").collect(), compacted_df.collect()
    )
