"""Tests for idempotent publishing, restatement and timetable rollover, and export validation."""

from datetime import date

import pytest

from kerbtime.plans.timetable.retiming import export_stop_times
from kerbtime.plans.timetable.rollover import TimetableRollover
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.plans.warehouse.models import MODEL_LAYERS
from kerbtime.plans.warehouse.publish import publish
from kerbtime.sources.tables import Tables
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


def make_route_mapping_df(spark, **aliases):
    rows = [
        {"route_id_rt": alias, "route_id_static": route_id}
        for alias, route_id in aliases.items()
    ]
    return table(spark, "route_id_mapping", rows)


def test_publish_is_idempotent_and_models_are_queryable_from_new_session(
    spark, spoiled, tmp_path
):
    source_tables = Tables(spark, spoiled)
    for _ in range(2):
        publish(source_tables, str(tmp_path / "ware house"), "published")
    new_session = spark.newSession()
    for model in (model for layer in MODEL_LAYERS for model in layer):
        expected_df = model.rows(source_tables)
        published_df = new_session.table(f"published.{model.name}")
        assert sorted(published_df.dtypes) == sorted(expected_df.dtypes)
        assert_same_rows(
            published_df.select(*expected_df.columns).collect(), expected_df.collect()
        )


def test_restate_merges_aliases_in_affected_partitions_only_and_is_reversible(
    spark, tmp_path
):
    rows = [
        *(forecast(), forecast(trip_id="U", route_id="alias", arrival_delay=9)),
        *(
            forecast(feed_timestamp=MORNING_EPOCH + DAY),
            forecast(feed_timestamp=None, route_id="alias"),
        ),
    ]
    feed_df = table(spark, "trip_updates", rows)
    mart = OtpMart(
        f"{tmp_path}/mart",
        table(spark, "stop_times", [make_stop_time(), make_stop_time(trip_id="U")]),
    )
    mart.rebuild(feed_df)
    original_rows = mart.table.read().collect()
    unaffected_files = list_parquet_files(tmp_path / "mart/dt=2025-10-02")
    assert_same_rows(
        mart.restate(feed_df, make_route_mapping_df(spark, alias="R")).collect(),
        [
            *[(october(1), "R", 1, 2, 1, 1), (october(1), "alias", 1, 0, 0, 0)],
            *[(None, "R", 0, 1, 0, 1), (None, "alias", 1, 0, 1, 0)],
        ],
    )
    assert list_parquet_files(tmp_path / "mart/dt=2025-10-02") == unaffected_files
    assert mart.restate(feed_df, make_route_mapping_df(spark, alias="R")).isEmpty()
    mart.restate(feed_df, make_route_mapping_df(spark))
    assert_same_rows(mart.table.read().collect(), original_rows)


def test_rollover_uses_latest_load_of_timetable_in_effect_on_each_day(spark, tmp_path):
    new_year_epoch = MORNING_EPOCH + 92 * DAY - 8 * 3600
    feed_df = table(
        spark,
        "trip_updates",
        [forecast(feed_timestamp=new_year_epoch + offset) for offset in (-1, 0)],
    )
    rollover = TimetableRollover(spark, str(tmp_path))
    for year, stop_times in [
        (2025, [make_stop_time()] * 2),
        (2026, [make_stop_time()]),
        (2026, [make_stop_time(stop_id="moved")]),
    ]:
        rollover.load(year, table(spark, "stop_times", stop_times))
    rollover.rebuild(feed_df, make_route_mapping_df(spark))
    expected = [
        (date(2025, 12, 31), "R", 2025, 2, 2, 0),
        (date(2026, 1, 1), "R", 2026, 0, 0, 1),
    ]
    assert_same_rows(rollover.daily.read().collect(), expected)


def test_export_rejects_decreasing_stop_times(spark, tmp_path):
    stop_times = [
        make_stop_time(departure_time="08:00:01"),
        make_stop_time(stop_sequence=2, arrival_time="08:00:00"),
    ]
    with pytest.raises(ValueError):
        export_stop_times(
            table(spark, "stop_times", stop_times), f"{tmp_path}/stop_times.txt"
        )
    assert not (tmp_path / "stop_times.txt").exists()
