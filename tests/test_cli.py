"""End-to-end CLI tests, from raw files to the dashboard. All input files are synthetic."""

import re

import pytest

from kerbtime.catalogue import discover_queries
from kerbtime.cli import main
from tests.support.raw_files import (
    make_csv_header,
    write_landing_file,
    make_position_snapshot,
    make_trip_snapshot,
    write,
)
from tests.support.rows import (
    DAY,
    MORNING_EPOCH,
    make_stop_time,
    forecast,
    october,
    write_lake,
)


@pytest.fixture
def kerbtime(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns (exit code, stdout)."""
    monkeypatch.setattr("kerbtime.cli.start_session", lambda master: spark)

    def run_cli(command):
        exit_code = main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_end_to_end_from_raw_files_to_dashboard(spark, kerbtime, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "trip_updates",
        "2025-10-01",
        "a",
        make_trip_snapshot(0, 9, route="alias"),
    )
    write_landing_file(
        landing_dir, "vehicle_position", "2025-10-01", "a", make_position_snapshot("V")
    )
    write(tmp_path / "2025/routes.txt", make_csv_header("routes"), "R,,7,Harbour,3,")
    write(tmp_path / "2025/stops.txt", make_csv_header("stops"), "S1,Port,,41.1,16.8")
    write(
        tmp_path / "2025/stop_times.txt",
        "stop_id,trip_id,stop_sequence",
        "S1,T,1",
        "S2,T,2",
    )
    write(tmp_path / "aliases.csv", "route_id_rt,route_id_static", "alias,R")
    path_args = "--lake ~/lake --warehouse ~/warehouse"
    for command in (
        "ingest 2025-10 2025-11 --landing ~/landing --lake ~/lake",
        "load-timetable ~/{year}/{table}.txt --lake ~/lake",
        f"build {path_args}",
        "load-mapping ~/aliases.csv --lake ~/lake",
        f"restate {path_args}",
        "register --lake ~/lake",
        f"publish transit {path_args}",
        "run match_schedule --lake ~/lake --output ~/detail",
    ):
        assert kerbtime(command)[0] == 0
    assert spark.table("default.trip_updates").count() == 2
    assert spark.newSession().table("transit.mart_otp_summary").first().route_id == "R"
    assert spark.read.parquet(f"{tmp_path}/detail").count() == 2
    assert "|7 — Harbour|" in kerbtime(f"dashboard {path_args} --min-observations 0")[1]

    late_snapshot = make_trip_snapshot(0, 1, timestamp=MORNING_EPOCH + 60)
    write_landing_file(landing_dir, "trip_updates", "2025-10-03", "late", late_snapshot)
    kerbtime("ingest 2025-10 --landing ~/landing --lake ~/lake --redo")
    assert "2025-10-01" in kerbtime(f"audit {path_args}")[1]
    assert "2025-10-01" in kerbtime(f"repair {path_args}")[1]
    assert (
        "100.0% (2 obs)" in kerbtime(f"dashboard {path_args} --min-observations 0")[1]
    )


def test_failed_ingest_returns_nonzero_exit_code(kerbtime, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "trip_updates",
        "2025-10-01",
        "cut-off",
        make_trip_snapshot(0)[:40],
    )
    exit_code, output = kerbtime("ingest 2025-10 --landing ~/landing --lake ~/lake")
    assert (exit_code, output.split()[:3]) == (1, ["trip_updates", "2025-10", "failed"])


def test_null_keys_block_mart_build_unless_quarantined(
    spark, kerbtime, samples, tmp_path
):
    (tmp_path / "lake").symlink_to(samples / "sf0.001")
    build_command = "build --lake ~/lake --warehouse ~/warehouse"
    assert "mart_otp_summary\tskipped" in kerbtime(build_command)[1]
    assert "int_trip_updates\tpassed" in kerbtime(f"{build_command} --quarantine")[1]
    quarantined_count, source_count = (
        spark.read.parquet(f"{tmp_path}/{path}").count()
        for path in ("warehouse/quarantine/trip_updates", "lake/trip_updates.parquet")
    )
    assert (
        0 < quarantined_count == source_count - spark.table("stg_trip_updates").count()
    )


def test_watch_processes_backlog_and_resumes(spark, kerbtime, tmp_path):
    for day in (1, 2):
        snapshot = make_trip_snapshot(0, timestamp=MORNING_EPOCH + day * DAY)
        write_landing_file(
            tmp_path / "landing", "trip_updates", f"2025-10-0{day}", "a", snapshot
        )
        assert kerbtime("watch --landing ~/landing --folder ~/live")[0] == 0
        assert (
            spark.read.parquet(f"{tmp_path}/live/trip_updates.parquet").count() == day
        )


def test_follow_reads_only_its_source_feed_and_quarantines_corrupt_files(
    spark, kerbtime, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        "vehicle_position",
        "2025-10-01",
        "a",
        make_position_snapshot("bus-7"),
    )
    write_landing_file(
        landing_dir,
        "vehicle_position",
        "2025-10-01",
        "cut-off",
        make_position_snapshot("bus-8")[:-1],
    )
    write_landing_file(landing_dir, "vehicle_position", "2025-10-01", "empty", "")
    write_landing_file(
        landing_dir,
        "trip_updates",
        "2025-10-01",
        "misfiled",
        make_position_snapshot("bus-9"),
    )
    exit_code, output = kerbtime(
        "follow duty-sessions --landing ~/landing --lake ~ --folder ~/live"
    )
    assert (exit_code, re.findall(r"bus-\d", output)) == (0, ["bus-7"])
    assert spark.read.parquet(f"{tmp_path}/live/files/quarantine").count() == 2


def test_audit_and_repair_do_not_truncate_corrections(spark, kerbtime, tmp_path):
    late_updates = [
        forecast(stop_sequence=n, route_id=f"R{n}", dt=october(3)) for n in range(450)
    ]
    write_lake(
        tmp_path / "lake",
        trip_updates=late_updates,
        stop_times=[make_stop_time(**row) for row in late_updates],
    )
    path_args = "--lake ~/lake --warehouse ~/warehouse"
    assert kerbtime(f"audit {path_args}")[1].count("|2025-10-01|") == 450
    kerbtime(f"repair {path_args} --output ~/corrections")
    assert spark.read.parquet(f"{tmp_path}/corrections").count() == 450


def test_restate_replaces_all_stale_route_ids_after_incremental_builds(
    spark, kerbtime, tmp_path
):
    path_args = "--lake ~/lake --warehouse ~/warehouse"
    lake_dir = tmp_path / "lake"
    trip_updates = []
    for day, route_id in enumerate(["first", "second", "third"]):
        trip_updates.append(
            forecast(route_id="alias", feed_timestamp=MORNING_EPOCH + day * DAY)
        )
        route_mapping = [{"route_id_rt": "alias", "route_id_static": route_id}]
        write_lake(
            lake_dir,
            trip_updates=trip_updates,
            stop_times=[make_stop_time()],
            route_id_mapping=route_mapping,
        )
        assert kerbtime(f"build {path_args}")[0] == 0

    def read_mart_route_ids():
        mart_df = spark.read.parquet(f"{tmp_path}/warehouse/mart_otp_summary")
        return [row.route_id for row in mart_df.orderBy("dt").collect()]

    assert read_mart_route_ids() == ["first", "second", "third"]
    kerbtime(f"restate {path_args}")
    assert read_mart_route_ids() == ["third"] * 3
    assert spark.read.parquet(f"{tmp_path}/warehouse/outdated_routes").isEmpty()


def test_list_shows_every_query_with_description(kerbtime):
    lines = kerbtime("list")[1].splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_ingest_rejects_month_without_zero_padding(kerbtime):
    with pytest.raises(SystemExit):
        kerbtime("ingest 2025-9 --landing ~/landing --lake ~/lake")
