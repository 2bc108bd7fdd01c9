"""Entry points that run the timetable analyses on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.timetable import editions, integrity, retiming, schedule, service
from kerbtime.plans.timetable.rollover import TimetableRollover
from kerbtime.plans.timetable.unknown_trips import match_unknown_trips
from kerbtime.sinks.scratch import Scratch, new_scratch_path, write_table
from kerbtime.sources.csv_tables import read_archived_table
from kerbtime.sources.tables import Tables

SERVICE_PERIOD = (date(2025, 10, 1), date(2025, 12, 31))
LOADED_YEAR = SERVICE_PERIOD[0].year


def timetable_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with invalid references, keys or times, along with the violated rule."""
    return integrity.find_integrity_violations(Tables(spark, data_dir))


def timetable_year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the loaded timetable against next year's archive, trip by trip."""
    tables = Tables(spark, data_dir)
    next_stop_times = read_archived_table(
        tables["static_files"], "stop_times", LOADED_YEAR + 1
    )
    return editions.compare_trips(tables["stop_times"], next_stop_times)


def stops_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 stop history from the previous, loaded and next years' stops."""
    tables = Tables(spark, data_dir)
    history = editions.StopHistory(spark, new_scratch_path(spark, "stop-history"))
    for year in (LOADED_YEAR - 1, LOADED_YEAR, LOADED_YEAR + 1):
        if year == LOADED_YEAR:
            history.merge(year, tables["stops"])
        else:
            history.merge(
                year, read_archived_table(tables["static_files"], "stops", year)
            )
    return history.read()


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled trips observed in the feed, per day and route."""
    tables = Tables(spark, data_dir)
    observed_trips = service.get_observed_trips(tables["trip_updates"], *SERVICE_PERIOD)
    return service.compute_trip_coverage(
        tables["trips"], _load_active_services(tables), observed_trips
    )


def scheduled_route_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned trips and bus kilometres per day and route."""
    tables = Tables(spark, data_dir)
    return service.compute_planned_supply(
        tables["trips"], _load_active_services(tables), tables["shapes"]
    )


def stop_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled departures, route counts and service span per day and stop."""
    tables = Tables(spark, data_dir)
    return service.compute_stop_service_levels(
        tables["stop_times"], tables["trips"], _load_active_services(tables)
    )


def block_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled layovers between a block's trips; negative values mean trips overlap."""
    tables = Tables(spark, data_dir)
    return schedule.compute_layovers(tables["trips"], tables["stop_times"])


def stop_times_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's scheduled arrival in seconds, interpolating missing times."""
    return schedule.interpolate_arrivals(Tables(spark, data_dir)["stop_times"])


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute delays from the timetable and flag mismatches with the feed's reported delays."""
    tables = Tables(spark, data_dir)
    return schedule.recompute_delays(tables["trip_updates"], tables["stop_times"])


def retimed_timetable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timetable shifted by median delays and export it as a loadable CSV file."""
    tables = Tables(spark, data_dir)
    calls = retiming.retime_stop_times(
        tables["stop_times"], tables["trips"], tables["trip_updates"]
    )
    retiming.export_stop_times(
        calls, f"{new_scratch_path(spark, 'retimed')}/stop_times.txt"
    )
    return calls.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "shift_minutes",
        "arrival_time",
        "departure_time",
    )


def unknown_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run with an unknown trip id to the most likely scheduled trip."""
    tables = Tables(spark, data_dir)
    table_names = ("trip_updates", "stop_times", "trips", "calendar", "calendar_dates")
    return match_unknown_trips(*(tables[name] for name in table_names))


def _load_active_services(tables: Tables) -> DataFrame:
    return service.get_active_services(
        tables["calendar"], tables["calendar_dates"], *SERVICE_PERIOD
    )
