"""Entry points that run the warehouse models and maintenance jobs against a data directory."""

import uuid
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbtime.functions.percentages import percentage, round_half_up
from kerbtime.plans.warehouse import models, upkeep
from kerbtime.plans.warehouse.build import build_warehouse
from kerbtime.plans.warehouse.mart import OtpMart, is_late_arriving
from kerbtime.plans.warehouse.observations import (
    VISIT_KEY,
    get_route_observations,
    with_schedule,
)
from kerbtime.plans.warehouse.publish import summarize_published_relations, publish
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import new_scratch_path
from kerbtime.sources.tables import Tables, list_folder_dates

# Last partition date of each monthly load before the final one.
MONTH_ENDS = (date(2025, 10, 31), date(2025, 11, 30))


def stg_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trip updates with timetable route IDs and UTC timestamps."""
    return models.STAGED_TRIP_UPDATES.rows(Tables(spark, data_dir))


def stg_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicle positions with timetable route IDs and UTC timestamps."""
    return models.STAGED_POSITIONS.rows(Tables(spark, data_dir))


def stg_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, names and type of each route."""
    return models.STAGED_ROUTES.rows(Tables(spark, data_dir))


def stg_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, name and coordinates of each stop."""
    return models.STAGED_STOPS.rows(Tables(spark, data_dir))


def stg_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scheduled stop times as published."""
    return models.STAGED_STOP_TIMES.rows(Tables(spark, data_dir))


def int_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast per trip, stop, sequence and UTC date, if it has a delay."""
    return models.LATEST_TRIP_UPDATES.rows(Tables(spark, data_dir))


def match_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's underlying observations with scheduled times and an on-time flag."""
    tables = Tables(spark, data_dir)
    observations_df = get_route_observations(
        tables["trip_updates"], tables["route_id_mapping"]
    )
    return with_schedule(observations_df, tables["stop_times"])


def mart_otp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full mart of on-time performance per day and route, and read it from storage."""
    tables = Tables(spark, data_dir)
    mart = _create_mart(tables)
    mart.rebuild(tables["trip_updates"])
    return mart.table.read()


def mart_otp_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart built incrementally, with each monthly load adding only new days."""
    return _build_mart_incrementally(Tables(spark, data_dir)).table.read()


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts that differ between monthly incremental loads and a full refresh."""
    tables = Tables(spark, data_dir)
    return _build_mart_incrementally(tables).drift(tables["trip_updates"])


def mart_late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart without late-arriving snapshots, backfill them and return the corrections."""
    tables = Tables(spark, data_dir)
    mart = _create_mart(tables)
    mart.rebuild(tables["trip_updates"].where(~is_late_arriving()))
    return mart.repair(tables.history("trip_updates"))


def mart_route_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with feed route IDs, apply the route mapping and return the corrections."""
    tables = Tables(spark, data_dir)
    mart = OtpMart(new_scratch_path(spark, "mart"), tables["stop_times"])
    mart.rebuild(tables["trip_updates"])
    corrections_df = mart.restate(
        tables.history("trip_updates"), tables["route_id_mapping"]
    )
    new_pct = round_half_up(percentage("new_on_time", "new_total"), 2)
    return corrections_df.withColumn("new_pct", new_pct)


def publish_named_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a temporary dataset and summarize its relations from a separate session."""
    dataset = f"kerbtime_{uuid.uuid4().hex}"
    try:
        publish(Tables(spark, data_dir), new_scratch_path(spark, "warehouse"), dataset)
        summary_df = summarize_published_relations(spark.newSession(), dataset)
        return create_literal_df(spark, summary_df.collect(), summary_df.schema)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {dataset} CASCADE")


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's result for the builds before and after the final monthly load."""
    tables = Tables(spark, data_dir)
    warehouse = new_scratch_path(spark, "warehouse")
    full_sources = {name: tables[name] for name in models.SOURCE_NAMES}
    is_before_final_load = col("dt") <= MONTH_ENDS[-1]
    partial_sources = full_sources | {
        name: feed.where(is_before_final_load) for name, feed in tables.feeds().items()
    }
    build_results = [
        (build_number, *result)
        for build_number, sources in enumerate([partial_sources, full_sources], start=1)
        for result in build_warehouse(spark, sources, warehouse)
    ]
    schema = "build int, model string, status string, row_count bigint"
    return create_literal_df(spark, build_results, schema)


def observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert half-month batches, replay the first batch and return the latest forecasts."""
    trip_updates = Tables(spark, data_dir)["trip_updates"]
    table = upkeep.get_forecast_table(spark, new_scratch_path(spark, "forecasts"))
    half_months = groupby(
        list_folder_dates(trip_updates), lambda day: (day.year, day.month, day.day > 15)
    )
    batches = [list(days) for _, days in half_months]
    for days in batches + batches[:1]:
        upkeep.upsert_forecasts(
            table, trip_updates.where(col("dt").between(days[0], days[-1]))
        )
    value_columns = [
        "feed_timestamp",
        "entity_id",
        "route_id",
        "arrival_delay",
        "filed_dt",
    ]
    return table.read().select(*VISIT_KEY, *value_columns)


def feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the position history and return before and after row counts per UTC date."""
    positions = Tables(spark, data_dir)["vehicle_position"]
    return upkeep.compact_positions(positions, new_scratch_path(spark, "positions"))


def _create_mart(tables: Tables) -> OtpMart:
    path = new_scratch_path(tables.spark, "mart")
    return OtpMart(path, tables["stop_times"], tables["route_id_mapping"])


def _build_mart_incrementally(tables: Tables) -> OtpMart:
    mart = _create_mart(tables)
    trip_updates = tables.history("trip_updates")
    for month_end in MONTH_ENDS:
        mart.extend(trip_updates.where(col("dt") <= month_end))
    mart.extend(trip_updates)
    return mart
