"""Register the feeds, timetable, models and mart in the catalog for dashboards and SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from kerbtime.operators.joins import union_all
from kerbtime.plans.warehouse.build import get_mart_path
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.plans.warehouse.models import OTP_MART
from kerbtime.session import run_in_parallel
from kerbtime.sinks import folders
from kerbtime.sinks.catalog import register_external_table, register_files
from kerbtime.sinks.drafts import replace_table
from kerbtime.sources.schemas import (
    FEED_TABLES,
    TABLE_SCHEMAS,
    TIMETABLE_TABLES,
    to_ddl,
    quoted,
)
from kerbtime.sources.tables import Tables

COPIED_TABLES = [
    *(name for name in TIMETABLE_TABLES if name != "feed_info"),
    "route_id_mapping",
]


def _epoch_to_utc_sql(epoch_column: str) -> str:
    return (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({epoch_column} AS INTERVAL SECOND)"
    )


# Catalog views must be defined in SQL, so the models are duplicated here. Tests verify parity.
_ROUTE_ID_SQL = "coalesce(route_id_static, route_id) AS route_id"
_ROUTE_MAPPING_JOIN_SQL = (
    "LEFT JOIN {dataset}.route_id_mapping ON route_id = route_id_rt"
)
_STAGED_UPDATE_COLUMNS_SQL = f"""
    entity_id, trip_id, {_ROUTE_ID_SQL}, stop_sequence, stop_id,
    arrival_delay, {_epoch_to_utc_sql("arrival_time")} AS arrived_at,
    departure_delay, {_epoch_to_utc_sql("departure_time")} AS departed_at,
    trip_delay, {_epoch_to_utc_sql("feed_timestamp")} AS feed_at"""
VIEWS = {
    "stg_trip_updates": f"SELECT {_STAGED_UPDATE_COLUMNS_SQL} FROM {{dataset}}.trip_updates {_ROUTE_MAPPING_JOIN_SQL}",
    "stg_vehicle_positions": f"""
        SELECT entity_id, trip_id, {_ROUTE_ID_SQL}, vehicle_id, vehicle_label, latitude, longitude, speed,
            current_stop_sequence, stop_id, {_epoch_to_utc_sql("vehicle_timestamp")} AS recorded_at,
            {_epoch_to_utc_sql("feed_timestamp")} AS feed_at
        FROM {{dataset}}.vehicle_position {_ROUTE_MAPPING_JOIN_SQL}""",
    "stg_routes": """
        SELECT route_id, route_short_name, route_long_name, route_type FROM {dataset}.routes""",
    "stg_stops": """
        SELECT stop_id, stop_name, double(stop_lat) AS stop_lat, double(stop_lon) AS stop_lon
        FROM {dataset}.stops""",
    "stg_stop_times": """
        SELECT trip_id, stop_id, arrival_time AS scheduled_arrival,
            departure_time AS scheduled_departure, stop_sequence
        FROM {dataset}.stop_times""",
    "int_trip_updates": f"""
        WITH visits AS (
            SELECT trip_id, stop_id, stop_sequence, date({_epoch_to_utc_sql("feed_timestamp")}) AS dt,
                max(struct(feed_timestamp, entity_id, route_id, arrival_delay, arrival_time,
                    departure_delay, departure_time, schedule_relationship, trip_delay)) AS latest
            FROM {{dataset}}.trip_updates
            GROUP BY 1, 2, 3, 4
        )
        SELECT {_STAGED_UPDATE_COLUMNS_SQL}, dt
        FROM (SELECT *, latest.* FROM visits) {_ROUTE_MAPPING_JOIN_SQL}
        WHERE arrival_delay IS NOT NULL""",
}
RELATION_TYPES = {
    **dict.fromkeys(FEED_TABLES, "external"),
    **dict.fromkeys([*COPIED_TABLES, OTP_MART.name], "table"),
    **dict.fromkeys(VIEWS, "view"),
}


def publish(lake: Tables, warehouse: str, dataset: str) -> None:
    """Create or update every relation in ``RELATION_TYPES`` in the ``dataset`` database.

    Feeds are registered in place as external tables. The timetable and route mapping are copied
    to the warehouse, and any that were never loaded become empty tables. An existing mart is
    registered as is; a missing one is first built without data quality checks. A failed write
    leaves the previous table intact.
    """
    spark, database = lake.spark, quoted(dataset)
    database_location = folders.qualify_path(spark, f"{warehouse}/_catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
        {"home": database_location},
    )

    def register_table(name: str) -> None:
        if name in FEED_TABLES:
            register_files(
                spark,
                f"{database}.{name}",
                lake.path(name),
                to_ddl(TABLE_SCHEMAS[name]),
            )
        elif name in COPIED_TABLES:
            replace_table(lake.or_empty(name), f"{warehouse}/{name}")
            register_files(
                spark,
                f"{database}.{name}",
                f"{warehouse}/{name}",
                to_ddl(TABLE_SCHEMAS[name]),
            )
        else:
            mart = OtpMart(
                get_mart_path(warehouse), lake["stop_times"], lake["route_id_mapping"]
            )
            if not mart.table.partitions():
                mart.rebuild(lake["trip_updates"])
            register_external_table(f"{database}.{name}", mart.table)

    run_in_parallel(spark, register_table, RELATION_TYPES.keys() - VIEWS.keys())
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(dataset=database)}"
        )


def summarize_published_relations(spark: SparkSession, dataset: str) -> DataFrame:
    """Return row and distinct route counts for each published relation, read via the catalog."""

    def summarize_relation(name: str) -> DataFrame:
        df = spark.table(f"{quoted(dataset)}.{name}")
        route_count = (
            count_distinct("route_id") if "route_id" in df.columns else lit(None)
        )
        return df.agg(
            lit(name).alias("name"),
            lit(RELATION_TYPES[name]).alias("kind"),
            count("*").alias("row_count"),
            route_count.cast("long").alias("route_count"),
        )

    return union_all(map(summarize_relation, RELATION_TYPES))
