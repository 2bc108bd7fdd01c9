"""Explicit schemas for the source tables, with columns in table order.

Schema inference would cost an extra pass over the data, turn the id '0012' into 12 and fail on
'25:10:00'. Column order matters too, since it is the tie-breaker between conflicting rows.
"""

from collections.abc import Mapping

# The flattened GTFS Realtime feeds; dt and hour come from the snapshot's landing folder.
FEED_TABLES = {
    "trip_updates": {
        "feed_timestamp": "bigint",
        "entity_id": "string",
        "trip_id": "string",
        "route_id": "string",
        "stop_sequence": "bigint",
        "stop_id": "string",
        "arrival_delay": "bigint",
        "arrival_time": "bigint",
        "departure_delay": "bigint",
        "departure_time": "bigint",
        "schedule_relationship": "bigint",
        "trip_delay": "bigint",
        "dt": "date",
        "hour": "string",
    },
    "vehicle_position": {
        "feed_timestamp": "bigint",
        "entity_id": "string",
        "trip_id": "string",
        "route_id": "string",
        "start_date": "string",
        "vehicle_id": "string",
        "vehicle_label": "string",
        "latitude": "double",
        "longitude": "double",
        "speed": "double",
        "current_stop_sequence": "bigint",
        "stop_id": "string",
        "current_status": "string",
        "vehicle_timestamp": "bigint",
        "congestion_level": "string",
        "dt": "date",
        "hour": "string",
    },
}

# The GTFS timetable files that are loaded each year.
TIMETABLE_TABLES = {
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
        "route_color": "string",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "int",
        "block_id": "string",
        "shape_id": "string",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_desc": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "stop_times": {
        "trip_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "stop_headsign": "string",
        "pickup_type": "int",
        "drop_off_type": "int",
        "shape_dist_traveled": "double",
        "timepoint": "string",
    },
    "calendar": {
        "service_id": "string",
        "monday": "int",
        "tuesday": "int",
        "wednesday": "int",
        "thursday": "int",
        "friday": "int",
        "saturday": "int",
        "sunday": "int",
        "start_date": "int",
        "end_date": "int",
    },
    "calendar_dates": {"service_id": "string", "date": "int", "exception_type": "int"},
    "shapes": {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "int",
    },
    "feed_info": {
        "feed_publisher_name": "string",
        "feed_publisher_url": "string",
        "feed_lang": "string",
        "feed_start_date": "string",
        "feed_end_date": "string",
        "feed_version": "string",
    },
}

# Raw files archived as tables: one row per snapshot, and one row per timetable line.
ARCHIVE_TABLES = {
    "feed_files": {
        "file_path": "string",
        "feed": "string",
        "dt": "date",
        "hour": "string",
        "body": "string",
    },
    "static_files": {
        "archive_year": "int",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

TABLE_SCHEMAS = {
    **FEED_TABLES,
    **TIMETABLE_TABLES,
    **ARCHIVE_TABLES,
    "route_id_mapping": {"route_id_rt": "string", "route_id_static": "string"},
}

FOLDER_COLUMNS = ("dt", "hour")
# Ingested feeds are partitioned by the landing folder's month and the snapshot's UTC date.
FEED_PARTITION_COLUMNS = {"month": "string", "feed_date": "date"}


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def get_payload_columns(feed: str) -> list[str]:
    """Return the feed columns that come from the snapshot payload rather than its folder path."""
    return [name for name in FEED_TABLES[feed] if name not in FOLDER_COLUMNS]
