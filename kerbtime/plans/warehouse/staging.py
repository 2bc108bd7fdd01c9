"""Staging models that rename and cast source columns for downstream use without dropping rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from kerbtime.functions.times import utc_timestamp
from kerbtime.operators.sizes import broadcast_if_small


def align_route_ids(df: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Map the feed's ``route_id`` to the timetable's, leaving unmapped IDs unchanged."""
    join_condition = col("route_id") == col("route_id_rt")
    joined_df = df.join(broadcast_if_small(route_mapping), join_condition, "left")
    aligned_df = joined_df.withColumn(
        "route_id", coalesce("route_id_static", "route_id")
    )
    return aligned_df.drop(*route_mapping.columns)


def stage_trip_updates(trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Return trip updates with timetable route IDs and UTC timestamps."""
    return align_route_ids(trip_updates, route_mapping).select(
        "entity_id",
        "trip_id",
        "route_id",
        "stop_sequence",
        "stop_id",
        "arrival_delay",
        utc_timestamp("arrival_time").alias("arrived_at"),
        "departure_delay",
        utc_timestamp("departure_time").alias("departed_at"),
        "trip_delay",
        utc_timestamp("feed_timestamp").alias("feed_at"),
    )


def stage_vehicle_positions(
    positions: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Return vehicle positions with timetable route IDs and UTC timestamps."""
    return align_route_ids(positions, route_mapping).select(
        "entity_id",
        "trip_id",
        "route_id",
        "vehicle_id",
        "vehicle_label",
        "latitude",
        "longitude",
        "speed",
        "current_stop_sequence",
        "stop_id",
        utc_timestamp("vehicle_timestamp").alias("recorded_at"),
        utc_timestamp("feed_timestamp").alias("feed_at"),
    )


def stage_routes(routes: DataFrame) -> DataFrame:
    """Select the route columns used by reports."""
    return routes.select(
        "route_id", "route_short_name", "route_long_name", "route_type"
    )


def stage_stops(stops: DataFrame) -> DataFrame:
    """Select stop names and cast coordinates to double, since they may be loaded as strings."""
    coordinates = [col(name).cast("double") for name in ("stop_lat", "stop_lon")]
    return stops.select("stop_id", "stop_name", *coordinates)


def stage_stop_times(stop_times: DataFrame) -> DataFrame:
    """Select scheduled stop times, keeping them as strings because hours can exceed 24."""
    return stop_times.select(
        "trip_id",
        "stop_id",
        col("arrival_time").alias("scheduled_arrival"),
        col("departure_time").alias("scheduled_departure"),
        "stop_sequence",
    )
