"""Deduplicate trips, stops and calls, since the timetable files do not enforce unique keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbtime.functions.geo import in_service_area
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.ordered import OrderedGroups

# GTFS timepoint and pickup_type codes for an approximate time and for no pickup.
APPROXIMATE_TIMEPOINT = "0"
NO_PICKUP = 1


def is_timepoint() -> Column:
    """Return whether a call's scheduled time is exact; a null ``timepoint`` counts as exact."""
    return ~col("timepoint").eqNullSafe(APPROXIMATE_TIMEPOINT)


def allows_pickup() -> Column:
    """Return whether a call allows boarding; a null ``pickup_type`` counts as allowed."""
    return ~col("pickup_type").eqNullSafe(NO_PICKUP)


def exclude_last_calls(calls: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Drop each trip's last call, which is never a departure regardless of its GTFS codes."""
    last_sequences = stop_times.groupBy("trip_id").agg(
        F.max("stop_sequence").alias("last_sequence")
    )
    is_before_last = col("stop_sequence") < col("last_sequence")
    return splittable_join(
        calls, last_sequences, ["trip_id"], "left_semi", is_before_last
    )


def deduplicate_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``trip_id``, keeping the maximum row ordered by ``columns``."""
    return get_max_row_per_key(
        trips.where(col("trip_id").isNotNull()), ["trip_id"], columns
    )


def deduplicate_stops(stops: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``stop_id``, keeping the maximum row ordered by ``columns``."""
    return get_max_row_per_key(
        stops.where(col("stop_id").isNotNull()), ["stop_id"], columns
    )


def get_stop_locations(stops: DataFrame) -> DataFrame:
    """Return each stop's maximum (``stop_lat``, ``stop_lon``) pair within the service area."""
    stops_in_area = stops.where(in_service_area("stop_lat", "stop_lon"))
    return deduplicate_stops(stops_in_area, "stop_lat", "stop_lon")


def deduplicate_calls(stop_times: DataFrame, *columns: str) -> DataFrame:
    """Return one row per trip and stop sequence, keeping the maximum row ordered by ``columns``."""
    key = ["trip_id", "stop_sequence"]
    return get_max_row_per_key(stop_times.dropna(subset=key), key, columns)


def order_calls(stop_times: DataFrame, *columns: str) -> OrderedGroups:
    """Return each trip's deduplicated calls with the given columns, ordered by stop sequence."""
    return OrderedGroups.of(
        deduplicate_calls(stop_times, *columns), ["trip_id"], ["stop_sequence"]
    )


def order_shape_points(shapes: DataFrame) -> OrderedGroups:
    """Return each shape's distinct points in sequence order, dropping rows with nulls."""
    order_by = ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]
    return OrderedGroups.of(shapes.dropna().distinct(), ["shape_id"], order_by)
