"""Network analysis jobs over the tables of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime.operators.joins import splittable_join
from kerbtime.plans.network import journeys, structure
from kerbtime.plans.timetable.service import get_active_services
from kerbtime.sources.tables import Tables

CENTRAL_STATION_STOP_ID = "0000001"
TRAVEL_DATE = date(2025, 11, 12)
DEPARTURE_SECONDS = 6 * 3600


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the stop network."""
    tables = Tables(spark, data_dir)
    return structure.find_connected_components(tables["stop_times"], tables["stops"])


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's PageRank centrality in the scheduled network."""
    return structure.compute_pagerank(Tables(spark, data_dir)["stop_times"])


def nearest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's three nearest neighbours within 400 metres."""
    return structure.find_walking_links(Tables(spark, data_dir)["stops"])


def fewest_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of boardings from the central station to each stop."""
    return journeys.compute_min_boardings(
        Tables(spark, data_dir)["stop_times"], CENTRAL_STATION_STOP_ID
    )


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival at each stop from the central station on a weekday morning."""
    tables = Tables(spark, data_dir)
    calendars = tables["calendar"], tables["calendar_dates"]
    services = get_active_services(*calendars, TRAVEL_DATE, TRAVEL_DATE)
    active_trips = splittable_join(
        tables["trips"], services, ["service_id"], "left_semi"
    )
    return journeys.compute_earliest_arrivals(
        tables["stop_times"],
        active_trips.select("trip_id"),
        CENTRAL_STATION_STOP_ID,
        DEPARTURE_SECONDS,
    )
