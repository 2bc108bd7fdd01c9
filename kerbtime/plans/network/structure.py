"""Stop network topology: connected components, PageRank centrality and walking links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from kerbtime.operators.components import connected_components
from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.operators.nearest import find_nearest_neighbours
from kerbtime.operators.pagerank import pagerank
from kerbtime.plans.timetable.entities import order_calls, get_stop_locations
from kerbtime.policy import SERVICE_LATITUDES
from kerbtime.sinks.scratch import materialize


def find_connected_components(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each stop with its component ID (the component's minimum stop ID) and component size.

    Linking each stop on a trip to the trip's minimum stop ID connects them with one edge per stop.
    """
    trip_stops = stop_times.select("trip_id", col("stop_id").alias("a")).dropna()
    min_stop_per_trip = trip_stops.groupBy("trip_id").agg(F.min("a").alias("b"))
    nodes = union_all(
        table.select(col("stop_id").alias("node")) for table in (stop_times, stops)
    )
    return connected_components(
        nodes.dropna().distinct(),
        splittable_join(trip_stops, min_stop_per_trip, ["trip_id"]),
    ).withColumnsRenamed({"node": "stop_id", "component": "component_id"})


def compute_pagerank(stop_times: DataFrame) -> DataFrame:
    """Compute each stop's PageRank, weighting edges between consecutive stops by trip count."""
    stop_struct = struct("stop_sequence", "stop_id")
    edges = (
        order_calls(stop_times, "stop_id")
        .transform(lambda df: df.where(col("stop_id").isNotNull()))
        .over_earlier(came_from=(F.max, stop_struct))
        .rows.groupBy(
            col("came_from.stop_id").alias("source"), col("stop_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges, "hops")
    nodes = edges.select(col("target").alias("node")).distinct()
    return pagerank(nodes, edges.dropna()).withColumnRenamed("node", "stop_id")


def find_walking_links(
    stops: DataFrame, k: int = 3, radius_metres: float = 400
) -> DataFrame:
    """Return each stop's ``k`` nearest neighbours within ``radius_metres``."""
    points = get_stop_locations(stops).toDF("id", "lat", "lon")
    links = find_nearest_neighbours(points, k, radius_metres, SERVICE_LATITUDES)
    return links.withColumnRenamed("id", "stop_id")
