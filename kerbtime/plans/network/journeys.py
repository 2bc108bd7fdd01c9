"""Single-source reachability searches over the stop network.

Both searches add one boarding per round, starting from the stops improved in the previous round,
until no stop improves. They scan whole trips, as in Delling, Pajor and Werneck's RAPTOR, so the
stop pairs within a trip are never enumerated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from kerbtime.functions.times import clock_seconds
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import Scratch, materialize


def compute_min_boardings(stop_times: DataFrame, origin: str) -> DataFrame:
    """Return the minimum boardings from ``origin`` to each reachable stop, ignoring trip times."""
    spark = stop_times.sparkSession
    with Scratch(spark, "boardings") as scratch:
        trip_stops = scratch.save(
            stop_times.select("trip_id", "stop_id", "stop_sequence").dropna()
        ).rows

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boarded_trips = (
                splittable_join(trip_stops, frontier, ["stop_id"])
                .groupBy("trip_id")
                .agg(
                    F.min("stop_sequence").alias("boarded_at"),
                    (F.min("cost") + 1).alias("cost"),
                )
            )
            is_downstream = col("stop_sequence") > col("boarded_at")
            return splittable_join(
                trip_stops, boarded_trips, ["trip_id"], condition=is_downstream
            )

        min_costs = _compute_min_costs(spark, scratch, origin, 0, expand_frontier)
    return min_costs.select("stop_id", col("cost").cast("int").alias("boardings"))


def compute_earliest_arrivals(
    stop_times: DataFrame, active_trips: DataFrame, origin: str, start_seconds: int
) -> DataFrame:
    """Return the earliest arrival time, in timetable seconds, at each reachable stop.

    Each round sorts only the trips that can be boarded at a stop improved in the previous round.
    """
    spark = stop_times.sparkSession
    active_stop_times = splittable_join(
        stop_times, active_trips.distinct(), ["trip_id"], "left_semi"
    )
    with Scratch(spark, "arrivals") as scratch:
        events = scratch.save(
            _events(active_stop_times).where(col("at") >= start_seconds)
        ).rows
        trips = OrderedGroups.of(
            events, ["trip_id"], ["stop_sequence", "departs", "stop_id", "at"]
        )

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            boarding_time = when(col("departs") & (col("at") >= col("cost")), col("at"))
            frontier = broadcast_if_small(frontier)
            boardings = splittable_join(events, frontier, ["stop_id"]).where(
                boarding_time.isNotNull()
            )
            boardable_trips = broadcast_if_small(
                scratch.save(boardings.select("trip_id").distinct()).rows
            )
            trip_events = (
                trips.transform(
                    lambda df: splittable_join(df, boardable_trips, ["trip_id"], "semi")
                )
                .transform(
                    lambda df: splittable_join(df, frontier, ["stop_id"], "left")
                )
                .over_earlier(boarded=(F.min, boarding_time))
            )
            arrivals = trip_events.rows.where(
                ~col("departs") & (col("at") >= col("boarded"))
            )
            return arrivals.select("stop_id", col("at").alias("cost"))

        min_costs = _compute_min_costs(
            spark, scratch, origin, start_seconds, expand_frontier
        )
    return min_costs.withColumnRenamed("cost", "arrival_seconds")


def _events(stop_times: DataFrame) -> DataFrame:
    """Unpivot stop times into valid arrival and departure events; arrivals sort first at a stop."""
    event_structs = [
        struct(lit(is_departure).alias("departs"), clock_seconds(time_col).alias("at"))
        for is_departure, time_col in (
            (False, "arrival_time"),
            (True, "departure_time"),
        )
    ]
    events = stop_times.select(
        "trip_id", "stop_sequence", "stop_id", inline(array(*event_structs))
    )
    return events.dropna().distinct()


def _compute_min_costs(
    spark: SparkSession,
    scratch: Scratch,
    origin: str,
    initial_cost: int,
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum cost per stop by applying ``expand_frontier`` until no cost improves.

    ``expand_frontier`` takes and returns a DataFrame with ``stop_id`` and ``cost`` columns.
    """
    schema = "stop_id string, cost bigint, improved boolean"
    min_costs = create_literal_df(spark, [(origin, initial_cost, True)], schema)
    improved_count = 1
    while improved_count:
        candidates = expand_frontier(
            min_costs.where("improved").drop("improved")
        ).select("stop_id", "cost")
        previous_costs = min_costs.withColumn("improved", lit(False))
        # The existing row wins ties (False < True), so only a strictly lower cost counts as improved.
        updated_costs = (
            previous_costs.unionByName(candidates.withColumn("improved", lit(True)))
            .groupBy("stop_id")
            .agg(F.min(struct("cost", "improved")).alias("best"))
            .select("stop_id", "best.*")
        )
        saved = scratch.save(updated_costs, improved=count_if("improved"))
        min_costs = saved.rows
        improved_count = saved.metrics["improved"]
    return materialize(min_costs.drop("improved"), "reached-stops")
