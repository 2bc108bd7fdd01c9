"""Calculations on scheduled times: arrival interpolation, schedule deviation and layovers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, struct, when

from kerbtime.functions.times import clock_seconds, nearest_scheduled_time
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.plans.timetable.entities import order_calls, deduplicate_trips
from kerbtime.plans.warehouse.observations import (
    CALL_KEY,
    VISIT_KEY,
    observations,
    group_by_call,
)
from kerbtime.sinks.scratch import materialize


def interpolate_arrivals(stop_times: DataFrame) -> DataFrame:
    """Return each call's arrival in seconds, linearly interpolating between timed calls."""
    scheduled_arrival = col("given")
    position = col("place")
    timed_call = when(
        scheduled_arrival.isNotNull(), struct(position, scheduled_arrival)
    )
    calls = (
        order_calls(stop_times, "arrival_time", "stop_id")
        .transform(lambda df: df.withColumn("given", clock_seconds("arrival_time")))
        .numbered("place")
        .over_earlier(before=(F.max, timed_call))
        .over_later(after=(F.min, timed_call))
    )
    prev_call = col("before")
    next_call = col("after")
    interpolated_arrival = prev_call.given + floor(
        (next_call.given - prev_call.given)
        * (position - prev_call.place)
        / (next_call.place - prev_call.place)
    )
    origin = (
        when(scheduled_arrival.isNotNull(), "given")
        .when(interpolated_arrival.isNotNull(), "interpolated")
        .otherwise("missing")
    )
    return calls.rows.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        coalesce(scheduled_arrival, interpolated_arrival).alias("arrival_seconds"),
        origin.alias("origin"),
    )


def recompute_delays(
    trip_updates: DataFrame, stop_times: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Compute observed minus scheduled arrival time and flag mismatches with the reported delay."""
    scheduled = (
        group_by_call(stop_times)
        .agg(F.min(clock_seconds("arrival_time")).alias("due_seconds"))
        .where(col("due_seconds").isNotNull())
    )
    arrivals = observations(trip_updates, ["arrival_time"]).where(
        col("arrival_time") > 0
    )
    deviation = col("arrival_time") - col("due.epoch")
    return (
        arrivals.join(scheduled, list(CALL_KEY))
        .withColumn("due", nearest_scheduled_time("dt", "due_seconds", "arrival_time"))
        .select(
            *VISIT_KEY,
            "due.service_date",
            deviation.alias("deviation_seconds"),
            "arrival_delay",
            (F.abs(deviation - 60 * col("arrival_delay")) > tolerance_seconds).alias(
                "disagrees"
            ),
        )
    )


def compute_layovers(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the scheduled layover before each trip except the first, per service and block.

    Layovers are measured from the latest end time of the trips that start earlier. A short layover
    propagates delays; a negative one means that the same bus is assigned to overlapping trips.
    """
    times = [clock_seconds(name) for name in ("arrival_time", "departure_time")]
    trip_spans = stop_times.groupBy("trip_id").agg(
        F.min(least(*times)).alias("start_seconds"),
        F.max(greatest(*times)).alias("end"),
    )
    block_key = ["service_id", "block_id"]
    block_trips = materialize(
        deduplicate_trips(trips, *block_key).join(trip_spans, "trip_id").dropna(),
        "roster",
    )
    ordered_trips = OrderedGroups.of(
        block_trips, block_key, ["start_seconds", "trip_id"]
    )
    return (
        ordered_trips.over_earlier(before=(F.max, struct("end", "trip_id")))
        .rows.where(col("before").isNotNull())
        .select(
            *block_key,
            "trip_id",
            "start_seconds",
            col("before.trip_id").alias("previous_trip_id"),
            (col("start_seconds") - col("before.end")).alias("layover_seconds"),
        )
    )
