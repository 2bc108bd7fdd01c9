"""Propose a retimed timetable based on observed delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from kerbtime.functions.punctuality import is_plausible_delay
from kerbtime.functions.times import clock_seconds, format_timetable_time
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.percentiles import percentile, with_cumulative_counts
from kerbtime.plans.timetable.entities import (
    deduplicate_calls,
    order_calls,
    deduplicate_trips,
)
from kerbtime.plans.warehouse.observations import CALL_KEY, observations
from kerbtime.sinks.drafts import StagedWrite
from kerbtime.sinks.scratch import materialize
from kerbtime.sources.csv_tables import read_records, write_records
from kerbtime.sources.schemas import TABLE_SCHEMAS

_STOP_TIMES_COLUMNS = TABLE_SCHEMAS["stop_times"]
_TIME_COLUMNS = ("arrival_time", "departure_time")


def retime_stop_times(
    stop_times: DataFrame,
    trips: DataFrame,
    trip_updates: DataFrame,
    min_observations: int = 5,
) -> DataFrame:
    """Shift each call by ``shift_minutes``, then clamp so that times never decrease within a trip.

    The shift is the median delay of calls with the same stop, sequence, route and direction,
    or 0 if there are fewer than ``min_observations`` observations. Invalid times become null.
    """
    route_key = ["route_id", "direction_id"]
    value_columns = [
        name for name in _STOP_TIMES_COLUMNS if name not in ("trip_id", "stop_sequence")
    ]
    calls = splittable_join(
        deduplicate_calls(stop_times, *value_columns),
        deduplicate_trips(trips, *route_key),
        ["trip_id"],
        "left",
    ).select(
        *_STOP_TIMES_COLUMNS,
        struct("stop_id", "stop_sequence", *route_key).alias("pool")
    )
    observations_df = observations(trip_updates).where(is_plausible_delay())
    histogram = (
        observations_df.join(calls, list(CALL_KEY))
        .groupBy("pool", "arrival_delay")
        .count()
    )
    median = when(F.sum("count") >= min_observations, percentile("arrival_delay", 50))
    grouped_delays = with_cumulative_counts(
        histogram, ["pool"], "arrival_delay", "count"
    ).groupBy("pool")
    shifted_df = splittable_join(
        calls, grouped_delays.agg(median.alias("shift_minutes")), ["pool"], "left"
    )
    shifted_df = materialize(
        shifted_df.drop("pool").fillna(0, ["shift_minutes"]), "shifted-calls"
    )

    arrival, departure = (
        clock_seconds(name) + 60 * col("shift_minutes") for name in _TIME_COLUMNS
    )
    clamped_arrival = greatest(arrival, col("latest"), lit(0))
    retimed_columns = {
        "arrival_time": when(
            arrival.isNotNull(), format_timetable_time(clamped_arrival)
        ),
        "departure_time": when(
            departure.isNotNull(),
            format_timetable_time(greatest(departure, clamped_arrival)),
        ),
    }
    ordered_calls = OrderedGroups.of(shifted_df, ["trip_id"], ["stop_sequence"])
    with_running_max = ordered_calls.over_earlier(
        latest=(F.max, greatest(arrival, departure))
    ).rows
    return with_running_max.withColumns(retimed_columns).drop("latest")


def export_stop_times(calls: DataFrame, path: str) -> None:
    """Write calls as a multi-part stop_times CSV, publishing only after read-back validation."""
    with StagedWrite(calls.sparkSession, path) as staged:
        write_records(calls.select(*_STOP_TIMES_COLUMNS), staged.path)
        loaded_df = read_records(
            calls.sparkSession, staged.path, _STOP_TIMES_COLUMNS
        ).where("fault IS NULL")
        times = [clock_seconds(name) for name in _TIME_COLUMNS]
        with_running_max = order_calls(loaded_df, *_TIME_COLUMNS).over_earlier(
            latest=(F.max, greatest(*times))
        )
        is_out_of_order = (least(*times) < col("latest")) | (times[1] < times[0])
        if (
            loaded_df.count() != calls.count()
            or not with_running_max.rows.where(is_out_of_order).isEmpty()
        ):
            raise ValueError(
                "The timetable would not load whole, or its times go back."
            )
        staged.publish()
