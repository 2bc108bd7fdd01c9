"""Passenger-facing metrics: wait times, transfers, ride times and arrival forecast accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from kerbtime.functions.punctuality import is_plausible_delay
from kerbtime.functions.times import service_date
from kerbtime.operators.colocation import SaltedPartitioning
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.percentiles import percentile, with_cumulative_counts
from kerbtime.operators.task_sizes import in_small_tasks
from kerbtime.operators.time_joins import asof_join
from kerbtime.plans.punctuality.breakdowns import STOP_SKIPPED
from kerbtime.plans.timetable.entities import deduplicate_trips
from kerbtime.plans.warehouse.observations import (
    VISIT_KEY,
    get_forecasts_with_complete_key,
    observations,
    service_day_observations,
)
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.policy import Bounds
from kerbtime.sinks.scratch import keeping_only_result, materialize

PLANNED_TRANSFER_SECONDS = Bounds(120, 1200)
TRANSFER_WALK_SECONDS = 60
# Longer headways are treated as service breaks and do not count as passenger wait time.
MAX_HEADWAY_SECONDS = 3600

_LINE_KEY = ("route_id", "direction_id")


def compute_headways(
    trip_updates: DataFrame, trips: DataFrame, bunching_threshold_seconds: int = 180
) -> DataFrame:
    """Compute headway, bunching and expected wait statistics per route, direction and stop."""
    group_keys = [*_LINE_KEY, "stop_id"]
    gap_seconds = col("seconds")
    frequency = col("times")
    return (
        _count_arrival_gaps(
            _get_line_arrivals(observations(trip_updates, ["arrival_time"]), trips),
            group_keys,
        )
        .where(gap_seconds <= MAX_HEADWAY_SECONDS)
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("gap_count"),
            F.sum(
                when(gap_seconds <= bunching_threshold_seconds, frequency).otherwise(0)
            ).alias("bunched_count"),
            (F.sum(frequency * gap_seconds) / F.sum(frequency)).alias(
                "mean_gap_seconds"
            ),
            _expected_wait(frequency).alias("expected_wait_seconds"),
        )
    )


@in_small_tasks
def excess_waits(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute excess wait time (actual minus scheduled wait) per route and direction.

    Both waits use the same observed buses, once with actual and once with scheduled arrival
    times, so a bus missing from the feed does not penalize the route. Service breaks are detected
    from scheduled times only. Between breaks every headway counts, however long delays make it.
    """
    stop_day_keys = [*_LINE_KEY, "stop_id", "dt"]
    schedule_window = Window.partitionBy(*stop_day_keys).orderBy("due")
    stacked_arrivals = (
        _get_line_arrivals(
            service_day_observations(trip_updates, ["arrival_time"]), trips
        )
        .where(is_plausible_delay())
        .groupBy(
            *stop_day_keys,
            "arrival_time",
            expr("arrival_time - 60 * arrival_delay AS due"),
        )
        .agg(F.sum("buses").alias("buses"))
        .withColumn(
            "resumes",
            col("due") - lag("due").over(schedule_window) > MAX_HEADWAY_SECONDS,
        )
        .withColumn("stretch", count_if("resumes").over(schedule_window))
        .selectExpr(
            *stop_day_keys,
            "stretch",
            "buses",
            "stack(2, true, arrival_time, false, due) AS (is_actual, arrival_time)",
        )
    )
    actual_frequency = when(col("is_actual"), col("times")).otherwise(0)
    excess_wait = col("actual_wait_seconds") - col("planned_wait_seconds")
    return (
        _count_arrival_gaps(
            stacked_arrivals, [*_LINE_KEY, "stop_id", "stretch", "is_actual"]
        )
        .groupBy(*_LINE_KEY)
        .agg(
            F.sum(actual_frequency).alias("gap_count"),
            _expected_wait(col("times") - actual_frequency).alias(
                "planned_wait_seconds"
            ),
            _expected_wait(actual_frequency).alias("actual_wait_seconds"),
        )
        .withColumn("excess_wait_seconds", excess_wait)
    )


@keeping_only_result
def transfers(trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Count planned and successful connections per stop and route pair.

    Each arrival is as-of joined to the first departure of every other route scheduled within the
    planned transfer window, so it matches at most one departure per route.
    """
    detail_cols = ["route_id", "arrival_time", "departure_delay", "departure_time"]
    stop_visits = align_route_ids(
        observations(trip_updates, detail_cols), route_mapping
    )
    stop_visits = materialize(
        stop_visits.where(col("route_id").isNotNull()), "observations"
    )

    def scheduled_time(event: str) -> Column:
        actual_time = col(f"{event}_time")
        return when(actual_time > 0, actual_time - 60 * col(f"{event}_delay")).alias(
            f"{event}_due"
        )

    join_keys = ["stop_id", "dt"]
    arrivals = stop_visits.select(
        *join_keys,
        col("route_id").alias("from_route_id"),
        scheduled_time("arrival"),
        "arrival_time",
    )
    departures = stop_visits.groupBy(
        *join_keys, col("route_id").alias("to_route_id"), scheduled_time("departure")
    )
    min_transfer_seconds, max_transfer_seconds = PLANNED_TRANSFER_SECONDS
    connections = asof_join(
        arrivals.dropna(),
        departures.agg(F.min("departure_time").alias("departure_time")).dropna(),
        join_keys,
        (col("arrival_due") + min_transfer_seconds, col("departure_due")),
        max_transfer_seconds - min_transfer_seconds,
        forward=True,
        per=["to_route_id"],
        how="inner",
    )
    is_successful = col("departure_time") - col("arrival_time") >= TRANSFER_WALK_SECONDS
    return (
        connections.where(col("from_route_id") != col("to_route_id"))
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(
            count("*").alias("connections"), count_if(is_successful).alias("made_count")
        )
    )


@in_small_tasks
def ride_times(trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Compute median, p95 and buffer (p95 - p50) ride times per route and stop pair.

    Any two stops of a run form a ride, so the self-join is quadratic in stops per run; long runs
    are split across tasks. Durations rarely repeat within a stop pair, so rides are shuffled once
    without pre-aggregation. Only rides from skewed origin stops, which would overload a task, are
    pre-aggregated by duration.
    """
    detail_cols = [
        "feed_timestamp",
        "route_id",
        "arrival_time",
        "schedule_relationship",
    ]
    is_served = (col("arrival_time") > 0) & ~col("schedule_relationship").eqNullSafe(
        STOP_SKIPPED
    )
    stops = materialize(
        align_route_ids(
            observations(trip_updates, detail_cols).where(is_served), route_mapping
        ).select(
            *("trip_id", service_date("feed_timestamp").alias("day"), "route_id"),
            *("stop_id", "stop_sequence", "arrival_time"),
        ),
        "served-stops",
    )
    group_keys = ["route_id", "from_stop_id", "to_stop_id"]
    is_skewed = col("stop_id").isin(
        [*SaltedPartitioning.of(stops, "stop_id", stops.columns).shares]
    )
    skewed_counts = (
        _build_origin_destination_pairs(stops.where(is_skewed), stops)
        .groupBy(*group_keys, "seconds")
        .count()
    )
    rides = (
        _build_origin_destination_pairs(stops.where(~is_skewed), stops)
        .withColumn("count", lit(1))
        .unionByName(skewed_counts)
    )
    percentile_aggs = [
        percentile("seconds", percent).alias(f"p{percent}_seconds")
        for percent in (50, 95)
    ]
    return (
        with_cumulative_counts(rides, group_keys, "seconds", "count")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("rides"), *percentile_aggs)
        .withColumn("buffer_seconds", col("p95_seconds") - col("p50_seconds"))
    )


def compute_forecast_errors(
    trip_updates: DataFrame,
    route_mapping: DataFrame,
    horizon_minutes: Sequence[int] = (0, 2, 5, 10, 20),
) -> DataFrame:
    """Compute the error of earlier forecasts against the final arrival, per route and horizon."""
    has_arrival_time = col("arrival_time") > 0
    final_arrivals = (
        observations(trip_updates, ["feed_timestamp", "route_id", "arrival_time"])
        .where(has_arrival_time)
        .withColumnsRenamed(
            {"feed_timestamp": "final_snapshot", "arrival_time": "final_time"}
        )
    )
    forecasts = (
        get_forecasts_with_complete_key(trip_updates)
        .where(has_arrival_time)
        .select(*VISIT_KEY, "feed_timestamp", "arrival_time")
        .distinct()
    )
    lead_seconds = col("final_time") - col("feed_timestamp")
    horizon = coalesce(
        *(
            when(lead_seconds >= 60 * minutes, minutes)
            for minutes in sorted(horizon_minutes)[::-1]
        )
    )
    error = col("arrival_time") - col("final_time")
    return (
        splittable_join(
            forecasts, align_route_ids(final_arrivals, route_mapping), VISIT_KEY
        )
        .where((col("feed_timestamp") < col("final_snapshot")) & horizon.isNotNull())
        .groupBy("route_id", horizon.alias("horizon_minutes"))
        .agg(
            count("*").alias("forecasts"),
            count_if(F.abs(error) <= 60).alias("within_minute"),
            avg(error).alias("mean_error_seconds"),
            avg(F.abs(error)).alias("mean_abs_error_seconds"),
        )
    )


def _build_origin_destination_pairs(origins: DataFrame, stops: DataFrame) -> DataFrame:
    """Pair each origin with every downstream stop of its run, with the ride time in ``seconds``."""
    join_keys = ["trip_id", "day"]
    destinations = stops.selectExpr(
        *join_keys,
        "stop_id AS to_stop_id",
        "stop_sequence AS to_sequence",
        "arrival_time AS to_time",
    )
    ride_seconds = col("to_time") - col("arrival_time")
    is_downstream = expr("to_sequence > stop_sequence AND to_stop_id != stop_id")
    return splittable_join(
        origins, destinations, join_keys, condition=is_downstream & (ride_seconds > 0)
    ).select(
        "route_id",
        col("stop_id").alias("from_stop_id"),
        "to_stop_id",
        ride_seconds.alias("seconds"),
    )


def _get_line_arrivals(stop_visits: DataFrame, trips: DataFrame) -> DataFrame:
    arrivals = stop_visits.where(col("arrival_time") > 0).withColumn("buses", lit(1))
    return splittable_join(arrivals, deduplicate_trips(trips, *_LINE_KEY), ["trip_id"])


def _count_arrival_gaps(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return arrival gaps per group and day as a length (``seconds``) and frequency (``times``).

    Arrivals in the same second are pre-aggregated, which limits each window partition to one row
    per second.
    """
    arrival_window = Window.partitionBy(*keys, "dt").orderBy("arrival_time")
    return (
        arrivals.groupBy(*keys, "dt", "arrival_time")
        .agg(F.sum("buses").alias("buses"))
        .withColumn(
            "gap", col("arrival_time") - lag("arrival_time").over(arrival_window)
        )
        .selectExpr(*keys, "stack(2, gap, 1L, 0L, buses - 1) AS (seconds, times)")
        .where((col("times") > 0) & col("seconds").isNotNull())
    )


def _expected_wait(frequency: Column) -> Column:
    """Return the mean wait aggregate for random passenger arrivals, weighting gaps by length."""
    gap_seconds = col("seconds")
    return try_divide(
        F.sum(frequency * gap_seconds * gap_seconds), 2 * F.sum(frequency * gap_seconds)
    )
