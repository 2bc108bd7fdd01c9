"""Run-level delay metrics. A run is one trip on one day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from kerbtime.functions.punctuality import is_late, is_on_time, is_plausible_delay
from kerbtime.functions.times import day_type, local_hour
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.percentiles import percentile, with_cumulative_counts
from kerbtime.plans.timetable.entities import deduplicate_trips
from kerbtime.plans.warehouse.observations import observations, service_day_observations
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.sinks.scratch import keeping_only_result, materialize

RUN_KEY = ("trip_id", "dt")
RUN_ORDER_COLUMNS = ("stop_sequence", "stop_id")


def order_run_observations(trip_updates: DataFrame, *columns: str) -> OrderedGroups:
    """Group observations by run and order them by stop sequence."""
    return OrderedGroups.of(
        observations(trip_updates, columns), RUN_KEY, RUN_ORDER_COLUMNS
    )


def build_run_facts(trip_updates: DataFrame, by_service_day: bool = False) -> DataFrame:
    """Aggregate observations to one row per run. Spark prunes aggregates the caller doesn't use."""
    late_stop = when(is_late(), struct(*RUN_ORDER_COLUMNS))
    get_observations = service_day_observations if by_service_day else observations
    return (
        get_observations(trip_updates, ["feed_timestamp", "route_id"])
        .groupBy(*RUN_KEY)
        .agg(
            _at_first_stop("route_id").alias("route_id"),
            count("*").alias("observed_stops"),
            count_if(is_on_time()).alias("on_time_stops"),
            _at_first_stop("arrival_delay").alias("first_delay"),
            max_by("arrival_delay", struct(*RUN_ORDER_COLUMNS)).alias("last_delay"),
            F.max("arrival_delay").alias("max_delay"),
            F.min(late_stop)["stop_id"].alias("first_late_stop_id"),
            F.min("feed_timestamp").alias("first_seen"),
        )
    )


def summarize_runs(trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Summarize each run, including its first delay, last delay and first late stop."""
    return align_route_ids(
        build_run_facts(trip_updates).drop("first_seen"), route_mapping
    )


def compute_extra_running_time(
    trip_updates: DataFrame,
    route_mapping: DataFrame,
    percents: Sequence[int] = (50, 85, 95),
) -> DataFrame:
    """Compute percentiles of the delay gained per run, in minutes, by route, day type and hour.

    Planners add the median to the running time and cover the rest, up to the 95th percentile,
    with layover. A run is measured from its first observed stop to its last, needs at least two
    observed stops, and may span midnight.
    """
    group_keys = ["route_id", "day_type", "local_hour"]
    is_measurable = (
        (col("observed_stops") > 1)
        & is_plausible_delay("first_delay")
        & is_plausible_delay("last_delay")
    )
    histogram = (
        align_route_ids(
            build_run_facts(trip_updates, by_service_day=True).where(is_measurable),
            route_mapping,
        )
        .withColumn("day_type", day_type("dt"))
        .withColumn("local_hour", local_hour("first_seen"))
        .groupBy(*group_keys, (col("last_delay") - col("first_delay")).alias("lost"))
        .count()
    )
    percentile_aggs = [
        percentile("lost", percent).alias(f"p{percent}_minutes") for percent in percents
    ]
    return (
        with_cumulative_counts(histogram, group_keys, "lost", "count")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("runs"), *percentile_aggs)
    )


def compute_segment_delay_gains(trip_updates: DataFrame) -> DataFrame:
    """Compute the delay gained, in minutes, and p85 travel time per pair of consecutive stops."""
    arrival_time = when(col("arrival_time") > 0, col("arrival_time"))
    traversals = (
        order_run_observations(trip_updates, "arrival_time")
        .lag(
            from_stop_id=(col("stop_id"), 1),
            from_delay=(col("arrival_delay"), 1),
            from_arrival=(arrival_time, 1),
        )
        .rows.where(
            is_plausible_delay("from_delay") & is_plausible_delay("arrival_delay")
        )
    )
    histogram = traversals.groupBy(
        "from_stop_id",
        col("stop_id").alias("to_stop_id"),
        (arrival_time - col("from_arrival")).alias("seconds"),
    ).agg(
        count("*").alias("passages"),
        F.sum(col("arrival_delay") - col("from_delay")).alias("gain"),
    )
    segment_keys = ["from_stop_id", "to_stop_id"]
    return (
        with_cumulative_counts(histogram, segment_keys, "seconds", "passages")
        .groupBy(*segment_keys)
        .agg(
            F.sum("passages").alias("passages"),
            F.sum("gain").alias("total_gain"),
            (F.sum("gain") / F.sum("passages")).alias("mean_gain"),
            percentile("seconds", 85).alias("p85_seconds"),
        )
    )


@keeping_only_result
def handovers(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Count late starts per route, and how many follow a late finish in the same vehicle block."""
    block_trips = deduplicate_trips(trips, "route_id", "block_id").where(
        col("block_id").isNotNull()
    )
    runs = build_run_facts(trip_updates).select(
        *RUN_KEY, "first_seen", "first_delay", "last_delay"
    )
    runs_by_block = OrderedGroups.of(
        materialize(runs.join(block_trips, "trip_id"), "rostered-runs"),
        ["block_id", "dt"],
        ["first_seen", "trip_id"],
    )
    previous_ends_late = is_late("handed_delay")
    starts_late = is_late("first_delay")
    return (
        runs_by_block.lag(handed_delay=(col("last_delay"), 1))
        .rows.where(col("handed_delay").isNotNull())
        .groupBy("route_id")
        .agg(
            count("*").alias("handovers"),
            count_if(previous_ends_late).alias("late_ends"),
            count_if(starts_late).alias("late_starts"),
            count_if(previous_ends_late & starts_late).alias("inherited"),
        )
    )


def _at_first_stop(column: str) -> Column:
    return min_by(column, struct(*RUN_ORDER_COLUMNS))
