"""On-time performance (OTP) by dimensions other than the mart's day and route.

``weighted_obs`` always holds the weighted observations that the mart is built from, so totals
derived from it reconcile with the mart.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from kerbtime.functions import punctuality
from kerbtime.functions.percentages import percentage
from kerbtime.functions.punctuality import (
    on_time_pct,
    on_time_count_aggs,
    sum_weight_if,
)
from kerbtime.functions.times import local_timestamp, month_label
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.percentiles import percentile, with_cumulative_counts
from kerbtime.plans.timetable.entities import (
    exclude_last_calls,
    is_timepoint,
    deduplicate_stops,
    allows_pickup,
)
from kerbtime.plans.warehouse.observations import (
    VISIT_KEY,
    get_forecasts_with_complete_key,
    with_timetable_weight,
)
from kerbtime.plans.warehouse.staging import align_route_ids

# GTFS Realtime schedule_relationship value for a skipped stop.
STOP_SKIPPED = 1


def compute_otp_by_stop(weighted_obs: DataFrame, stops: DataFrame) -> DataFrame:
    """Count early, on-time and late arrivals per stop, and add its name, coordinates and OTP."""
    count_aggs = _punctuality_count_aggs()
    per_stop = weighted_obs.groupBy("stop_id").agg(*_alias_columns(count_aggs))
    detail_cols = ["stop_name", "stop_lat", "stop_lon"]
    return per_stop.join(
        deduplicate_stops(stops, *detail_cols), "stop_id", "left"
    ).select("stop_id", *detail_cols, *count_aggs, on_time_pct().alias("otp_pct"))


def compute_otp_by_weekday_and_hour(weighted_obs: DataFrame) -> DataFrame:
    """Compute OTP and mean delay by route and the snapshot's local weekday (Monday=1) and hour."""
    local_ts = local_timestamp("feed_timestamp")
    weekday = (F.weekday(local_ts) + 1).alias("weekday")
    hour = F.hour(local_ts).alias("local_hour")
    total_delay_minutes = F.sum(col("weight") * col("arrival_delay"))
    return (
        weighted_obs.groupBy("route_id", weekday, hour)
        .agg(*on_time_count_aggs(), total_delay_minutes.alias("minutes"))
        .withColumn("otp_pct", on_time_pct())
        .withColumn("mean_delay", col("minutes") / col("total_observations"))
        .drop("minutes")
    )


def compute_monthly_totals(weighted_obs: DataFrame) -> DataFrame:
    """Aggregate by month and route, with subtotals and a grand total identified by ``level``."""
    count_aggs = _punctuality_count_aggs()
    per_trip = weighted_obs.groupBy(
        month_label("dt").alias("month"), "route_id", "trip_id"
    ).agg(*_alias_columns(count_aggs))
    grouping_level = lit(["month_route", "month", "route", "total"])[
        grouping_id().cast("int")
    ]
    return (
        per_trip.cube("month", "route_id")
        .agg(
            grouping_level.alias("level"),
            *(F.sum(name).alias(name) for name in count_aggs),
            count_distinct("trip_id").alias("trip_count"),
        )
        .select("level", "month", "route_id", *count_aggs, "trip_count")
        .withColumn("otp_pct", on_time_pct())
    )


def compute_otp_by_on_time_window(
    weighted_obs: DataFrame,
    lower_bounds: Sequence[int] = (-2, -1, 0),
    upper_bounds: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute each route's OTP for every combination of lower and upper on-time delay bounds."""
    window_aggs = [
        struct(
            lit(lower).alias("earliest"),
            lit(upper).alias("latest"),
            F.sum("weight").alias("total_observations"),
            sum_weight_if(col("arrival_delay").between(lower, upper)).alias(
                "on_time_count"
            ),
        )
        for lower, upper in product(lower_bounds, upper_bounds)
    ]
    per_route = weighted_obs.groupBy("route_id").agg(
        array(*window_aggs).alias("scores")
    )
    return per_route.select("route_id", inline("scores")).withColumn(
        "otp_pct", on_time_pct()
    )


def compute_otp_with_skipped_stops(
    trip_updates: DataFrame, stop_times: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Compute daily OTP per route, counting each visit once and skipped stops as failures."""
    status = (
        when(col("schedule_relationship") == STOP_SKIPPED, "skipped")
        .when(col("arrival_delay").isNull(), "unknown")
        .when(punctuality.is_on_time(), "on_time")
        .otherwise("off_time")
    )
    statuses = ("skipped", "unknown", "on_time", "off_time")
    known_status_count = (
        col("skipped_count") + col("on_time_count") + col("off_time_count")
    )
    return (
        _get_scheduled_visits(trip_updates, stop_times, route_mapping, "arrival_delay")
        .groupBy("dt", "route_id")
        .agg(*(count_if(status == name).alias(f"{name}_count") for name in statuses))
        .withColumn("strict_pct", percentage("on_time_count", known_status_count))
    )


def compute_timepoint_departure_otp(
    trip_updates: DataFrame, stop_times: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Compute departure OTP at timepoints per route and month.

    The mart penalizes a bus that arrives early and then waits, but it is early departures that
    make passengers miss the bus. Here each served stop counts once, using its departure delay.
    """
    timepoints = exclude_last_calls(
        stop_times.where(is_timepoint() & allows_pickup()), stop_times
    )
    delay_col = "departure_delay"
    is_served = col(delay_col).isNotNull() & ~col("schedule_relationship").eqNullSafe(
        STOP_SKIPPED
    )
    return (
        _get_scheduled_visits(trip_updates, timepoints, route_mapping, delay_col)
        .where(is_served)
        .groupBy("route_id", month_label("dt").alias("month"))
        .agg(
            F.count("*").alias("departures"),
            count_if(punctuality.is_early(delay_col)).alias("early_count"),
            count_if(punctuality.is_on_time(delay_col)).alias("on_time_count"),
            count_if(punctuality.is_late(delay_col)).alias("late_count"),
        )
        .withColumn("otp_pct", percentage("on_time_count", "departures"))
    )


def compute_delay_distribution(
    weighted_obs: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles, mean and stddev of plausible delays per route and month."""
    group_keys = ["route_id", "month"]
    histogram = (
        weighted_obs.where(punctuality.is_plausible_delay())
        .groupBy("route_id", month_label("dt").alias("month"), "arrival_delay")
        .agg(F.sum("weight").alias("weight"))
    )
    count, delay_sum, sum_of_squares = (
        F.sum(col("weight") * col("arrival_delay") ** power) for power in range(3)
    )
    variance = try_divide(
        greatest(sum_of_squares - delay_sum * delay_sum / count, lit(0.0)), count - 1
    )
    return (
        with_cumulative_counts(histogram, group_keys, "arrival_delay", "weight")
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("total_observations"),
            *(
                percentile("arrival_delay", percent).alias(f"p{percent}")
                for percent in percents
            ),
            (delay_sum / count).alias("mean_delay"),
            sqrt(variance).alias("stddev_delay"),
        )
    )


def _get_scheduled_visits(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    route_mapping: DataFrame,
    delay_col: str,
) -> DataFrame:
    """Return the latest forecast for each scheduled stop visit, even if its delay is null."""
    detail_cols = ["route_id", delay_col, "schedule_relationship"]
    visits = get_max_row_per_key(
        get_forecasts_with_complete_key(trip_updates), VISIT_KEY, detail_cols
    )
    return align_route_ids(with_timetable_weight(visits, stop_times), route_mapping)


def _punctuality_count_aggs() -> dict[str, Column]:
    return {
        "total_observations": F.sum("weight"),
        "early_count": sum_weight_if(punctuality.is_early()),
        "on_time_count": sum_weight_if(punctuality.is_on_time()),
        "late_count": sum_weight_if(punctuality.is_late()),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
