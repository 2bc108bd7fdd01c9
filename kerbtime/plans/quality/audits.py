"""Audits of feed collection, partitioning and row counts through the pipeline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    lpad,
    min_by,
    struct,
    when,
)

from kerbtime.functions.times import (
    local_date,
    local_hour,
    service_date,
    utc_date,
    utc_timestamp,
)
from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.operators.spells import sessionize
from kerbtime.plans.warehouse.observations import (
    CALL_KEY,
    VISIT_KEY,
    call_weights,
    with_snapshot_date,
)
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.sinks.scratch import materialize


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds on their common columns, adding ``table_name`` to identify the source."""
    common_columns = ["feed_timestamp", "trip_id", "route_id", "dt", "hour"]
    return union_all(
        df.select(lit(name).alias("table_name"), *common_columns)
        for name, df in feeds.items()
    )


def compute_row_funnel(trip_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count feed rows by UTC day and outcome; ``matched + surplus`` equals the mart's total."""
    deduplicated_df = get_max_row_per_key(
        with_snapshot_date(trip_updates),
        VISIT_KEY,
        ["arrival_delay"],
        count_as="forecasts",
    )
    known_trips = stop_times.select("trip_id", lit(True).alias("known_trip")).distinct()
    joined_df = splittable_join(deduplicated_df, known_trips, ["trip_id"], "left").join(
        call_weights(stop_times), list(CALL_KEY), "left"
    )
    outcome = (
        when(col("arrival_delay").isNull(), "null_delay")
        .when(col("known_trip").isNull(), "unknown_trip")
        .when(col("weight").isNull(), "unknown_call")
        .otherwise("matched")
    )
    outcomes = ["null_delay", "unknown_trip", "unknown_call", "matched"]
    return joined_df.groupBy("dt").agg(
        F.sum("forecasts").alias("raw_rows"),
        F.sum(col("forecasts") - 1).alias("superseded"),
        *(count_if(outcome == name).alias(name) for name in outcomes),
        F.sum(when(outcome == "matched", col("weight") - 1).otherwise(0)).alias(
            "surplus"
        ),
    )


def summarize_feed_folders(feed_df: DataFrame) -> DataFrame:
    """Count rows, snapshots and timestamp anomalies per feed and date/hour partition."""
    expected_hour = lpad(local_hour("feed_timestamp").cast("string"), 2, "0")
    expected_partition = struct(
        local_date("feed_timestamp").alias("dt"), expected_hour.alias("hour")
    )
    has_null_timestamp = col("feed_timestamp").isNull()
    anomalies = {
        "untimed_rows": has_null_timestamp,
        "other_day_rows": utc_date("feed_timestamp") != col("dt"),
        "late_rows": ~has_null_timestamp & (expected_partition < struct("dt", "hour")),
    }
    partition_key = ["table_name", "dt", "hour"]
    per_snapshot = feed_df.groupBy(*partition_key, "feed_timestamp").count()
    return per_snapshot.groupBy(*partition_key).agg(
        F.sum("count").alias("row_count"),
        count("feed_timestamp").alias("snapshots"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in anomalies.items()
        ),
    )


def find_collection_periods(
    feed_df: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Sessionize each feed's snapshots into collection periods, with the gap before each."""
    snapshots = feed_df.select("table_name", "feed_timestamp").dropna().distinct()
    ordered_snapshots = OrderedGroups.of(snapshots, ["table_name"], ["feed_timestamp"])
    is_period_start = col("feed_timestamp") == col("spell_start")
    return (
        sessionize(ordered_snapshots, "feed_timestamp", max_gap_seconds)
        .rows.groupBy("table_name", utc_timestamp("spell_start").alias("started_at"))
        .agg(
            utc_timestamp(F.max("feed_timestamp")).alias("ended_at"),
            count("*").alias("snapshots"),
            F.max(when(is_period_start, col("gap"))).alias("gap_before_seconds"),
        )
    )


def compare_feed_trip_coverage(feed_df: DataFrame) -> DataFrame:
    """Count the trips that appear in both feeds or in only one, per service day."""
    in_trip_updates = col("forecast")
    in_positions = col("tracked")
    return (
        feed_df.dropna(subset=["feed_timestamp", "trip_id"])
        .groupBy(service_date("feed_timestamp").alias("service_date"), "trip_id")
        .agg(
            bool_or(col("table_name") == "trip_updates").alias("forecast"),
            bool_or(col("table_name") == "vehicle_position").alias("tracked"),
        )
        .groupBy("service_date")
        .agg(
            count_if(in_trip_updates & in_positions).alias("in_both"),
            count_if(~in_positions).alias("only_forecast"),
            count_if(~in_trip_updates).alias("only_tracked"),
        )
    )


def find_unknown_routes(
    feed_df: DataFrame, route_mapping: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Find feed route ids missing from the timetable and suggest their trips' most common route."""
    per_trip = (
        align_route_ids(feed_df, route_mapping)
        .where(col("route_id").isNotNull())
        .join(broadcast_if_small(routes.select("route_id")), "route_id", "left_anti")
        .groupBy("route_id", "trip_id")
        .count()
    )
    per_trip = materialize(per_trip, "unknown-route-trips")
    trip_routes = trips.select("trip_id", col("route_id").alias("suggested_route_id"))
    candidates = splittable_join(per_trip, trip_routes.dropna().distinct(), ["trip_id"])
    sort_key = struct(-col("count"), "suggested_route_id")
    suggestions = (
        candidates.groupBy("route_id", "suggested_route_id")
        .count()
        .groupBy("route_id")
        .agg(
            min_by("suggested_route_id", sort_key).alias("suggested_route_id"),
            F.max("count").alias("votes"),
        )
    )
    totals = per_trip.groupBy("route_id").agg(
        F.sum("count").alias("row_count"), count("trip_id").alias("trip_count")
    )
    return totals.join(suggestions, "route_id", "left").fillna(0, ["votes"])
