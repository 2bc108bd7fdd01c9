"""GPS fixes (one valid position per bus and snapshot) and trajectories (fixes ordered by time)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from kerbtime.functions.geo import great_circle_metres, in_service_area
from kerbtime.functions.times import utc_date, utc_timestamp
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.spells import sessionize
from kerbtime.operators.time_joins import asof_join
from kerbtime.policy import PLAUSIBLE_SPEED_KMH

FIX_KEY = ("vehicle_id", "feed_timestamp")
# A bus's movement is not inferred across gaps longer than this.
MAX_FIX_GAP_SECONDS = 300


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Keep rows with a non-null vehicle ID and timestamp and a position inside the service area."""
    return positions.dropna(subset=list(FIX_KEY)).where(
        in_service_area("latitude", "longitude")
    )


def deduplicate_fixes(positions: DataFrame, *columns: str) -> DataFrame:
    """Return one valid row per bus and snapshot, keeping the maximum when ordered by ``columns``."""
    return get_max_row_per_key(filter_valid_positions(positions), FIX_KEY, columns)


def build_trajectories(fixes_df: DataFrame) -> OrderedGroups:
    """Group fixes by bus and order them by timestamp."""
    return OrderedGroups.of(fixes_df, ["vehicle_id"], ["feed_timestamp"])


def get_delay_reports(trip_updates: DataFrame) -> DataFrame:
    """Return the maximum reported ``trip_delay`` per trip and snapshot."""
    reports_df = trip_updates.select("trip_id", "feed_timestamp", "trip_delay").dropna()
    return reports_df.groupBy("trip_id", "feed_timestamp").agg(
        F.max("trip_delay").alias("trip_delay")
    )


def with_last_delay(positions: DataFrame, trip_updates: DataFrame) -> DataFrame:
    """As-of join each fix to its trip's last reported delay, ignoring stale reports."""
    fix_time = col("feed_timestamp")
    report_time = col("reported_at")
    joined_df = asof_join(
        deduplicate_fixes(positions, "trip_id", "latitude", "longitude"),
        get_delay_reports(trip_updates).withColumnRenamed(
            "feed_timestamp", "reported_at"
        ),
        ["trip_id"],
        (fix_time, report_time),
        MAX_FIX_GAP_SECONDS,
    )
    return joined_df.withColumn("age_seconds", fix_time - report_time).drop(
        "reported_at"
    )


def compute_daily_distances(positions: DataFrame) -> DataFrame:
    """Compute kilometres and tracked time per bus and UTC day.

    Legs with implausible speeds are excluded from the totals and counted as GPS jumps.
    """
    legs = build_trajectories(
        deduplicate_fixes(positions, "latitude", "longitude")
    ).lag(start=(struct("feed_timestamp", "latitude", "longitude"), 1))
    metres = great_circle_metres(
        "start.latitude", "start.longitude", "latitude", "longitude"
    )
    seconds = col("feed_timestamp") - col("start.feed_timestamp")
    exceeds_max_speed = col("metres") / seconds * 3.6 > PLAUSIBLE_SPEED_KMH.high
    is_jump = when(seconds <= MAX_FIX_GAP_SECONDS, exceeds_max_speed)
    return (
        legs.rows.withColumn("metres", metres)
        .groupBy("vehicle_id", utc_date("feed_timestamp").alias("dt"))
        .agg(
            count("*").alias("fix_count"),
            count_if(is_jump).alias("jump_count"),
            (F.sum(when(~is_jump, col("metres")).otherwise(0)) / 1000).alias(
                "distance_km"
            ),
            F.sum(when(~is_jump, seconds).otherwise(0)).alias("tracked_seconds"),
        )
    )


def detect_stop_visits(positions: DataFrame) -> DataFrame:
    """Sessionize fixes into stop visits and compute the dwell time of each."""
    state_cols = ["trip_id", "stop_id", "current_status"]
    sessions = sessionize(
        build_trajectories(deduplicate_fixes(positions, *state_cols)),
        "feed_timestamp",
        MAX_FIX_GAP_SECONDS,
        state_cols,
    )
    arrived_at = utc_timestamp("spell_start").alias("arrived_at")
    return (
        sessions.rows.where(
            (col("current_status") == "STOPPED_AT") & col("stop_id").isNotNull()
        )
        .groupBy("vehicle_id", arrived_at, "trip_id", "stop_id")
        .agg(
            (F.max("feed_timestamp") - F.min("feed_timestamp")).alias("dwell_seconds"),
            count("*").alias("fix_count"),
        )
    )
