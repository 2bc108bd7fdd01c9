"""Trends in each route's on-time performance (OTP) over time.

Every function takes ``daily_otp``, the mart rows that have a date. With one row per route and day,
a route's window partition is bounded by the number of days, however skewed the feed is by route.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    min_by,
    rank,
    struct,
    trunc,
    unix_date,
    when,
)

from kerbtime.functions.percentages import percentage
from kerbtime.functions.punctuality import on_time_pct, on_time_rollup_aggs
from kerbtime.functions.times import month_label


def compute_rolling_weekly_otp(daily_otp: DataFrame) -> DataFrame:
    """Compute OTP over the seven calendar days ending on each date, and the preceding seven."""
    route_window = Window.partitionBy("route_id").orderBy(unix_date("dt"))
    current_week = route_window.rangeBetween(-6, 0)
    previous_week = route_window.rangeBetween(-13, -7)
    total = F.sum("total_observations")
    on_time = F.sum("on_time_count")
    return daily_otp.select(
        "route_id",
        "dt",
        total.over(current_week).alias("week_observations"),
        on_time.over(current_week).alias("week_on_time"),
        percentage(on_time.over(current_week), total.over(current_week)).alias(
            "week_pct"
        ),
        percentage(on_time.over(previous_week), total.over(previous_week)).alias(
            "previous_week_pct"
        ),
    )


def rank_routes_by_month(
    daily_otp: DataFrame, min_observations: int = 100
) -> DataFrame:
    """Rank routes by monthly OTP, lowest first, and add the previous calendar month's rank."""
    rank_window = Window.partitionBy("first_day").orderBy(on_time_pct())
    route_window = Window.partitionBy("route_id").orderBy("first_day")
    ranked_last_month = lag("first_day").over(route_window) == add_months(
        "first_day", -1
    )
    return (
        daily_otp.groupBy(trunc("dt", "month").alias("first_day"), "route_id")
        .agg(*on_time_rollup_aggs())
        .where(col("total_observations") >= min_observations)
        .withColumn("month_rank", rank().over(rank_window))
        .withColumn(
            "previous_rank",
            when(ranked_last_month, lag("month_rank").over(route_window)),
        )
        .select(month_label("first_day").alias("month"), "*")
        .drop("first_day")
    )


def find_low_otp_streaks(
    daily_otp: DataFrame, threshold_pct: int = 60, min_days: int = 3
) -> DataFrame:
    """Find low-OTP streaks per route. Days without observations neither extend nor break one."""
    is_low_otp = col("on_time_count") * 100 < col("total_observations") * threshold_pct
    streak_id = count_if(~is_low_otp).over(Window.partitionBy("route_id").orderBy("dt"))
    return (
        daily_otp.withColumn("streak", streak_id)
        .where(is_low_otp)
        .groupBy("route_id", "streak")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("poor_days"),
            *on_time_rollup_aggs(),
        )
        .where(col("poor_days") >= min_days)
        .drop("streak")
    )


def detect_change_points(daily_otp: DataFrame, min_days: int = 5) -> DataFrame:
    """Find the date that best splits each route's OTP history into two periods.

    The best split explains the most variance in the on-time indicator. The score stays
    integer-valued until its only division, so equally good splits tie exactly and the earliest
    date is chosen.
    """
    route_window = Window.partitionBy("route_id").orderBy("dt")
    window_frames = {
        "before": route_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": route_window.rowsBetween(0, Window.unboundedFollowing),
    }
    candidate_splits = daily_otp.withColumns(
        {
            name: struct(
                count("*").over(frame).alias("days"),
                F.sum("total_observations").over(frame).cast("double").alias("total"),
                F.sum("on_time_count").over(frame).alias("on_time"),
            )
            for name, frame in window_frames.items()
        }
    )
    before, after = col("before"), col("after")
    scaled_rate_diff = before.on_time * after.total - after.on_time * before.total
    score = scaled_rate_diff * scaled_rate_diff / (before.total * after.total)
    change_point = struct(
        col("dt").alias("change_dt"),
        percentage(before.on_time, before.total).alias("before_pct"),
        percentage(after.on_time, after.total).alias("after_pct"),
    )
    return (
        candidate_splits.where((before.days >= min_days) & (after.days >= min_days))
        .groupBy("route_id")
        .agg(min_by(change_point, struct(-score, "dt")).alias("best"))
        .select("route_id", "best.*")
    )
