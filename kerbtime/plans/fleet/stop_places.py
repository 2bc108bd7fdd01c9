"""Estimation and validation of stop locations from the GPS fixes of stopped buses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hypot, lit, when, zeroifnull

from kerbtime.functions.geo import in_service_area, project_to_map
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.plans.fleet.trails import deduplicate_fixes
from kerbtime.plans.timetable.entities import deduplicate_stops
from kerbtime.sinks.scratch import keeping_only_result, materialize


@keeping_only_result
def audit_stop_places(
    positions: DataFrame, stops: DataFrame, min_fixes: int = 5, max_metres: float = 20
) -> DataFrame:
    """Compare each stop's listed coordinates with the median position of buses stopped there."""
    listed_df = deduplicate_stops(stops, "stop_lat", "stop_lon").withColumn(
        "is_listed", lit(True)
    )
    observed_xy = project_to_map("seen_lat", "seen_lon")
    listed_xy = project_to_map("stop_lat", "stop_lon")
    offset = hypot(*(observed_xy[axis] - listed_xy[axis] for axis in "xy"))
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("offset_metres").isNull(), "unplaced")
        .when(col("fix_count") < min_fixes, "unsure")
        .when(col("offset_metres") > max_metres, "misplaced")
        .otherwise("confirmed")
    )
    return (
        _estimate_stop_locations(positions)
        .join(listed_df, "stop_id", "left")
        .withColumn(
            "offset_metres", when(in_service_area("stop_lat", "stop_lon"), offset)
        )
        .withColumn("status", status)
        .select(
            "stop_id", "fix_count", "seen_lat", "seen_lon", "offset_metres", "status"
        )
    )


def _estimate_stop_locations(positions: DataFrame) -> DataFrame:
    """Compute exact median coordinates per stop, sorting skewed stops across multiple tasks."""
    stopped_df = deduplicate_fixes(
        positions, "latitude", "longitude", "stop_id", "current_status"
    ).where((col("current_status") == "STOPPED_AT") & col("stop_id").isNotNull())
    group_keys = ["stop_id", "axis"]
    coordinates_df = stopped_df.unpivot(
        "stop_id", ["latitude", "longitude"], "axis", "value"
    )
    histogram_df = materialize(
        coordinates_df.groupBy(*group_keys, "value").count(), "stop-fixes"
    )
    sorted_histogram = OrderedGroups.of(histogram_df, group_keys, ["value"])
    cumulative_counts = sorted_histogram.over_earlier(below=(F.sum, col("count")))
    totals_df = histogram_df.groupBy(*group_keys).agg(F.sum("count").alias("fix_count"))
    median_aggs = [
        F.max(when(col("axis") == axis, col("value"))).alias(name)
        for name, axis in (("seen_lat", "latitude"), ("seen_lon", "longitude"))
    ]
    in_lower_half = 2 * zeroifnull("below") < col("fix_count")
    lower_half_df = splittable_join(
        cumulative_counts.rows, totals_df, group_keys, condition=in_lower_half
    )
    return lower_half_df.groupBy("stop_id", "fix_count").agg(*median_aggs)
