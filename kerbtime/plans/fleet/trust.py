"""Data quality metrics for vehicle GPS trackers and the delays derived from them."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, rint, struct, zeroifnull

from kerbtime.functions.geo import in_service_area
from kerbtime.functions.percentages import percentage
from kerbtime.functions.punctuality import is_on_time, is_plausible_delay
from kerbtime.functions.times import service_date
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.task_sizes import in_small_tasks
from kerbtime.plans.fleet.trails import FIX_KEY
from kerbtime.plans.warehouse.observations import CALL_KEY
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.policy import PLAUSIBLE_SPEED_KMH

# Maximum clock skew between a healthy tracker's reading and the snapshot that contains it.
CLOCK_TOLERANCE_SECONDS = 90


def count_tracker_faults(positions: DataFrame) -> DataFrame:
    """Count each vehicle's snapshots by tracker fault type, with the percentage that have any fault.

    A reading is frozen if its position, speed and timestamp match the vehicle's previous reading.
    A stationary vehicle's timestamp still advances, so the two cases are indistinguishable when the
    clock is unset. A clock is slow if a non-repeated reading lags behind its snapshot. Rows are
    deduplicated per vehicle and snapshot by keeping the maximum row.
    """
    reading_cols = ["latitude", "longitude", "speed", "vehicle_timestamp"]
    readings = get_max_row_per_key(
        positions.dropna(subset=list(FIX_KEY)), FIX_KEY, reading_cols
    )
    ordered_readings = OrderedGroups.of(readings, ["vehicle_id"], ["feed_timestamp"])
    readings = ordered_readings.lag(previous=(struct(*reading_cols), 1)).rows
    vehicle_ts = zeroifnull("vehicle_timestamp")
    feed_ts = col("feed_timestamp")
    is_repeat = struct(*reading_cols).eqNullSafe(col("previous"))
    fault_checks = {
        "unplaced": ~in_service_area("latitude", "longitude").eqNullSafe(True),
        "bad_speed": ~col("speed").between(*PLAUSIBLE_SPEED_KMH),
        "clock_unset": vehicle_ts <= 0,
        "clock_fast": vehicle_ts > feed_ts + CLOCK_TOLERANCE_SECONDS,
        "clock_slow": (vehicle_ts > 0)
        & (vehicle_ts < feed_ts - CLOCK_TOLERANCE_SECONDS)
        & ~is_repeat,
        "frozen": (vehicle_ts > 0) & is_repeat,
    }
    return readings.groupBy("vehicle_id").agg(
        count("*").alias("snapshots"),
        *(count_if(condition).alias(name) for name, condition in fault_checks.items()),
        percentage(count_if(reduce(or_, fault_checks.values())), count("*")).alias(
            "faulty_pct"
        ),
    )


@in_small_tasks
def delay_agreement(
    passings: DataFrame, trip_updates: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Compare the feed's latest delays with the GPS delays from ``matching.stop_passings``, by route.

    A positive difference means the feed reports a larger delay than GPS. Both on-time percentages
    cover the same passings, so the gap between them is the bias of the published metric.
    """
    visit_key = [*CALL_KEY, "service_date"]
    dated_updates = trip_updates.withColumn(
        "service_date", service_date("feed_timestamp")
    )
    feed_delays = get_max_row_per_key(
        dated_updates, visit_key, ["route_id", "arrival_delay"]
    )
    gps_delays = passings.withColumns(
        {
            "stop_sequence": col("stop_sequence").cast("long"),
            "gps_delay": rint(col("gps_delay_seconds") / 60),
        }
    )
    joined = splittable_join(gps_delays, feed_delays, visit_key)
    diff_seconds = 60 * col("arrival_delay") - col("gps_delay_seconds")
    return (
        align_route_ids(
            joined.where(is_plausible_delay() & is_plausible_delay("gps_delay")),
            route_mapping,
        )
        .groupBy("route_id")
        .agg(
            count("*").alias("passings"),
            count_if(F.abs(diff_seconds) <= 60).alias("within_minute"),
            avg(diff_seconds).alias("mean_difference_seconds"),
            percentage(count_if(is_on_time()), count("*")).alias("feed_otp_pct"),
            percentage(count_if(is_on_time("gps_delay")), count("*")).alias(
                "gps_otp_pct"
            ),
        )
    )
