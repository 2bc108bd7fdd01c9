"""Match trips with unknown realtime feed IDs to scheduled trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    current_date,
    min_by,
    struct,
)

from kerbtime.functions.times import (
    clock_seconds,
    service_date,
    service_day_start_epoch,
)
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.time_joins import band_join
from kerbtime.plans.timetable.service import get_active_services
from kerbtime.plans.warehouse.observations import observations
from kerbtime.sinks.scratch import new_scratch_path, write_table

_RUN_KEY = ["trip_id", "service_date"]


def match_unknown_trips(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Return the best-matching scheduled trip and its vote count per unknown trip and service day.

    The implied scheduled time of an observation is its arrival time minus its delay. Each
    observation votes for every trip active that day that is scheduled at the same stop and
    sequence within ``tolerance_seconds`` of that time. Ties are broken by the lowest trip ID.
    """
    extra_columns = ["feed_timestamp", "arrival_time"]
    observations_df = observations(trip_updates, extra_columns).where(
        col("arrival_time") > 0
    )
    due_seconds = (
        col("arrival_time")
        - 60 * col("arrival_delay")
        - service_day_start_epoch("service_date")
    )
    unknown_trips = write_table(
        splittable_join(
            observations_df,
            stop_times.select("trip_id").distinct(),
            ["trip_id"],
            "left_anti",
        )
        .withColumn("service_date", service_date("feed_timestamp"))
        .withColumn("due", due_seconds),
        new_scratch_path(observations_df.sparkSession, "unknown-runs"),
        first=coalesce(F.min("service_date"), current_date()),
        last=coalesce(F.max("service_date"), current_date()),
    )
    candidate_id = col("trip_id").alias("candidate")
    schedule_df = stop_times.select(
        candidate_id,
        "stop_id",
        col("stop_sequence").cast("long"),
        clock_seconds("arrival_time").alias("scheduled"),
    ).distinct()
    time_columns = col("due"), col("scheduled")
    matches_df = band_join(
        unknown_trips.rows,
        schedule_df,
        ["stop_id", "stop_sequence"],
        time_columns,
        tolerance_seconds,
    )
    trip_services_df = trips.select(candidate_id, "service_id").distinct()
    candidates_df = splittable_join(matches_df, trip_services_df, ["candidate"])
    active_services_df = get_active_services(
        calendar, calendar_dates, **unknown_trips.metrics
    )
    best_matches_df = (
        splittable_join(
            candidates_df,
            active_services_df,
            ["service_id", "service_date"],
            "left_semi",
        )
        .groupBy(*_RUN_KEY, "candidate")
        .agg(count_distinct("stop_id", "stop_sequence", "dt").alias("votes"))
        .groupBy(*_RUN_KEY)
        .agg(
            min_by("candidate", struct(-col("votes"), "candidate")).alias(
                "matched_trip_id"
            ),
            F.max("votes").alias("votes"),
        )
    )
    return (
        unknown_trips.rows.select(*_RUN_KEY)
        .distinct()
        .join(best_matches_df, _RUN_KEY, "left")
        .fillna(0, ["votes"])
    )
