"""Deduplicate trip updates into observations: the latest forecast for each stop visit.

The feed updates a visit's forecast every 30 seconds until the bus has passed, so the latest
forecast is treated as the actual arrival. ``dt`` is the snapshot's UTC date, not the source
partition date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count

from kerbtime.functions.punctuality import is_on_time
from kerbtime.functions.times import service_date, utc_date
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.plans.warehouse.staging import (
    align_route_ids,
    stage_stop_times,
    stage_trip_updates,
)
from kerbtime.sources.schemas import get_payload_columns

CALL_KEY = ("trip_id", "stop_id", "stop_sequence")
VISIT_KEY = (*CALL_KEY, "dt")


def with_snapshot_date(trip_updates: DataFrame) -> DataFrame:
    """Set ``dt`` to the snapshot's UTC date, keeping the source partition date as ``filed_dt``."""
    renamed_df = trip_updates.withColumnRenamed("dt", "filed_dt")
    return renamed_df.withColumn("dt", utc_date("feed_timestamp"))


def get_forecasts_with_complete_key(trip_updates: DataFrame) -> DataFrame:
    """Drop forecasts with a null key column or timestamp, and add the snapshot date."""
    return with_snapshot_date(trip_updates.dropna(subset=[*CALL_KEY, "feed_timestamp"]))


def observations(trip_updates: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``arrival_delay`` and ``columns`` for each visit with a complete key."""
    return _get_latest_with_delay(
        get_forecasts_with_complete_key(trip_updates), columns
    )


def service_day_observations(
    trip_updates: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return observations with ``dt`` as the service date.

    This avoids splitting trips and double-counting visits at midnight.
    """
    forecasts_df = get_forecasts_with_complete_key(trip_updates).withColumn(
        "dt", service_date("feed_timestamp")
    )
    return _get_latest_with_delay(forecasts_df, columns)


def latest_trip_updates(trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
    """Build the intermediate model: all observations in staged form, including null keys.

    Staging runs after deduplication, so it processes only a quarter of the rows.
    """
    non_key_columns = [
        name for name in get_payload_columns("trip_updates") if name not in CALL_KEY
    ]
    latest_df = _get_latest_with_delay(
        with_snapshot_date(trip_updates), non_key_columns
    )
    return stage_trip_updates(latest_df, route_mapping).withColumn(
        "dt", col("feed_at").cast("date")
    )


def get_route_observations(
    trip_updates: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Return the intermediate model pruned to key, time, route and delay before the shuffle."""
    latest_df = _get_latest_with_delay(
        with_snapshot_date(trip_updates), ["feed_timestamp", "route_id"]
    )
    return align_route_ids(latest_df, route_mapping)


def group_by_call(stop_times: DataFrame) -> GroupedData:
    """Group stop times by ``CALL_KEY``, cast to the feed's types so joins reuse the shuffle."""
    valid_df = stop_times.dropna(subset=list(CALL_KEY))
    return valid_df.withColumn(
        "stop_sequence", col("stop_sequence").cast("long")
    ).groupBy(*CALL_KEY)


def call_weights(stop_times: DataFrame) -> DataFrame:
    """Return one row per ``CALL_KEY``, with its number of timetable rows as ``weight``."""
    return group_by_call(stop_times).agg(count("*").alias("weight"))


def with_timetable_weight(
    observations_df: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Keep observations that match the timetable, adding the match count as ``weight``.

    Joining on pre-aggregated counts avoids fan-out from heavily duplicated timetable keys.
    """
    return observations_df.join(call_weights(stop_times), list(CALL_KEY))


def counted_observations(
    trip_updates: DataFrame, stop_times: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Return the weighted observations that contribute to mart rows with a non-null date."""
    timestamped_df = trip_updates.where(col("feed_timestamp").isNotNull())
    return with_timetable_weight(
        get_route_observations(timestamped_df, route_mapping), stop_times
    )


def with_schedule(observations_df: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Join each observation to all matching timetable rows and add the ``is_on_time`` flag."""
    return observations_df.join(stage_stop_times(stop_times), list(CALL_KEY)).select(
        "dt",
        "route_id",
        *CALL_KEY,
        "scheduled_arrival",
        "scheduled_departure",
        "arrival_delay",
        is_on_time().alias("is_on_time"),
    )


def _get_latest_with_delay(
    forecasts_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest forecast per visit, dropping the visit if that forecast's delay is null.

    There is no fallback to an earlier forecast.
    """
    value_columns = list(dict.fromkeys(["arrival_delay", *columns]))
    return get_max_row_per_key(forecasts_df, VISIT_KEY, value_columns).where(
        col("arrival_delay").isNotNull()
    )
