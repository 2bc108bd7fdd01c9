"""Streaming views: the on-time mart, windowed delay metrics and latest vehicle positions."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    window,
)

from kerbtime.functions.punctuality import (
    is_late,
    is_plausible_delay,
    on_time_count_aggs,
    on_time_rollup_aggs,
)
from kerbtime.functions.times import SECONDS_PER_DAY, utc_timestamp
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.plans.fleet.trails import filter_valid_positions
from kerbtime.plans.timetable.entities import deduplicate_stops
from kerbtime.plans.warehouse.build import get_mart_path
from kerbtime.plans.warehouse.mart import get_mart_table, with_otp_pct
from kerbtime.plans.warehouse.observations import (
    CALL_KEY,
    VISIT_KEY,
    call_weights,
    get_forecasts_with_complete_key,
)
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.sinks.merge import upsert_max_by_key
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sinks.scratch import materialize, write_table
from kerbtime.streaming.job import Arrivals, BatchTable, StreamJob, cached


class LiveMart(StreamJob):
    """Incrementally maintains the on-time mart to match a full rebuild from all trip updates.

    Each batch looks up only its own visits. When it changes a visit's contribution it records a
    delta, and a day's metrics are the sum of its deltas. Each forecast is stored with its original
    route and weight, so it can be retracted exactly even after the timetable changes.
    """

    streams = ("trip_updates",)
    lookups = ("stop_times", "route_id_mapping")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_times: DataFrame,
        route_mapping: DataFrame,
    ) -> None:
        super().__init__(spark, folder)
        forecast_schema = (
            "feed_timestamp bigint, entity_id string, trip_id string, route_id string, "
            "stop_sequence bigint, stop_id string, arrival_delay bigint, listed_route_id string, "
            "weight bigint, dt date"
        )
        self._forecasts = BatchTable(
            spark, f"{folder}/forecasts", forecast_schema, "feed_timestamp"
        )
        delta_schema = (
            "route_id string, total_observations bigint, on_time_count bigint, dt date"
        )
        self._differences = BatchTable(spark, f"{folder}/differences", delta_schema)
        self._mart = get_mart_table(spark, get_mart_path(folder))
        self._stop_times = stop_times
        self._route_mapping = route_mapping

    def prepare(self, trip_updates: DataFrame) -> DataFrame:
        """Select forecasts with a complete visit key, keeping only the columns the mart needs."""
        value_cols = ["feed_timestamp", "entity_id", "route_id", "arrival_delay"]
        return get_forecasts_with_complete_key(trip_updates).select(
            *VISIT_KEY, *value_cols
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's latest forecast per scheduled visit and update the mart's counts."""
        if not (arrivals := Arrivals.of(get_max_row_per_key(batch_df, VISIT_KEY))):
            return
        weighted_df = self._weights.join(
            broadcast_if_small(arrivals.rows), list(CALL_KEY)
        )
        # Forecast ties are broken on the feed's raw route ID, so keep both raw and mapped IDs.
        raw_route_df = weighted_df.withColumn("spelled", col("route_id"))
        route_id_cols = {"listed_route_id": col("route_id"), "route_id": col("spelled")}
        mapped_df = align_route_ids(raw_route_df, self._route_mapping).withColumns(
            route_id_cols
        )

        first_day_start, last_day_start = (
            epoch - epoch % SECONDS_PER_DAY for epoch in (arrivals.first, arrivals.last)
        )
        history_df = self._forecasts.earlier(
            batch_id, first_day_start, last_day_start + SECONDS_PER_DAY - 1
        )
        new_df = materialize(mapped_df.select(*history_df.columns), "forecasts")
        previous_df = history_df.join(
            broadcast_if_small(new_df), list(VISIT_KEY), "left_semi"
        )
        previous_df = materialize(
            get_max_row_per_key(previous_df, VISIT_KEY), "prevailing"
        )
        deltas_df = (
            get_max_row_per_key(previous_df.unionByName(new_df), VISIT_KEY)
            .unionByName(previous_df.withColumn("weight", -col("weight")))
            .where(col("arrival_delay").isNotNull())
            .groupBy("dt", col("listed_route_id").alias("route_id"))
            .agg(*on_time_count_aggs())
        )
        self._forecasts.append(new_df, batch_id)
        affected_days = self._differences.append(deltas_df, batch_id)
        totals_df = (
            self._differences.read(affected_days)
            .groupBy("dt", "route_id")
            .agg(*on_time_rollup_aggs())
        )
        self._mart.replace_partitions(
            with_otp_pct(totals_df.where("total_observations > 0")), affected_days
        )

    def result(self) -> DataFrame:
        """Read the mart table."""
        return self._mart.read()

    @cached_property
    def _weights(self) -> DataFrame:
        return write_table(
            call_weights(self._stop_times), f"{self.folder}/call_weights"
        ).rows


class StatefulAggregate(StreamJob):
    """An aggregate in Spark's state store, mirrored to a table by upserting changed rows.

    The table's first column is the ``batch`` that wrote the row, so upserts keep the latest version.
    """

    output_mode = "update"

    def __init__(self, folder: str, table: PartitionedTable, keys: list[str]) -> None:
        super().__init__(table.spark, folder)
        self._table = table
        self._keys = [*table.partition_by, *keys]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows that the batch changed."""
        with cached(batch_df.withColumn("batch", lit(batch_id))) as updates_df:
            upsert_max_by_key(self._table, updates_df, self._keys)

    def result(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read().drop("batch", *self._table.partition_by)


class DelayWindows(StatefulAggregate):
    """Aggregates forecast delays over sliding windows, with one state row per route and window.

    By default, windows accept late data indefinitely. Setting ``close_after``, such as '7 days',
    adds a watermark: older windows are evicted from state, keep their stored metrics and accept no
    more rows.
    """

    streams = ("trip_updates",)
    lookups = ("route_id_mapping",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        route_mapping: DataFrame,
        length: str = "15 minutes",
        slide: str = "5 minutes",
        close_after: str | None = None,
    ) -> None:
        schema = (
            "batch bigint, route_id string, window_start timestamp_ntz, forecasts bigint, "
            "late_forecasts bigint, mean_delay double, max_delay bigint, week date"
        )
        table = PartitionedTable(
            spark, f"{folder}/windows", schema, ["week"], ["window_start"]
        )
        super().__init__(folder, table, ["route_id", "window_start"])
        self._route_mapping = route_mapping
        self._window = window("instant", length, slide)
        self._close_after = close_after

    def prepare(self, trip_updates: DataFrame) -> DataFrame:
        """Compute delay metrics per route and window from all plausible forecasts."""
        valid_df = trip_updates.where(
            col("feed_timestamp").isNotNull() & is_plausible_delay()
        )
        events_df = valid_df.withColumn("instant", timestamp_seconds("feed_timestamp"))
        if self._close_after:
            events_df = events_df.withWatermark("instant", self._close_after)
        window_start = utc_timestamp(unix_seconds("window.start"))
        return (
            align_route_ids(events_df, self._route_mapping)
            .groupBy("route_id", self._window)
            .agg(
                count("*").alias("forecasts"),
                count_if(is_late()).alias("late_forecasts"),
                avg("arrival_delay").alias("mean_delay"),
                F.max("arrival_delay").alias("max_delay"),
            )
            .withColumns(
                {
                    "window_start": window_start,
                    "week": trunc(window_start.cast("date"), "week"),
                }
            )
        )


class FleetBoard(StatefulAggregate):
    """Tracks each vehicle's latest valid position for a live map, with one state row per vehicle."""

    streams = ("vehicle_position",)
    lookups = ("route_id_mapping", "stops")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        route_mapping: DataFrame,
        stops: DataFrame,
        num_shards: int = 8,
    ) -> None:
        schema = (
            "batch bigint, vehicle_id string, feed_at timestamp_ntz, trip_id string, "
            "route_id string, latitude double, longitude double, current_status string, "
            "stop_id string, stop_name string, shard int"
        )
        table = PartitionedTable(
            spark, f"{folder}/board", schema, ["shard"], ["vehicle_id"]
        )
        super().__init__(folder, table, ["vehicle_id"])
        self._route_mapping = route_mapping
        self._stop_names = deduplicate_stops(stops, "stop_name")
        self._shard = pmod(F.hash("vehicle_id"), num_shards)

    def prepare(self, positions: DataFrame) -> DataFrame:
        """Keep each vehicle's latest row by event time; older rows arriving late are ignored."""
        value_cols = [
            "trip_id",
            "route_id",
            "latitude",
            "longitude",
            "stop_id",
            "current_status",
        ]
        latest_df = get_max_row_per_key(
            filter_valid_positions(positions),
            ["vehicle_id"],
            ["feed_timestamp", *value_cols],
        )
        feed_at = utc_timestamp("feed_timestamp")
        return latest_df.withColumns({"feed_at": feed_at, "shard": self._shard})

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich the updated vehicles with stop names and mapped route IDs, then upsert them."""
        enriched_df = splittable_join(batch_df, self._stop_names, ["stop_id"], "left")
        super().store(align_route_ids(enriched_df, self._route_mapping), batch_id)
