"""On-time performance (OTP) mart: the percentage of on-time arrivals per day and route."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbtime.functions.percentages import round_half_up
from kerbtime.functions.punctuality import on_time_pct, on_time_count_aggs
from kerbtime.functions.times import local_date, utc_date
from kerbtime.plans.warehouse.observations import (
    get_route_observations,
    with_timetable_weight,
)
from kerbtime.plans.warehouse.route_names import find_superseded_routes
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sinks.scratch import Scratch, new_scratch_path, write_table
from kerbtime.sources.tables import (
    is_folder_date_since,
    empty_route_mapping,
    is_snapshot_on,
    is_snapshot_since,
)

MART_SCHEMA = "dt date, route_id string, total_observations bigint, on_time_count bigint, otp_pct double"


def aggregate_daily_otp(observations_df: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Aggregate observations into mart rows, excluding those with no scheduled stop time."""
    weighted_df = with_timetable_weight(observations_df, stop_times)
    return with_otp_pct(
        weighted_df.groupBy("dt", "route_id").agg(*on_time_count_aggs())
    )


def with_otp_pct(counts_df: DataFrame) -> DataFrame:
    """Add ``otp_pct``, rounded to the two decimal places stored in the mart."""
    return counts_df.withColumn("otp_pct", round_half_up(on_time_pct(), 2))


def daily_otp(
    trip_updates: DataFrame, stop_times: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Compute mart rows from trip updates."""
    return aggregate_daily_otp(
        get_route_observations(trip_updates, route_mapping), stop_times
    )


def route_days(mart_df: DataFrame) -> DataFrame:
    """Return the daily history of each route: mart rows with non-null ``dt`` and ``route_id``."""
    return mart_df.dropna(subset=["dt", "route_id"])


def is_late_arriving() -> Column:
    """Return whether a feed row's partition date is later than its snapshot's local date."""
    return coalesce(col("dt") > local_date("feed_timestamp"), lit(False))


def get_mart_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the mart table, partitioned by day and clustered by route to match report filters."""
    return PartitionedTable(
        spark, path, MART_SCHEMA, ["dt"], ["route_id"], is_summary=True
    )


class OtpMart:
    """Builds, incrementally updates and repairs the mart at ``path``.

    The stored table is the only state. When the trip updates come from a lake's ``history``, only
    the required partitions are read.
    """

    def __init__(
        self, path: str, stop_times: DataFrame, route_mapping: DataFrame | None = None
    ) -> None:
        spark = stop_times.sparkSession
        self.table = get_mart_table(spark, path)
        self._stop_times = stop_times
        self._route_mapping = (
            empty_route_mapping(spark) if route_mapping is None else route_mapping
        )

    def rebuild(self, trip_updates: DataFrame) -> None:
        """Overwrite the entire mart with rows computed from ``trip_updates``."""
        self.table.replace_all(self._rows_for(trip_updates))

    def high_water_mark(self) -> date | None:
        """Return the date of the latest non-empty partition, scanning from newest to oldest."""
        for day in sorted(
            map(date.fromisoformat, self.table.partitions()), reverse=True
        ):
            if not self.table.read([day]).isEmpty():
                return day
        return None

    def first_open_day(self, redo_days: int = 0) -> date | None:
        """Return the start date of the next incremental load, or None if a full load is needed."""
        latest_date = self.high_water_mark()
        return latest_date and latest_date + timedelta(days=1 - redo_days)

    def store(self, observations_df: DataFrame, start_date: date | None) -> None:
        """Aggregate observations and overwrite partitions from ``start_date`` on (all if None)."""
        if start_date is None:
            self.table.replace_all(
                aggregate_daily_otp(observations_df, self._stop_times)
            )
            return
        otp_df = aggregate_daily_otp(
            observations_df.where(col("dt") >= start_date), self._stop_times
        )
        stored_dates = map(date.fromisoformat, self.table.partitions())
        self.table.replace_partitions(
            otp_df, covering=[day for day in stored_dates if day >= start_date]
        )

    def extend(self, trip_updates: DataFrame, redo_days: int = 0) -> None:
        """Load the days after the high-water mark, or all days if the mart is empty.

        Late-arriving rows for a stored day are ignored unless that day is among the last
        ``redo_days`` up to the high-water mark. Use ``repair`` to backfill rows of any age.
        """
        if start_date := self.first_open_day(redo_days):
            trip_updates = trip_updates.where(
                is_snapshot_since(trip_updates, start_date)
            )
        self.store(
            get_route_observations(trip_updates, self._route_mapping), start_date
        )

    def refresh_days(
        self, trip_updates: DataFrame, days: Collection[date | None]
    ) -> None:
        """Recompute the given days, clearing any that no longer have observations."""
        if days:
            otp_df = self._rows_for(
                trip_updates.where(is_snapshot_on(trip_updates, days))
            )
            self.table.replace_partitions(otp_df, covering=days)

    def repair(self, trip_updates: DataFrame, since: date | None = None) -> DataFrame:
        """Recompute the days affected by late-arriving rows and return the changed counts.

        Pass the date of the last repair as ``since`` so that rows ingested before it do not
        trigger a rewrite.
        """
        late_df = trip_updates.where(is_late_arriving())
        if since:
            late_df = late_df.where(is_folder_date_since(trip_updates, since))
        days = self.table.partitions_of(
            late_df.select(utc_date("feed_timestamp").alias("dt"))
        )
        return self._corrected(trip_updates, days)

    def restate(self, trip_updates: DataFrame, route_mapping: DataFrame) -> DataFrame:
        """Switch to a new route mapping, restate stored days and return the changed counts.

        Only days that contain a superseded route ID are recomputed.
        """
        superseded_df = find_superseded_routes(self._route_mapping, route_mapping)
        remapped_mart = OtpMart(self.table.path, self._stop_times, route_mapping)
        corrections_df = remapped_mart.recount_routes(trip_updates, superseded_df)
        self._route_mapping = route_mapping
        return corrections_df

    def recount_routes(
        self, trip_updates: DataFrame, route_ids_df: DataFrame
    ) -> DataFrame:
        """Recompute the days containing any given ``route_id`` and return the changed counts."""
        stale_df = self.table.read().join(route_ids_df, "route_id", "left_semi")
        return self._corrected(trip_updates, self.table.partitions_of(stale_df))

    def drift(self, trip_updates: DataFrame) -> DataFrame:
        """Return the counts that a full refresh would change, without modifying the mart."""
        return _diff_mart_counts(self.table.read(), self._rows_for(trip_updates))

    def _corrected(
        self, trip_updates: DataFrame, days: Collection[date | None]
    ) -> DataFrame:
        """Refresh ``days`` and return the diff, saved in a new ``_corrections`` subdirectory."""
        with Scratch(self.table.spark, "mart-before") as scratch:
            before_df = scratch.save(self.table.read(days)).rows
            self.refresh_days(trip_updates, days)
            timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
            output_path = new_scratch_path(
                self.table.spark, timestamp, f"{self.table.path}/_corrections"
            )
            return write_table(
                _diff_mart_counts(before_df, self.table.read(days)), output_path
            ).rows

    def _rows_for(self, trip_updates: DataFrame) -> DataFrame:
        return daily_otp(trip_updates, self._stop_times, self._route_mapping)


def _diff_mart_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the days and routes whose counts differ, treating a missing row as zero counts."""
    old_counts, new_counts = (
        mart_df.select(
            "dt",
            "route_id",
            col("total_observations").alias(f"{prefix}_total"),
            col("on_time_count").alias(f"{prefix}_on_time"),
        )
        for prefix, mart_df in (("old", old_df), ("new", new_df))
    )
    count_columns = ["old_total", "new_total", "old_on_time", "new_on_time"]
    return (
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy("dt", "route_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where("old_total != new_total OR old_on_time != new_on_time")
    )
