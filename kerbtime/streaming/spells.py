"""Streaming session tables, where a late event may extend, split, merge or retract a session."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from kerbtime.functions.punctuality import is_late
from kerbtime.functions.times import utc_date, utc_timestamp
from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.operators.spells import sessionize
from kerbtime.sinks.scratch import materialize
from kerbtime.streaming.job import Arrivals, BatchTable, StreamJob

MAX_GAP_SECONDS = 600
# Initial search window before and after a key's new events, and its growth factor per iteration.
INITIAL_SEARCH_WINDOW_SECONDS = 4 * 3600
SEARCH_WINDOW_GROWTH_FACTOR = 8


class IncrementalSessionizer(StreamJob):
    """Stores events by day, plus a changelog of the sessions each batch added and retracted.

    Each batch sessionizes its keys' events in a window around the new timestamps twice, without
    and with the new rows, and records the difference. Only keys with a changed session at the
    window boundary are reread with a wider window, so an unbounded session does not add work for
    other keys.
    """

    key: str
    event_schema: str
    spell_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        events_ddl = f"{self.event_schema}, dt date"
        changes_ddl = f"{self.spell_schema}, sign int, dt date"
        self._events = BatchTable(
            spark, f"{folder}/events", events_ddl, "feed_timestamp"
        )
        self._changes = BatchTable(spark, f"{folder}/spells", changes_ddl)

    @abstractmethod
    def cut(self, events: DataFrame) -> DataFrame:
        """Return the sessions per key and ``sign``, with ``first``, ``last`` and ``is_shown``."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's events and the resulting session retractions (-1) and inserts (+1)."""
        arrivals = Arrivals.of(
            batch.distinct().withColumn("dt", utc_date("feed_timestamp"))
        )
        if not arrivals:
            return
        self._events.append(arrivals.rows, batch_id)
        resolved_changes = []
        window_seconds = INITIAL_SEARCH_WINDOW_SECONDS
        while arrivals:
            changes = materialize(
                self._changes_within(window_seconds, arrivals, batch_id), "changes"
            )
            boundary_keys = changes.where("at_edge").select(self.key)
            resolved_changes.append(changes.join(boundary_keys, self.key, "left_anti"))
            arrivals = Arrivals.of(
                arrivals.rows.join(boundary_keys, self.key, "left_semi")
            )
            window_seconds *= SEARCH_WINDOW_GROWTH_FACTOR
        visible_changes = union_all(resolved_changes).where("is_shown")
        self._changes.append(
            visible_changes.withColumn("dt", utc_date("first")), batch_id
        )

    def result(self) -> DataFrame:
        """Return the sessions that have not been retracted, including those still open."""
        changes = self._changes.read().drop("dt", "batch")
        net_changes = changes.groupBy(*changes.drop("sign").columns).agg(
            F.sum("sign").alias("sign")
        )
        return net_changes.where("sign > 0").drop("sign")

    def _changes_within(
        self, window_seconds: int, arrivals: Arrivals, batch_id: int
    ) -> DataFrame:
        event_time = col("feed_timestamp")
        since = col("since")
        until = col("until")
        key_windows = arrivals.rows.groupBy(self.key).agg(
            (F.min(event_time) - window_seconds).alias("since"),
            (F.max(event_time) + window_seconds).alias("until"),
        )
        key_windows = broadcast_if_small(materialize(key_windows, "spans"))
        history = self._events.earlier(
            batch_id, arrivals.first - window_seconds, arrivals.last + window_seconds
        )
        prior_events = splittable_join(
            history,
            key_windows,
            [self.key],
            "left_semi",
            event_time.between(since, until),
        )
        signed_events = prior_events.withColumn(
            "sign", explode(lit([-1, 1]))
        ).unionByName(arrivals.rows.withColumn("sign", lit(1)))
        sessions = self.cut(signed_events.drop("dt"))
        changes = (
            sessions.groupBy(*sessions.drop("sign").columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .where("sign != 0")
        )
        margin = least(col("first") - since, until - col("last"))
        return changes.join(key_windows, self.key).withColumn(
            "at_edge", margin < MAX_GAP_SECONDS
        )


class DutySessions(IncrementalSessionizer):
    """Sessions during which a bus continuously reports its position."""

    streams = ("vehicle_position",)
    key = "vehicle_id"
    event_schema = "vehicle_id string, feed_timestamp bigint, trip_id string"
    spell_schema = (
        "vehicle_id string, started_at timestamp_ntz, ended_at timestamp_ntz, snapshots bigint, "
        "trip_count bigint"
    )

    def prepare(self, positions: DataFrame) -> DataFrame:
        """Select the vehicle, timestamp and trip, dropping rows with no vehicle or timestamp."""
        events = positions.select("vehicle_id", "feed_timestamp", "trip_id")
        return events.dropna(subset=["vehicle_id", "feed_timestamp"])

    def cut(self, events: DataFrame) -> DataFrame:
        """Return the sessions with their snapshot and trip counts."""
        order_cols = ["feed_timestamp", "trip_id"]
        ordered_events = OrderedGroups.of(
            events.distinct(), [self.key, "sign"], order_cols
        )
        last_timestamp = F.max("feed_timestamp")
        return (
            sessionize(ordered_events, "feed_timestamp", MAX_GAP_SECONDS)
            .rows.groupBy(self.key, "sign", col("spell_start").alias("first"))
            .agg(
                utc_timestamp(F.min("spell_start")).alias("started_at"),
                utc_timestamp(last_timestamp).alias("ended_at"),
                count_if(~col("gap").eqNullSafe(0)).alias("snapshots"),
                count_distinct("trip_id").alias("trip_count"),
                last_timestamp.alias("last"),
                lit(True).alias("is_shown"),
            )
        )


class DelayAlerts(IncrementalSessionizer):
    """One alert per session in which a trip is reported late three or more times in a row."""

    streams = ("trip_updates",)
    key = "trip_id"
    event_schema = "trip_id string, feed_timestamp bigint, trip_delay bigint"
    spell_schema = (
        "trip_id string, started_at timestamp_ntz, raised_at timestamp_ntz, "
        "last_at timestamp_ntz, reports bigint, peak_delay bigint"
    )
    reports_to_raise = 3

    def prepare(self, trip_updates: DataFrame) -> DataFrame:
        """Select the reported trip delays, keeping on-time reports because they end a session."""
        return trip_updates.select("trip_id", "feed_timestamp", "trip_delay").dropna()

    def cut(self, events: DataFrame) -> DataFrame:
        """Return the sessions of late reports; each is visible once its alert has been raised."""
        reports = get_max_row_per_key(events, [self.key, "sign", "feed_timestamp"])
        reports = reports.withColumn("late", is_late("trip_delay"))
        ordered_reports = OrderedGroups.of(
            reports, [self.key, "sign"], ["feed_timestamp"]
        ).lag(counted_from=(col("feed_timestamp"), self.reports_to_raise - 1))
        raises_alert = col("counted_from") == col("spell_start")
        alert_timestamp = F.max(when(raises_alert, col("feed_timestamp")))
        last_timestamp = F.max("feed_timestamp")
        return (
            sessionize(ordered_reports, "feed_timestamp", MAX_GAP_SECONDS, ["late"])
            .rows.where("late")
            .groupBy(self.key, "sign", col("spell_start").alias("first"))
            .agg(
                utc_timestamp(F.min("spell_start")).alias("started_at"),
                utc_timestamp(alert_timestamp).alias("raised_at"),
                utc_timestamp(last_timestamp).alias("last_at"),
                count("*").alias("reports"),
                F.max("trip_delay").alias("peak_delay"),
                last_timestamp.alias("last"),
                alert_timestamp.isNotNull().alias("is_shown"),
            )
        )
