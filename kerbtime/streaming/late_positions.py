"""Join the trip update and vehicle position streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from kerbtime.functions.geo import in_service_area
from kerbtime.functions.punctuality import is_late
from kerbtime.functions.times import utc_date
from kerbtime.operators.sizes import broadcast_if_small, is_small
from kerbtime.operators.time_joins import band_join
from kerbtime.sinks.scratch import materialize
from kerbtime.streaming.job import Arrivals, BatchTable, StreamJob

_POSITION_COLUMNS = ("vehicle_id", "latitude", "longitude")
_POSITION_SCHEMA = "vehicle_id string, latitude double, longitude double"


class LatePositions(StreamJob):
    """Joins delay reports of late trips to bus positions; either feed may arrive first."""

    streams = ("trip_updates", "vehicle_position")

    def __init__(
        self, spark: SparkSession, folder: str, tolerance_seconds: int = 45
    ) -> None:
        super().__init__(spark, folder)
        self._max_apart_seconds = tolerance_seconds
        self._events = BatchTable(
            spark,
            f"{folder}/events",
            "trip_id string, feed_timestamp bigint, trip_delay bigint, "
            f"{_POSITION_SCHEMA}, dt date",
            "feed_timestamp",
            kind=~_is_delay_report(),
        )
        self._pairs = BatchTable(
            spark,
            f"{folder}/pairs",
            "trip_id string, report_timestamp bigint, trip_delay bigint, "
            f"position_timestamp bigint, {_POSITION_SCHEMA}, dt date",
        )

    def prepare(self, trip_updates: DataFrame, positions: DataFrame) -> DataFrame:
        """Union delay reports and positions into one stream; only reports have a ``trip_delay``."""
        key_cols = ["trip_id", "feed_timestamp"]
        reports_df = trip_updates.where(is_late("trip_delay")).select(
            *key_cols, "trip_delay"
        )
        in_area_df = positions.where(in_service_area("latitude", "longitude"))
        events_df = reports_df.unionByName(
            in_area_df.select(*key_cols, *_POSITION_COLUMNS), allowMissingColumns=True
        )
        return events_df.dropna(subset=key_cols).withColumn(
            "dt", utc_date("feed_timestamp")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the pairs completed by this batch, so each is emitted exactly once."""
        arrivals = Arrivals.of(batch_df.distinct())
        tolerance = self._max_apart_seconds
        if not arrivals or not self._events.append_unseen(arrivals, batch_id):
            return
        candidates_df = self._events.during(
            arrivals.first - tolerance, arrivals.last + tolerance
        )
        # For a large batch, the semi join would need the same shuffle it is meant to avoid.
        if is_small(arrivals.rows):
            batch_trip_events_df = candidates_df.join(
                broadcast_if_small(arrivals.rows), "trip_id", "left_semi"
            )
            candidates_df = materialize(batch_trip_events_df, "nearby")
        is_new_pair = greatest("report_batch", "position_batch") == batch_id
        self._pairs.append(self._paired(candidates_df).where(is_new_pair), batch_id)

    def result(self) -> DataFrame:
        """Return each delay report joined to its trip's positions within the time tolerance."""
        return self._pairs.read().drop("dt", "batch")

    def _paired(self, events_df: DataFrame) -> DataFrame:
        reports_df = events_df.where(_is_delay_report()).selectExpr(
            "trip_id",
            "feed_timestamp AS report_timestamp",
            "trip_delay",
            "dt",
            "batch AS report_batch",
        )
        positions_df = events_df.where(~_is_delay_report()).selectExpr(
            "trip_id",
            "feed_timestamp AS position_timestamp",
            "batch AS position_batch",
            *_POSITION_COLUMNS,
        )
        time_cols = col("report_timestamp"), col("position_timestamp")
        return band_join(
            reports_df, positions_df, ["trip_id"], time_cols, self._max_apart_seconds
        )


def _is_delay_report() -> Column:
    return col("trip_delay").isNotNull()
