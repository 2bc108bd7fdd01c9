"""Change detection and history tracking across yearly timetable editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from kerbtime.functions.times import clock_seconds
from kerbtime.plans.timetable.entities import deduplicate_stops
from kerbtime.sinks.partitioned import PartitionedTable

_TRACKED_COLUMNS = ("stop_name", "stop_lat", "stop_lon")


def compare_trips(old_stop_times: DataFrame, new_stop_times: DataFrame) -> DataFrame:
    """Classify each trip as added, removed, rerouted, retimed or unchanged.

    Editions are compared using per-call counts, which avoids collecting a trip's calls in an array.
    """
    in_old = col("old_calls") > 0
    in_new = col("new_calls") > 0
    call_counts = [F.sum(name).alias(name) for name in ("old_calls", "new_calls")]
    per_trip = (
        _calls(old_stop_times, is_new=False)
        .unionByName(_calls(new_stop_times, is_new=True))
        .groupBy("trip_id", "stop_sequence", "stop_id", "arrival", "departure")
        .agg(
            F.max("old_calls").alias("old_calls"), F.max("new_calls").alias("new_calls")
        )
        .groupBy("trip_id", "stop_sequence", "stop_id")
        .agg(*call_counts, bool_or(in_old != in_new).alias("retimed"))
        .groupBy("trip_id")
        .agg(
            *call_counts,
            bool_or(in_old != in_new).alias("rerouted"),
            bool_or("retimed").alias("retimed"),
        )
    )
    change_type = (
        when(~in_old, "added")
        .when(~in_new, "removed")
        .when(col("rerouted"), "rerouted")
        .when(col("retimed"), "retimed")
        .otherwise("unchanged")
    )
    return per_trip.select(
        "trip_id", change_type.alias("change"), "old_calls", "new_calls"
    )


class StopHistory:
    """Type 2 slowly changing dimension (SCD2) of stops, with validity ranges in years.

    Each merge writes a full snapshot to its year's ``as_of`` partition and reads only earlier
    partitions, so it is idempotent and safe to interrupt.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "stop_id string, valid_from int, valid_to int, stop_name string, stop_lat double, "
            "stop_lon double, as_of int"
        )
        self._table = PartitionedTable(
            spark, path, schema, ["as_of"], cluster_by=["stop_id"]
        )

    def read(self) -> DataFrame:
        """Return the history as of the latest merge; ``valid_to`` is null for current versions."""
        return self._table.read(self._years()[-1:]).drop("as_of")

    def merge(self, year: int, stops: DataFrame) -> None:
        """Merge a year's stops, expiring changed or removed versions and inserting new ones."""
        years = self._years()
        if years and year < years[-1]:
            raise ValueError(
                f"The stops of {year} cannot be merged after those of {years[-1]}."
            )
        history = self._table.read(
            [stored_year for stored_year in years if stored_year < year][-1:]
        )
        is_current = col("valid_to").isNull()
        incoming_df = deduplicate_stops(
            stops.select("stop_id", *_TRACKED_COLUMNS), *_TRACKED_COLUMNS
        )
        # An unchanged stop groups with its current version, so valid_to stays null.
        updated_df = (
            history.where(is_current)
            .unionByName(
                incoming_df.withColumn("valid_from", lit(year)),
                allowMissingColumns=True,
            )
            .groupBy("stop_id", *_TRACKED_COLUMNS)
            .agg(
                F.min("valid_from").alias("valid_from"),
                when(F.max("valid_from") < year, year).alias("valid_to"),
            )
        )
        merged_df = history.where(~is_current).drop("as_of").unionByName(updated_df)
        self._table.replace_partitions(
            merged_df.withColumn("as_of", lit(year)), covering=[year]
        )

    def _years(self) -> list[int]:
        return sorted(map(int, self._table.partitions()))


def _calls(stop_times: DataFrame, is_new: bool) -> DataFrame:
    return stop_times.dropna(subset=["trip_id", "stop_sequence"]).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        clock_seconds("arrival_time").alias("arrival"),
        clock_seconds("departure_time").alias("departure"),
        lit(int(not is_new)).alias("old_calls"),
        lit(int(is_new)).alias("new_calls"),
    )
