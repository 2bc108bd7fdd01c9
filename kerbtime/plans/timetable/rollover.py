"""On-time performance across timetable changes, using the timetable in effect on each day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from kerbtime.functions.punctuality import on_time_count_aggs
from kerbtime.plans.warehouse.observations import CALL_KEY, observations
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.session import create_literal_df
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sources.schemas import TABLE_SCHEMAS, to_ddl

_YEAR_COLUMN = "timetable_year"


class TimetableRollover:
    """Store each year's scheduled calls and effective date, along with daily on-time metrics.

    A timetable applies until the next one takes effect. The oldest also covers all earlier days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        calls_schema = f"{to_ddl(TABLE_SCHEMAS['stop_times'])}, {_YEAR_COLUMN} int"
        daily_schema = (
            f"dt date, route_id string, {_YEAR_COLUMN} int, total_observations bigint, "
            "on_time_count bigint, unmatched bigint"
        )
        starts_schema = f"valid_from date, {_YEAR_COLUMN} int"
        self._calls = PartitionedTable(
            spark, f"{folder}/calls", calls_schema, [_YEAR_COLUMN], ["trip_id"]
        )
        self._starts = PartitionedTable(
            spark, f"{folder}/starts", starts_schema, [_YEAR_COLUMN]
        )
        self.daily = PartitionedTable(
            spark,
            f"{folder}/daily",
            daily_schema,
            ["dt"],
            ["route_id"],
            is_summary=True,
        )

    def load(
        self, year: int, stop_times: DataFrame, valid_from: date | None = None
    ) -> None:
        """Add or replace one year's timetable, effective from 1 January of that year by default."""
        self._calls.replace_partitions(
            stop_times.withColumn(_YEAR_COLUMN, lit(year)), covering=[year]
        )
        starts_table = self._starts
        start_row = (valid_from or date(year, 1, 1), year)
        starts_table.replace_partitions(
            create_literal_df(starts_table.spark, [start_row], starts_table.schema)
        )

    def rebuild(self, trip_updates: DataFrame, route_mapping: DataFrame) -> None:
        """Recompute all days; ``unmatched`` counts observations not in that day's timetable."""
        start_rows = sorted(self._starts.read().collect())
        if not start_rows:
            raise ValueError("Load a timetable first.")
        effective_year = lit(start_rows[0][_YEAR_COLUMN])
        for valid_from, year in start_rows[1:]:
            effective_year = when(col("dt") >= valid_from, year).otherwise(
                effective_year
            )
        weights = (
            self._calls.read()
            .withColumn("stop_sequence", col("stop_sequence").cast("long"))
            .groupBy(_YEAR_COLUMN, *CALL_KEY)
            .agg(count("*").alias("weight"))
        )
        self.daily.replace_all(
            align_route_ids(observations(trip_updates, ["route_id"]), route_mapping)
            .withColumn(_YEAR_COLUMN, effective_year)
            .join(weights, [_YEAR_COLUMN, *CALL_KEY], "left")
            .fillna(0, ["weight"])
            .groupBy("dt", "route_id", _YEAR_COLUMN)
            .agg(*on_time_count_aggs(), count_if(col("weight") == 0).alias("unmatched"))
        )
