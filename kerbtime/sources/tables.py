"""Read and filter the source tables in a data directory."""

from collections.abc import Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbtime.functions.times import SECONDS_PER_DAY, utc_day_start_epoch, utc_date
from kerbtime.session import create_literal_df
from kerbtime.sinks import folders
from kerbtime.sources.schemas import (
    FEED_PARTITION_COLUMNS,
    FEED_TABLES,
    TABLE_SCHEMAS,
    to_ddl,
)


class Tables(Mapping[str, DataFrame]):
    """Maps table names to DataFrames read from the file or directory ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the table's storage path, whether or not it exists yet."""
        return f"{self.folder}/{name}.parquet"

    def feeds(self) -> dict[str, DataFrame]:
        """Return both realtime feeds, keyed by name."""
        return {name: self[name] for name in FEED_TABLES}

    def history(self, feed: str) -> DataFrame:
        """Read a feed with its ingest partition columns, if any, so the filters below can prune."""
        for month_dir in folders.list_child_names(
            self.spark, self.path(feed), "month=*"
        ):
            if folders.list_child_names(
                self.spark, f"{self.path(feed)}/{month_dir}", "feed_date=*"
            ):
                return self._read(feed, FEED_TABLES[feed] | FEED_PARTITION_COLUMNS)
        return self[feed]

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or an empty DataFrame if it is missing; always used for the route mapping."""
        if folders.exists(self.spark, self.path(name)):
            return self._read(name, TABLE_SCHEMAS[name])
        return create_literal_df(self.spark, [], to_ddl(TABLE_SCHEMAS[name]))

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.or_empty(name)
            if name == "route_id_mapping"
            else self._read(name, TABLE_SCHEMAS[name])
        )

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(self.path(name))
            .selectExpr(*columns)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def empty_route_mapping(spark: SparkSession) -> DataFrame:
    """Return an empty route mapping, for operators whose feed uses the timetable's route IDs."""
    return create_literal_df(spark, [], to_ddl(TABLE_SCHEMAS["route_id_mapping"]))


def list_folder_dates(feed_df: DataFrame) -> list[date]:
    """Return the feed's distinct folder dates (``dt``) in ascending order."""
    return sorted(day for (day,) in feed_df.select("dt").distinct().collect())


def is_folder_date_since(feed_df: DataFrame, day: date) -> Column:
    """Match folder dates on or after ``day``, pruning earlier months on ``Tables.history`` feeds."""
    is_recent = col("dt") >= day
    return (
        is_recent & (col("month") >= f"{day:%Y-%m}")
        if "month" in feed_df.columns
        else is_recent
    )


def is_snapshot_since(feed_df: DataFrame, day: date) -> Column:
    """Match snapshots taken on or after a UTC date, regardless of their folder date."""
    if "feed_date" in feed_df.columns:
        return col("feed_date") >= day
    return col("feed_timestamp") >= utc_day_start_epoch(day)


def is_snapshot_on(feed_df: DataFrame, days: Collection[date | None]) -> Column:
    """Match snapshots taken on any of the given UTC dates; None matches null timestamps."""
    non_null_days = [day for day in days if day]
    if "feed_date" in feed_df.columns:
        time_col = col("feed_date")
        predicate = time_col.isin(non_null_days)
    else:
        time_col = col("feed_timestamp")
        day_starts = [utc_day_start_epoch(day) for day in non_null_days] or [0]
        in_range = time_col.between(
            min(day_starts), max(day_starts) + SECONDS_PER_DAY - 1
        )
        predicate = in_range & utc_date(time_col).isin(non_null_days)
    return predicate | time_col.isNull() if None in days else predicate
