"""Ingest jobs that load the archives and tables of a data directory into a new lake."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from kerbtime.functions.times import month_label
from kerbtime.operators.joins import union_all
from kerbtime.outcomes import LOADED
from kerbtime.plans.ingest import feeds, triage
from kerbtime.plans.ingest.flow import ingest_and_rebuild_mart
from kerbtime.plans.ingest.timetable import load_table, load_timetable
from kerbtime.plans.warehouse.build import get_mart_path
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.session import run_in_parallel, create_literal_df
from kerbtime.sinks.catalog import register_external_table
from kerbtime.sinks.scratch import materialize, new_scratch_path
from kerbtime.sources.schemas import (
    FEED_PARTITION_COLUMNS,
    FEED_TABLES,
    TABLE_SCHEMAS,
    to_ddl,
)
from kerbtime.sources.tables import Tables

REPORTED_MONTHS = feeds.months_between("2025-10", "2025-12")
ARCHIVED_MONTHS = feeds.months_between("2025-09", "2026-01")
ARCHIVED_YEARS = (2024, 2026)
FIRST_REGISTRATION_DATE = date(2025, 10, 31)


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly stats for each feed's external table before and after more months are loaded."""
    tables = Tables(spark, data_dir)
    lake = _create_lake(spark)
    is_first_batch = col("dt") <= FIRST_REGISTRATION_DATE

    def register_twice(feed: str) -> DataFrame:
        table_name = f"{feed}_{uuid.uuid4().hex}"
        stats = []
        try:
            for batch_number, batch_filter in enumerate(
                [is_first_batch, ~is_first_batch], start=1
            ):
                feeds.overwrite_months(lake, feed, tables[feed].where(batch_filter))
                register_external_table(table_name, feeds.get_feed_table(lake, feed))
                labels = lit(batch_number).alias("registration"), lit(feed).alias(
                    "table_name"
                )
                stats.append(
                    materialize(
                        _compute_monthly_stats(spark.table(table_name), *labels),
                        "figures",
                    )
                )
        finally:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table_name})
        return union_all(stats)

    return union_all(run_in_parallel(spark, register_twice, FEED_TABLES))


def feed_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw snapshot file as unreadable, duplicate, missing a timestamp, empty or ok."""
    return triage.classify_files(Tables(spark, data_dir)["feed_files"])


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON key paths in the raw snapshots, with their spelling and first-seen date."""
    return triage.member_census(Tables(spark, data_dir)["feed_files"])


def static_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid CSV lines that the publisher must fix before a timetable can load."""
    return triage.find_invalid_timetable_lines(Tables(spark, data_dir)["static_files"])


def _create_lake(spark: SparkSession) -> Tables:
    return Tables(spark, new_scratch_path(spark, "lake"))


def _compute_monthly_stats(df: DataFrame, *labels: Column) -> DataFrame:
    stats = df.groupBy("month").agg(
        count("*").alias("row_count"),
        F.min("feed_timestamp").alias("first_timestamp"),
        F.max("feed_timestamp").alias("last_timestamp"),
    )
    return stats.select(*labels, "*")
