"""Entry points that run the data-quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbtime.operators.joins import union_all
from kerbtime.plans.quality import audits, findings
from kerbtime.plans.quality.profile import profile_columns
from kerbtime.session import run_in_parallel
from kerbtime.sinks.scratch import new_scratch_path
from kerbtime.sources.schemas import FEED_TABLES
from kerbtime.sources.tables import Tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared checks on the seven models and report their failures and severity."""
    return findings.check_models(Tables(spark, data_dir))


def quality_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that fail uniqueness checks, distinguishing exact duplicates from conflicts."""
    return findings.duplicate_keys(Tables(spark, data_dir))


def quality_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delays, positions and speeds outside their accepted ranges."""
    feeds = Tables(spark, data_dir).feeds()
    return union_all(
        findings.find_range_violations(name, df) for name, df in feeds.items()
    )


def quarantine_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return feed rows with null keys so that they no longer block the build."""
    tables = Tables(spark, data_dir)
    clean_tables = Tables(spark, new_scratch_path(spark, "clean"))
    quarantine_tables = Tables(spark, new_scratch_path(spark, "quarantine"))
    output_columns = [
        "missing",
        "feed_timestamp",
        "entity_id",
        "trip_id",
        "stop_id",
        "dt",
        "hour",
    ]

    def quarantine_feed(name: str) -> DataFrame:
        df = findings.quarantine(
            name, tables[name], clean_tables.path(name), quarantine_tables.path(name)
        )
        return df.select(lit(name).alias("table_name"), *output_columns)

    return union_all(run_in_parallel(spark, quarantine_feed, FEED_TABLES))


def otp_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's feed rows by outcome: superseded, null delay, unmatched or matched."""
    tables = Tables(spark, data_dir)
    return audits.compute_row_funnel(tables["trip_updates"], tables["stop_times"])


def feed_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each date/hour partition, including its late-arriving rows."""
    return audits.summarize_feed_folders(
        audits.union_feeds(Tables(spark, data_dir).feeds())
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both feeds' columns by month: null, distinct and new value counts, and min/max."""
    return union_all(
        profile_columns(df).select(lit(feed_name).alias("table_name"), "*")
        for feed_name, df in Tables(spark, data_dir).feeds().items()
    )


def collection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's periods of continuous collection and the gaps between them."""
    return audits.find_collection_periods(
        audits.union_feeds(Tables(spark, data_dir).feeds())
    )


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds' daily trip coverage; the mart omits trips with only vehicle positions."""
    return audits.compare_feed_trip_coverage(
        audits.union_feeds(Tables(spark, data_dir).feeds())
    )


def route_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest route mapping entries for feed route ids missing from the timetable."""
    tables = Tables(spark, data_dir)
    return audits.find_unknown_routes(
        audits.union_feeds(tables.feeds()),
        tables["route_id_mapping"],
        tables["routes"],
        tables["trips"],
    )
