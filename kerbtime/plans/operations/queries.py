"""Entry points for the operations queries, which read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.operations import passengers, runs
from kerbtime.sources.tables import Tables


def trip_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and day with its first delay, last delay and first late stop."""
    tables = Tables(spark, data_dir)
    return runs.summarize_runs(tables["trip_updates"], tables["route_id_mapping"])


def running_time_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled running time deficit or surplus per route, day type and hour."""
    tables = Tables(spark, data_dir)
    return runs.compute_extra_running_time(
        tables["trip_updates"], tables["route_id_mapping"]
    )


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay gained and the actual travel time on each stop-to-stop segment."""
    return runs.compute_segment_delay_gains(Tables(spark, data_dir)["trip_updates"])


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often a late finish propagates to the same vehicle's next trip."""
    tables = Tables(spark, data_dir)
    return runs.handovers(tables["trip_updates"], tables["trips"])


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bunching counts and the expected wait for random passenger arrivals at each stop."""
    tables = Tables(spark, data_dir)
    return passengers.compute_headways(tables["trip_updates"], tables["trips"])


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time that irregular headways add to the scheduled wait."""
    tables = Tables(spark, data_dir)
    return passengers.excess_waits(tables["trip_updates"], tables["trips"])


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often planned connections between routes at a shared stop succeed."""
    tables = Tables(spark, data_dir)
    return passengers.transfers(tables["trip_updates"], tables["route_id_mapping"])


def ride_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median ride time and buffer time for each stop pair on a route."""
    tables = Tables(spark, data_dir)
    return passengers.ride_times(tables["trip_updates"], tables["route_id_mapping"])


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of the feed's arrival forecasts per route and forecast horizon."""
    tables = Tables(spark, data_dir)
    return passengers.compute_forecast_errors(
        tables["trip_updates"], tables["route_id_mapping"]
    )
