"""Machine learning jobs over the tables of a data directory, with December as the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.learning import delays, outlook, stop_types
from kerbtime.plans.warehouse.mart import route_days
from kerbtime.plans.warehouse.models import OTP_MART
from kerbtime.sinks.scratch import new_scratch_path
from kerbtime.sources.tables import Tables

FIRST_HELD_OUT = date(2025, 12, 1)
LAST_HELD_OUT = date(2025, 12, 31)


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual delay five stops ahead for buses in service."""
    trip_updates = Tables(spark, data_dir)["trip_updates"]
    return delays.predict_delays(
        trip_updates, FIRST_HELD_OUT, new_scratch_path(spark, "delay-model")
    )


def late_run_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each run's probability of finishing late from features known before departure."""
    tables = Tables(spark, data_dir)
    examples = delays.finish_cases(
        tables["trip_updates"], tables["trips"], tables["stop_times"]
    )
    return delays.predict_late_finishes(
        examples, FIRST_HELD_OUT, new_scratch_path(spark, "finish-model")
    )


def route_otp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's forecast and actual daily on-time percentage for the holdout month."""
    daily_otp = route_days(OTP_MART.rows(Tables(spark, data_dir)))
    return outlook.forecast_routes(daily_otp, FIRST_HELD_OUT, LAST_HELD_OUT)


def stop_punctuality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into four clusters by their shares of early, on-time and late arrivals."""
    return stop_types.cluster_stops_by_punctuality(
        Tables(spark, data_dir)["trip_updates"]
    )
