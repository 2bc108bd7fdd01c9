"""Entry points for on-time performance (OTP) queries, which read tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.punctuality import adjustment, breakdowns, estimates, trends
from kerbtime.plans.warehouse.mart import route_days
from kerbtime.plans.warehouse.models import OTP_MART
from kerbtime.plans.warehouse.observations import counted_observations
from kerbtime.sinks.scratch import new_scratch_path
from kerbtime.sources.tables import Tables


def otp_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OTP per stop, with names and coordinates for mapping."""
    return breakdowns.compute_otp_by_stop(
        _load_counted_observations(spark, data_dir), Tables(spark, data_dir)["stops"]
    )


def otp_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OTP and mean delay per route, weekday and hour."""
    return breakdowns.compute_otp_by_weekday_and_hour(
        _load_counted_observations(spark, data_dir)
    )


def otp_month_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OTP per month and route, with subtotals and a grand total."""
    return breakdowns.compute_monthly_totals(
        _load_counted_observations(spark, data_dir)
    )


def otp_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's OTP under alternative on-time windows."""
    return breakdowns.compute_otp_by_on_time_window(
        _load_counted_observations(spark, data_dir)
    )


def otp_with_skipped_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stricter daily OTP per route that counts skipped stops as failures."""
    return breakdowns.compute_otp_with_skipped_stops(
        *_load_mart_sources(spark, data_dir)
    )


def timepoint_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure OTP at timepoints per route and month."""
    return breakdowns.compute_timepoint_departure_otp(
        *_load_mart_sources(spark, data_dir)
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact arrival delay percentiles per route and month."""
    return breakdowns.compute_delay_distribution(
        _load_counted_observations(spark, data_dir)
    )


def otp_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's rolling seven-day OTP alongside the previous week's."""
    return trends.compute_rolling_weekly_otp(_load_daily_route_otp(spark, data_dir))


def route_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's monthly OTP rank and its rank in the previous month."""
    return trends.rank_routes_by_month(_load_daily_route_otp(spark, data_dir))


def poor_service_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's streaks of consecutive low-OTP days."""
    return trends.find_low_otp_streaks(_load_daily_route_otp(spark, data_dir))


def otp_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the strongest change point in each route's OTP."""
    return trends.detect_change_points(_load_daily_route_otp(spark, data_dir))


def route_otp_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's OTP and margin of error, to tell poor performance from sampling noise."""
    return estimates.compute_otp_margins(_load_counted_observations(spark, data_dir))


def route_otp_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OTP for each route, day and hour, controlling for the other two factors."""
    return adjustment.compute_adjusted_otp(_load_counted_observations(spark, data_dir))


def sampled_otp_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's OTP from a 10 percent sample of stop visits."""
    return estimates.estimate_otp_from_sample(*_load_mart_sources(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and stops per route and period from daily HyperLogLog sketches."""
    tables = Tables(spark, data_dir)
    sketches = estimates.DistinctCountSketches(spark, new_scratch_path(spark, "reach"))
    sketches.store(tables["trip_updates"], tables["route_id_mapping"])
    return sketches.by_period()


def _load_mart_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Tables(spark, data_dir)[name] for name in OTP_MART.sources]


def _load_counted_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_observations(*_load_mart_sources(spark, data_dir))


def _load_daily_route_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_days(OTP_MART.rows(Tables(spark, data_dir)))
