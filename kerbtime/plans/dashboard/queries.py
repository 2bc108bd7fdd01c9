"""Entry points that compute the dashboard tiles from the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.dashboard import tiles
from kerbtime.plans.dashboard.tiles import ALL_DATES, DateRange
from kerbtime.plans.warehouse.models import OTP_MART
from kerbtime.plans.warehouse.queries import mart_otp_summary
from kerbtime.sources.tables import Tables

KPI_DATE_RANGES = {
    "november": DateRange(date(2025, 11, 1), date(2025, 11, 30)),
    "from_december": DateRange(first=date(2025, 12, 1)),
    "all": ALL_DATES,
    "june": DateRange(date(2025, 6, 1), date(2025, 6, 30)),
}
TREND_ROUTE = "064"
TREND_DATE_RANGE = DateRange(date(2025, 10, 15), date(2025, 12, 15))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized daily mart with route names and display labels."""
    return tiles.dataset(
        mart_otp_summary(spark, data_dir), Tables(spark, data_dir)["routes"]
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route dropdown options and the date picker bounds."""
    return tiles.get_filter_options(_build_dataset_from_sources(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for a closed, an open-ended, an unbounded and an empty date range."""
    return tiles.compute_kpis(
        _build_dataset_from_sources(spark, data_dir), KPI_DATE_RANGES
    )


def dashboard_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide daily OTP trend and observation counts."""
    return tiles.compute_network_trend(_build_dataset_from_sources(spark, data_dir))


def dashboard_trend_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend for one route label, reading only the selected mart partitions."""
    route_label = tiles.get_route_label(TREND_ROUTE, Tables(spark, data_dir)["routes"])
    return tiles.get_route_trend(
        dashboard_dataset(spark, data_dir), route_label, TREND_DATE_RANGE
    )


def dashboard_worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the lowest OTP among those with enough observations."""
    return tiles.rank_worst_routes(_build_dataset_from_sources(spark, data_dir))


def _build_dataset_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tiles.dataset(OTP_MART.rows(tables), tables["routes"])
