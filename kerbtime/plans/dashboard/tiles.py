"""One query per dashboard tile. Date ranges are pushed down to the mart as partition filters."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    concat_ws,
    count_distinct,
    explode,
    format_number,
    format_string,
    ifnull,
    lit,
    row_number,
    when,
)

from kerbtime.functions.percentages import round_half_even
from kerbtime.functions.punctuality import on_time_pct, on_time_rollup_aggs
from kerbtime.operators.sizes import broadcast_if_small

# Minimum sample size for a route to be ranked reliably.
MIN_OBSERVATIONS = 100

_METRIC_COLUMNS = ("total_observations", "on_time_count", "otp_pct")


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def holds(self) -> Column:
        """Return a predicate that is true when ``dt`` is in the range; null dates never match."""
        in_range = col("dt").isNotNull()
        if self.first:
            in_range &= col("dt") >= self.first
        if self.last:
            in_range &= col("dt") <= self.last
        return in_range


ALL_DATES = DateRange()


def with_route_labels(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route names and a display label: 'short — long', falling back to the route ID."""
    route_names_df = broadcast_if_small(
        routes.select("route_id", "route_short_name", "route_long_name")
    )
    full_name = concat_ws(
        " — ", ifnull("route_short_name", lit("None")), "route_long_name"
    )
    label = when(col("route_long_name") != "", full_name).otherwise(col("route_id"))
    return df.join(route_names_df, "route_id", "left").withColumn("route_label", label)


def dataset(mart: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the base dataset for all tiles: the mart with route names and labels."""
    return with_route_labels(mart, routes).select(
        "dt",
        "route_id",
        "route_short_name",
        "route_long_name",
        *_METRIC_COLUMNS,
        "route_label",
    )


def get_route_label(route_id: str, routes: DataFrame) -> str:
    """Return a route's display label, taking the first in sort order if the route is duplicated."""
    route_df = routes.sparkSession.range(1).select(lit(route_id).alias("route_id"))
    return with_route_labels(route_df, routes).agg(F.min("route_label")).first()[0]


def get_filter_options(df: DataFrame) -> DataFrame:
    """Return the route labels with their dropdown positions and the dataset's min and max dates."""
    date_bounds = F.min("dt").alias("first"), F.max("dt").alias("last")
    labels_df = df.groupBy("route_label").agg(*date_bounds)
    # There is only one row per label, so an unpartitioned window is safe at any feed size.
    label_window = Window.orderBy(asc_nulls_last("route_label"))
    unbounded_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return labels_df.select(
        "route_label",
        row_number().over(label_window).alias("position"),
        F.min("first").over(unbounded_window).alias("min_dt"),
        F.max("last").over(unbounded_window).alias("max_dt"),
    ).where(col("route_label").isNotNull())


def compute_kpis(df: DataFrame, date_ranges: dict[str, DateRange]) -> DataFrame:
    """Compute KPIs for each named date range in one pass; ranges without data return zeros."""
    matching_ranges = array(
        *(when(date_range.holds(), name) for name, date_range in date_ranges.items())
    )
    in_range_df = df.where(
        _bounding_range(list(date_ranges.values())).holds()
    ).withColumn("range_name", explode(array_compact(matching_ranges)))
    placeholders_df = df.sparkSession.range(1).select(
        explode(lit(list(date_ranges))).alias("range_name")
    )
    return (
        in_range_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("range_name")
        .agg(
            *on_time_rollup_aggs(),
            count_distinct("route_id").alias("num_routes"),
            count_distinct("dt").alias("num_days"),
        )
        .select(
            "range_name",
            "total_observations",
            "on_time_count",
            round_half_even(on_time_pct(), 1).alias("overall_otp"),
            "num_routes",
            "num_days",
        )
        .fillna(0)
    )


def compute_network_trend(
    df: DataFrame, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Compute network-wide daily metrics, weighted by observation count."""
    daily_df = df.where(date_range.holds()).groupBy("dt").agg(*on_time_rollup_aggs())
    return daily_df.withColumn("otp_pct", round_half_even(on_time_pct(), 2))


def get_route_trend(
    df: DataFrame, route_label: str, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Return daily metrics for one route label; routes that share the label are not aggregated."""
    predicate = date_range.holds() & (col("route_label") == route_label)
    return df.where(predicate).select("dt", "route_id", "route_label", *_METRIC_COLUMNS)


def rank_worst_routes(
    df: DataFrame,
    date_range: DateRange = ALL_DATES,
    min_observations: int = MIN_OBSERVATIONS,
    top: int = 10,
) -> DataFrame:
    """Rank the worst routes by OTP, rounded as displayed, and add their bar chart labels."""
    sort_cols = ["otp_pct", "route_id", "route_label"]
    worst_df = (
        df.where(date_range.holds() & col("route_id").isNotNull())
        .groupBy("route_id", "route_label")
        .agg(*on_time_rollup_aggs())
        .where(col("total_observations") >= min_observations)
        .withColumn("otp_pct", round_half_even(on_time_pct(), 1))
        .orderBy(*sort_cols)
        .limit(top)
    )
    bar_text = format_string(
        "%s%% (%s obs)", "otp_pct", format_number("total_observations", 0)
    )
    position = row_number().over(Window.orderBy(*sort_cols))
    return worst_df.select(position.alias("position"), "*", bar_text.alias("bar_text"))


def _bounding_range(date_ranges: list[DateRange]) -> DateRange:
    starts, ends = zip(*date_ranges, strict=True)
    return DateRange(
        min(starts) if all(starts) else None, max(ends) if all(ends) else None
    )
