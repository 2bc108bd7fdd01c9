"""Estimate the separate effects of route, day and hour on on-time performance (OTP).

The feed is collected for only part of the day, so routes are observed under different conditions.
A ridge regression fits one effect per route, day and hour. Each route effect is determined by the
day and hour effects, so the routes are eliminated in Spark (a Schur complement). The system solved
on the driver has one unknown per day and per hour, regardless of route and observation counts.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    inline,
    lit,
    struct,
)

from kerbtime.functions.punctuality import (
    on_time_pct,
    on_time_count_aggs,
    on_time_rollup_aggs,
)
from kerbtime.functions.times import local_hour
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import materialize

_ADJUSTED_OTP_SCHEMA = "factor string, level string, total_observations long, raw_pct double, adjusted_pct double"


def compute_adjusted_otp(weighted_obs: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute raw and adjusted OTP (overall mean plus fitted effect) per route, day and hour."""
    day = col("dt").cast("string")
    hour = format_string("%02d", local_hour("feed_timestamp"))
    obs_with_route = weighted_obs.dropna(subset="route_id")
    cells = obs_with_route.groupBy("route_id", day.alias("day"), hour.alias("hour"))
    cells = materialize(cells.agg(*on_time_count_aggs()), "otp-cells")
    day_hour_totals = cells.groupBy("day", "hour").agg(*on_time_rollup_aggs()).collect()
    if not day_hour_totals:
        return create_literal_df(cells.sparkSession, [], _ADJUSTED_OTP_SCHEMA)

    levels = sorted(
        {(factor, row[factor]) for row in day_hour_totals for factor in ("day", "hour")}
    )
    level_index = {level: index for index, (_, level) in enumerate(levels)}
    gram_matrix = np.zeros((len(levels), len(levels)))
    on_time_sums = np.zeros(len(levels))
    for row in day_hour_totals:
        indices = [level_index[row.day], level_index[row.hour]]
        gram_matrix[np.ix_(indices, indices)] += row.total_observations
        on_time_sums[indices] += 100 * row.on_time_count
    level_counts = gram_matrix.diagonal()
    mean_otp = float(on_time_sums.sum() / level_counts.sum())

    route_profiles = _build_route_profiles(cells, list(level_index), mean_otp, penalty)
    rhs_correction, gram_correction = _compute_route_elimination_terms(
        route_profiles, len(levels)
    )
    normal_matrix = gram_matrix + penalty * np.eye(len(levels)) - gram_correction
    effects = np.linalg.solve(
        normal_matrix, on_time_sums - mean_otp * level_counts - rhs_correction
    )

    def add_weighted_effect(acc: Column, level: Column) -> Column:
        return acc + level.seen * lit(effects)[level.place]

    time_adjustment = aggregate("levels", lit(0.0), add_weighted_effect) * col(
        "damping"
    )
    route_rows = route_profiles.select(
        *(lit("route"), "route_id", "total_observations", on_time_pct()),
        mean_otp + col("lone_effect") - time_adjustment,
    )
    level_stats = zip(
        levels,
        level_counts.astype(int),
        on_time_sums / level_counts,
        mean_otp + effects,
        strict=True,
    )
    time_rows = [(*level, *stats) for level, *stats in level_stats]
    return create_literal_df(cells.sparkSession, time_rows, _ADJUSTED_OTP_SCHEMA).union(
        route_rows
    )


def _build_route_profiles(
    cells: DataFrame, levels: list[str], mean_otp: float, penalty: float
) -> DataFrame:
    """Return each route's observation count per level and its effect ignoring day and hour."""
    obs_count = col("total_observations")
    level_indices = [
        array_position(lit(levels), col(factor)) - 1 for factor in ("day", "hour")
    ]
    profiles = (
        cells.withColumn("place", explode(array(*level_indices)))
        .groupBy("route_id", "place")
        .agg(F.sum(obs_count).alias("seen"))
        .groupBy("route_id")
        .agg(collect_list(struct("place", "seen")).alias("levels"))
    )
    totals = cells.groupBy("route_id").agg(*on_time_rollup_aggs())
    damping = 1 / (obs_count + penalty)
    unadjusted_effect = (100 * col("on_time_count") - mean_otp * obs_count) * damping
    derived_cols = {"damping": damping, "lone_effect": unadjusted_effect}
    return totals.withColumns(derived_cols).join(profiles, "route_id")


def _compute_route_elimination_terms(
    route_profiles: DataFrame, num_levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector and matrix to subtract from the normal equations to eliminate routes."""
    route_levels = route_profiles.select("*", inline("levels"))
    rhs_correction = np.zeros(num_levels)
    gram_correction = np.zeros((num_levels, num_levels))
    for index, value in (
        route_levels.groupBy("place").agg(expr("sum(seen * lone_effect)")).collect()
    ):
        rhs_correction[index] = value
    cross_products = (
        route_levels.withColumn("other", explode("levels"))
        .groupBy("place", col("other.place").alias("other_place"))
        .agg(expr("sum(damping * seen * other.seen)"))
    )
    row_indices, col_indices, values = (
        column.to_numpy() for column in cross_products.toArrow().columns
    )
    gram_correction[row_indices, col_indices] = values
    return rhs_correction, gram_correction
