"""Sampled on-time performance (OTP), margins of error and approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from kerbtime.functions.punctuality import (
    on_time_pct,
    on_time_count_aggs,
    on_time_rollup_aggs,
)
from kerbtime.functions.times import month_label, utc_date
from kerbtime.plans.warehouse.observations import CALL_KEY, counted_observations
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.sinks.partitioned import PartitionedTable

# 2^14 registers: 16 kB per sketch at most, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# Half-width of a 95 percent confidence interval, in standard errors.
Z_SCORE_95 = 1.96


def estimate_otp_from_sample(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    route_mapping: DataFrame,
    sample_one_in: int = 10,
) -> DataFrame:
    """Estimate each route's OTP from a deterministic sample of stop visits.

    Sampling on a hash of the visit key keeps or drops all of a visit's forecasts together, and
    filters rows before the shuffle.
    """
    is_sampled = xxhash64(*CALL_KEY, utc_date("feed_timestamp")) % sample_one_in == 0
    return (
        counted_observations(trip_updates.where(is_sampled), stop_times, route_mapping)
        .where(col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(*on_time_count_aggs())
        .select(
            "route_id",
            col("total_observations").alias("sampled_observations"),
            on_time_pct().alias("otp_estimate"),
        )
    )


def compute_otp_margins(weighted_obs: DataFrame) -> DataFrame:
    """Compute each route's OTP and its 95 percent margin of error, in percentage points.

    The feed captures only some runs, and delays within a run are correlated. Runs, not stops, are
    therefore the independent sampling units (ratio estimator variance under cluster sampling).
    The margin is null for a route with only one observed run.
    """
    total = col("total_observations").cast("double")
    on_time = col("on_time_count")
    run_count = count("*")
    route_total = F.sum(total)
    route_on_time = F.sum(on_time)
    # Sum of (route_total * on_time - route_on_time * total)^2, expanded to aggregate in one pass.
    residual_sum_sq = (
        route_total**2 * F.sum(on_time**2)
        - 2 * route_total * route_on_time * F.sum(on_time * total)
        + route_on_time**2 * F.sum(total**2)
    )
    std_error = (
        sqrt(greatest(residual_sum_sq, lit(0.0)) * try_divide(run_count, run_count - 1))
        / route_total**2
    )
    return (
        weighted_obs.where(col("route_id").isNotNull())
        .groupBy("route_id", "trip_id", "dt")
        .agg(*on_time_count_aggs())
        .groupBy("route_id")
        .agg(run_count.alias("runs"), *on_time_rollup_aggs(), std_error.alias("error"))
        .withColumn("otp_pct", on_time_pct())
        .withColumn("margin_pct", 100 * Z_SCORE_95 * col("error"))
        .drop("error")
    )


class DistinctCountSketches:
    """HyperLogLog sketches of the distinct trips and stops in the feed, per route and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "route_id string, dt date, row_count bigint, trips binary, stops binary, month string"
        sort_cols = ["route_id", "dt"]
        self._table = PartitionedTable(
            spark, path, schema, ["month"], sort_cols, is_summary=True
        )

    def store(self, trip_updates: DataFrame, route_mapping: DataFrame) -> None:
        """Build daily sketches from complete UTC months and overwrite those months' partitions."""
        daily_sketches = (
            align_route_ids(
                trip_updates.where(col("feed_timestamp").isNotNull()), route_mapping
            )
            .groupBy("route_id", utc_date("feed_timestamp").alias("dt"))
            .agg(
                count("*").alias("row_count"),
                hll_sketch_agg("trip_id", SKETCH_PRECISION).alias("trips"),
                hll_sketch_agg("stop_id", SKETCH_PRECISION).alias("stops"),
            )
        )
        self._table.replace_partitions(
            daily_sketches.withColumn("month", month_label("dt"))
        )

    def by_period(self) -> DataFrame:
        """Return row counts and estimated distinct trips and stops per route, by month or 'all'."""
        return (
            self._table.read()
            .withColumn("period", explode(array("month", lit("all"))))
            .groupBy("route_id", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                hll_sketch_estimate(hll_union_agg("trips")).alias("trip_estimate"),
                hll_sketch_estimate(hll_union_agg("stops")).alias("stop_estimate"),
            )
        )
