"""Daily on-time performance forecasts by route."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from kerbtime.functions.punctuality import on_time_pct
from kerbtime.functions.times import day_type
from kerbtime.sinks.scratch import materialize

HALF_LIFE_DAYS = 21
# An effect backed by this many recency-weighted observations is shrunk by half.
ROUTE_SHRINKAGE = 15
DAY_TYPE_SHRINKAGE = 100


def forecast_routes(
    daily_otp: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast ``start_date`` to ``end_date`` from earlier days and include the actual values.

    Each forecast is the network mean plus a route effect and a day-type effect. Weights decay
    exponentially with age, so recent changes such as roadworks outweigh a route's older history.
    """
    daily_otp = materialize(daily_otp, "route-days")
    decay = F.pow(0.5, date_diff(lit(start_date), "dt") / HALF_LIFE_DAYS)
    history = daily_otp.where(col("dt") < start_date).select(
        "route_id",
        day_type("dt").alias("day_type"),
        (decay * col("total_observations")).alias("weight"),
        on_time_pct().alias("pct"),
    )
    weight, pct = col("weight"), col("pct")
    network_mean = lit(
        history.agg(try_divide(F.sum(weight * pct), F.sum(weight))).first()[0]
    )
    route_effect = F.sum(weight * (pct - network_mean)) / (
        F.sum(weight) + ROUTE_SHRINKAGE
    )
    route_levels = history.groupBy("route_id").agg(
        (network_mean + route_effect).alias("level")
    )
    day_effect = F.sum(weight * (pct - col("level"))) / (
        F.sum(weight) + DAY_TYPE_SHRINKAGE
    )
    day_offsets = (
        history.join(route_levels, "route_id")
        .groupBy("day_type")
        .agg(day_effect.alias("shift"))
    )

    forecast = least(greatest(col("level") + zeroifnull("shift"), lit(0)), lit(100))
    return (
        route_levels.withColumn("dt", explode(sequence(lit(start_date), lit(end_date))))
        .withColumn("day_type", day_type("dt"))
        .join(day_offsets, "day_type", "left")
        .join(daily_otp, ["route_id", "dt"], "left")
        .select(
            "route_id",
            "dt",
            zeroifnull("total_observations").alias("total_observations"),
            on_time_pct().alias("actual_pct"),
            F.round(forecast, 2).alias("forecast_pct"),
        )
    )
