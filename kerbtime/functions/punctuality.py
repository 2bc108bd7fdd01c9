"""Predicates for early, on-time and late arrivals, and on-time performance aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbtime.functions.percentages import percentage
from kerbtime.policy import ON_TIME_MINUTES, PLAUSIBLE_DELAY_MINUTES


def is_early(delay_col: str = "arrival_delay") -> Column:
    """Return whether a delay in minutes is below the on-time window."""
    return col(delay_col) < ON_TIME_MINUTES.low


def is_on_time(delay_col: str = "arrival_delay") -> Column:
    """Return whether a delay in minutes is within the on-time window."""
    return col(delay_col).between(*ON_TIME_MINUTES)


def is_late(delay_col: str = "arrival_delay") -> Column:
    """Return whether a delay in minutes is above the on-time window."""
    return col(delay_col) > ON_TIME_MINUTES.high


def is_plausible_delay(delay_col: str = "arrival_delay") -> Column:
    """Return whether a delay in minutes is within the plausible range."""
    return col(delay_col).between(*PLAUSIBLE_DELAY_MINUTES)


def sum_weight_if(condition: Column) -> Column:
    """Sum ``weight`` over the rows that match the condition."""
    return F.sum(when(condition, col("weight")).otherwise(0))


def on_time_count_aggs() -> list[Column]:
    """Return the weighted ``total_observations`` and ``on_time_count`` aggregations."""
    return [
        F.sum("weight").alias("total_observations"),
        sum_weight_if(is_on_time()).alias("on_time_count"),
    ]


def on_time_rollup_aggs() -> list[Column]:
    """Return aggregations that sum both counts, so rolled-up percentages are weighted correctly."""
    return [F.sum(name).alias(name) for name in ("total_observations", "on_time_count")]


def on_time_pct() -> Column:
    """Return ``on_time_count`` as an unrounded percentage of ``total_observations``."""
    return percentage("on_time_count", "total_observations")
