"""Exact percentiles of integer measures, computed from histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` requires, ignoring null values.

    A value's count may be split across several rows, but each group is sorted in a single task,
    so large groups should be pre-aggregated to one row per value.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    return histogram_df.withColumns(
        {
            "_last_place": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_all_places": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the value at rank ceil(n * percent / 100) of a group's n values."""
    reached_rank = col("_last_place") * 100 >= col("_all_places") * percent
    return F.min(when(reached_rank, col(value_col)))
