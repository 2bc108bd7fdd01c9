"""Interval operations on word spans (``start``, ``stop``). A group covers at most one document."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per group, computing ``aggregates`` per merged span."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col("start") > prev_max_stop)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates)
        .drop("_span")
    )


def find_overlaps_at_depth(
    groups: np.ndarray, spans: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, start and stop of intervals covered by ``depth`` or more spans of a group.

    Starts and stops are sorted independently, then start ``i`` pairs with stop ``i - (depth - 1)``.
    """
    starts, stops = (
        np.sort(groups << 32 | spans[field]) for field in ("start", "stop")
    )
    starts = starts[depth - 1 :]
    overlap_indices = np.flatnonzero(starts < stops[: len(starts)])
    starts = starts[overlap_indices]
    stops = stops[overlap_indices]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return starts >> 32, starts & (2**32 - 1), stops & (2**32 - 1)
