"""Skew-tolerant window functions over ordered groups of any size.

A Spark window sorts each group in a single task, which becomes a straggler when a placeholder id
accounts for a third of the rows. This module detects such groups from a small sample and
range-partitions them into consecutive blocks. Windows then run per block, with only boundary rows
and partial aggregates passed between blocks. Sampling affects only the partitioning: results are
identical to those of a plain window, which is used directly when no group is large.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import materialize, new_scratch_path, write_table

BLOCK_ROWS = 100_000
MAX_CUTS = 16_000
SAMPLES_PER_BLOCK = 10

Aggregate = Callable[[Column], Column]

# Functions that merge two partial aggregates, either of which may be null.
_MERGE_FUNCTIONS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda a, b: coalesce(a + b, a, b),
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order_cols``, which together are unique."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        block_rows: int | None = None,
    ) -> Self:
        """Sample the rows and split groups larger than roughly ``block_rows`` into blocks."""
        boundaries_df, max_boundaries = _sample_block_boundaries(
            rows, keys, order_cols, block_rows or BLOCK_ROWS
        )
        if not max_boundaries:
            return cls(rows, keys, order_cols, is_split=False)
        blocked_df = _assign_block_ids(
            rows.join(boundaries_df, list(keys), "left"), order_cols, max_boundaries
        )
        return cls(materialize(blocked_df, "blocks"), keys, order_cols, is_split=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal block id."""
        return self._rows.drop("_block")

    def transform(self, change: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter rows or add columns without resampling, ahead of running aggregates."""
        return replace(self, _rows=change(self._rows))

    def lag(self, **columns: tuple[Column, int]) -> Self:
        """Add ``name=(value, offset)``: the value ``offset`` rows earlier in the group, or null."""
        max_offset = max(offset for _, offset in columns.values())
        if max_offset >= SAMPLES_PER_BLOCK:
            raise ValueError(f"A lag must be less than {SAMPLES_PER_BLOCK} rows.")
        window = self._blocks().orderBy(*self._order)
        lag_cols = {
            name: F.lag(*lag_args).over(window) for name, lag_args in columns.items()
        }
        if not self.is_split:
            return replace(self, _rows=self._rows.withColumns(lag_cols))

        reverse_row_number = row_number().over(
            self._blocks().orderBy(*map(desc, self._order))
        )
        overlap_df = (
            self._rows.where(col("_block") >= 0)
            .withColumn("_lent", reverse_row_number)
            .where(col("_lent") <= max_offset)
            .withColumn("_block", col("_block") + 1)
        )
        padded_df = self._rows.unionByName(overlap_df, allowMissingColumns=True)
        lagged_df = (
            padded_df.withColumns(lag_cols).where(col("_lent").isNull()).drop("_lent")
        )
        return replace(self, _rows=lagged_df)

    def over_earlier(self, **columns: tuple[Aggregate, Column]) -> Self:
        """Add ``name=(F.sum | F.min | F.max, value)`` over the group's preceding rows, or null."""
        return self._running(columns, asc)

    def over_later(self, **columns: tuple[Aggregate, Column]) -> Self:
        """Add ``name=(F.sum | F.min | F.max, value)`` over the group's following rows, or null."""
        return self._running(columns, desc)

    def numbered(self, name: str) -> Self:
        """Add a zero-based row number within each group."""
        counted_groups = self.over_earlier(**{name: (F.sum, lit(1))})
        return counted_groups.transform(lambda rows: rows.fillna(0, [name]))

    def _blocks(self):
        return Window.partitionBy(*self._keys, *(["_block"] if self.is_split else []))

    def _running(
        self,
        columns: dict[str, tuple[Aggregate, Column]],
        direction: Callable[[str], Column],
    ) -> Self:
        preceding_frame = (Window.unboundedPreceding, -1)
        in_block_window = (
            self._blocks()
            .orderBy(*map(direction, self._order))
            .rowsBetween(*preceding_frame)
        )
        running_df = self._rows.withColumns(
            {
                name: agg_func(value).over(in_block_window)
                for name, (agg_func, value) in columns.items()
            }
        )
        if not self.is_split:
            return replace(self, _rows=running_df)

        cross_block_window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction("_block"))
            .rowsBetween(*preceding_frame)
        )
        prefix_aggs = [
            agg_func(name).over(cross_block_window).alias(name)
            for name, (agg_func, _) in columns.items()
        ]
        prefix_aggs_df = (
            self._rows.where(col("_block") >= 0)
            .groupBy(*self._keys, "_block")
            .agg(
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in columns.items()
                )
            )
            .select(*self._keys, "_block", struct(*prefix_aggs).alias("_carried"))
        )
        merged_cols = {
            name: _MERGE_FUNCTIONS[agg_func](col(name), col("_carried")[name])
            for name, (agg_func, _) in columns.items()
        }
        running_df = running_df.join(prefix_aggs_df, [*self._keys, "_block"], "left")
        return replace(self, _rows=running_df.withColumns(merged_cols).drop("_carried"))


def _sample_block_boundaries(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block_rows: int
) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted block boundaries and the maximum boundary count per group.

    The sampling filter uses only the key and order columns, so Spark pushes it down to the scan,
    below any deduplication on them. Block size grows with the data to keep the total number of
    boundaries at about ``MAX_CUTS``.
    """
    row_hash = xxhash64(*keys, *order_cols)
    stride = max(block_rows // SAMPLES_PER_BLOCK, 1)
    sample_df = rows.select(*keys, *order_cols).where(row_hash % stride == 0)
    sample_size, max_group_samples = (
        sample_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not sample_size or max_group_samples < SAMPLES_PER_BLOCK:
        return None, 0

    downsample_factor = math.ceil(sample_size / (MAX_CUTS * SAMPLES_PER_BLOCK))
    boundaries_df = (
        sample_df.where(row_hash % (stride * downsample_factor) == 0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        )
        .where(col("_place") % SAMPLES_PER_BLOCK == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("_cuts"))
    )
    write_result = write_table(
        boundaries_df,
        new_scratch_path(rows.sparkSession, "cuts"),
        most=F.max(size("_cuts")),
    )
    return broadcast_if_small(write_result.rows), write_result.metrics["most"] or 0


def _assign_block_ids(
    rows: DataFrame, order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``_block`` by binary search over ``_cuts``, using -1 for groups that are not split."""
    block_id = col("_block")
    rows = rows.withColumn("_block", when(col("_cuts").isNull(), -1).otherwise(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        reached_boundary = get("_cuts", block_id + (2**bit - 1)) <= struct(*order_cols)
        rows = rows.withColumn(
            "_block", when(reached_boundary, block_id + 2**bit).otherwise(block_id)
        )
    return rows.drop("_cuts")
