"""Interleaving sources to target weights by proportionate-fair (Pfair) scheduling.

See Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", Algorithmica 1996. Each source is
shuffled and split into equal-sized blocks. Block ``j`` of a source with share ``w`` is released at
slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``, and each slot goes to the released
block with the earliest deadline. No deadline is missed, so after any number of slots every source
is less than one block from its target share. With integer weights the schedule's period is their
sum, so only one period is built and each block's slot is computed from it, without a global sort.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from heapq import heappop, heappush
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    shiftright,
    struct,
    try_mod,
    xxhash64,
)

from kerbtime.session import create_literal_df

# Limits on collected and broadcast data. Exceeding them raises an error rather than truncating.
MAX_SOURCES = 50_000
MAX_PERIOD = 100_000
# Each source is sorted in 2 ** 12 separate hash ranges, regardless of its share of the corpus.
STRETCH_BITS = 12

Source = str | None


class ScheduleEntry(NamedTuple):
    """One block of a source in the first period of the schedule."""

    source: Source
    block: int
    release: int
    deadline: int
    slot: int


def build_pfair_schedule(weights: Mapping[Source, int]) -> list[ScheduleEntry]:
    """Build one period of the schedule, ordered by slot. Source order breaks deadline ties."""
    period = sum(weights.values())
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError(
            "Weights must be whole numbers, such as percentages, and not negative."
        )
    if period > MAX_PERIOD:
        raise ValueError(
            f"The weights add up to {period}; at most {MAX_PERIOD} is allowed."
        )
    blocks_by_release = defaultdict(list)
    for source_index, (source, weight) in enumerate(weights.items()):
        for block in range(weight):
            release = block * period // weight
            deadline = -(-(block + 1) * period // weight)
            blocks_by_release[release].append(
                (deadline, source_index, source, block, release)
            )
    ready_heap, schedule = [], []
    for slot in range(period):
        for released_block in blocks_by_release.pop(slot, ()):
            heappush(ready_heap, released_block)
        deadline, _, source, block, release = heappop(ready_heap)
        schedule.append(ScheduleEntry(source, block, release, deadline, slot))
    return schedule


def get_source_sizes(docs: DataFrame, size: Column | None = None) -> dict[Source, int]:
    """Return each source's total size (characters by default), sorted by name with null first."""
    totals = _select_doc_sizes(docs, size).groupBy("source").agg(F.sum("size"))
    sizes = dict(totals.orderBy("source").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    return sizes


def compute_unimax_weights(
    sizes: Mapping[Source, int], budget: float, resolution: int = 10_000
) -> dict[Source, int]:
    """Compute weights that spread a budget as evenly as possible without repeating any source.

    This is UniMax (Chung et al., ICLR 2023) for one epoch. The weights sum to about ``resolution``.
    """
    allocations, remaining = {}, budget
    for n_allocated, source in enumerate(sorted(sizes, key=sizes.get)):
        allocations[source] = min(sizes[source], remaining / (len(sizes) - n_allocated))
        remaining -= allocations[source]
    total = sum(allocations.values()) or 1
    return {
        source: max(round(resolution * allocations[source] / total), 1)
        for source in sizes
    }


def interleave_sources(
    docs: DataFrame,
    weights: Mapping[Source, int],
    *,
    budget: float | None = None,
    block_size: int = 8192,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the mixture, which is read in ``slot, offset`` order.

    Returns ``doc_id``, ``source``, ``size`` (characters by default), the row's ``offset`` in its
    shuffled source, the ``block`` it starts in, that block's ``release``, ``deadline`` and
    ``slot``, and ``selected``: whether the slot is within ``budget``, a total size. An exhausted
    source leaves its slots empty; without a budget the mixture ends at the first empty slot.

    A null source is treated like any other. Rows from a source with no weight have no slot and are
    not selected. Null and negative sizes count as 0, and duplicate rows each get a position. A text
    longer than a block extends into its source's next blocks. Other columns are ignored, and empty
    input returns no rows.
    """
    schedule = build_pfair_schedule(weights)
    if budget is None:
        n_slots = _find_first_empty_slot(
            schedule, weights, get_source_sizes(docs, size), block_size
        )
    else:
        n_slots = math.ceil(budget / block_size)
    spark = docs.sparkSession
    weights_df = create_literal_df(
        spark, weights.items(), "weighted string, weight long"
    )
    schedule_df = create_literal_df(
        spark,
        schedule,
        "served string, turn long, release long, deadline long, slot long",
    )
    source = col("source")
    matches_entry = source.eqNullSafe(col("served")) & (
        try_mod("block", "weight") == col("turn")
    )
    period_start = expr("block div nullif(weight, 0)") * len(schedule)
    return (
        _with_offsets(_select_doc_sizes(docs, size), seed)
        .withColumn("block", expr(f"offset div {block_size:d}"))
        .join(broadcast(weights_df), source.eqNullSafe(col("weighted")), "left")
        .join(broadcast(schedule_df), matches_entry, "left")
        .select(
            *("doc_id", "source", "size", "offset", "block"),
            *(
                (period_start + col(name)).alias(name)
                for name in ("release", "deadline", "slot")
            ),
        )
        .withColumn("selected", coalesce(col("slot") < n_slots, lit(False)))
    )


def filter_selected_docs(
    docs: DataFrame, assignments: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the full rows of ``docs`` that ``interleave_sources`` selected with this seed.

    They form a prefix of each shuffled source, so one upper bound per source identifies them and
    the text is never shuffled. Rows with the same id and source are kept or dropped together.
    """
    bounds = (
        assignments.where("selected")
        .groupBy("source")
        .agg(F.max(_shuffle_key("doc_id", seed)).alias("last"))
    )
    same_source = col("docs.source").cast("string").eqNullSafe(col("bounds.source"))
    within_bound = same_source & (
        _shuffle_key("docs.doc_id", seed) <= col("bounds.last")
    )
    # Only weighted sources are selected, so the broadcast has at most MAX_PERIOD rows.
    return docs.alias("docs").join(
        broadcast(bounds.alias("bounds")), within_bound, "left_semi"
    )


def _shuffle_key(doc_id: str, seed: int) -> Column:
    return xxhash64(doc_id, lit(seed))


def _select_doc_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    size = length("text") if size is None else size
    return docs.select(
        "doc_id",
        col("source").cast("string"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )


def _with_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, a per-source prefix sum of sizes computed across and within hash ranges."""
    rows = doc_sizes.withColumn("draw", _shuffle_key("doc_id", seed)).withColumn(
        "stretch",
        struct("source", shiftright("draw", 64 - STRETCH_BITS).alias("number")),
    )

    def sum_preceding_sizes(partition_col: str, *order_cols: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    range_offsets = (
        rows.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "stretch",
            sum_preceding_sizes("stretch.source", "stretch.number").alias("passed"),
        )
    )
    offset = col("passed") + sum_preceding_sizes("stretch", "draw", "doc_id", "size")
    return rows.join(range_offsets, "stretch").withColumn("offset", offset)


def _find_first_empty_slot(
    schedule: list[ScheduleEntry],
    weights: Mapping[Source, int],
    sizes: Mapping[Source, int],
    block_size: int,
) -> int:
    empty_slots = []
    for entry in schedule:
        n_blocks = -(-sizes.get(entry.source, 0) // block_size)
        n_periods, block = divmod(n_blocks, weights[entry.source])
        if block == entry.block:
            empty_slots.append(n_periods * len(schedule) + entry.slot)
    return min(empty_slots, default=0)
