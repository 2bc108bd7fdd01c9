"""Telling small tables from large ones without running a job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_BYTES = 10 * 1024 * 1024


def is_small(rows: DataFrame) -> bool:
    """Whether the sizes of the files behind the rows put them under ``SMALL_BYTES``.

    This is the optimizer's own estimate; where it knows nothing, it takes the rows to be huge.
    """
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES
    )


def scanned_bytes(rows: DataFrame) -> int:
    """The size of the stored tables from which the rows derive, whatever is done with them."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        one.stats().sizeInBytes()
        for one in sources
        if one.nodeName() == "LogicalRelation"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a small lookup table, even where automatic broadcasts are turned off.

    A large one is left to a shuffled join, whose hot keys adaptive execution splits.
    """
    return broadcast(lookup) if is_small(lookup) else lookup
