"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join on ``keys``, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Aggregating a side by the
    join keys just before the join violates the first condition, and a downstream window on them
    violates the second. Also joining on a hash of the keys restores both without changing the
    result. A side that turns out to be small at runtime is still broadcast.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"The keys {mismatched_keys} must have the same type on both sides to hash alike."
        )
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_equal = " AND ".join(
        f"{key} = {alias}" for key, alias in right_aliases.items()
    )
    hashes_equal = (
        f"hash({', '.join(right_aliases)}) = hash({', '.join(right_aliases.values())})"
    )
    join_condition = expr(f"{keys_equal} AND {hashes_equal}")
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
