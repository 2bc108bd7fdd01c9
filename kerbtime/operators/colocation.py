"""Reuse one shuffle across joins, windows and aggregations whose keys share a column.

Spark only splits a skewed key in a join that has its own shuffle. This module instead detects hot
keys up front from a small sample, salts their rows, and replicates their lookup rows for each salt
value. Sampling affects only the partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbtime.operators import ordered

SALT_COLUMN = "_share"
# Without this setting, a join on additional keys gives the same result but reshuffles the rows.
SHUFFLE_REUSE_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class SaltedPartitioning:
    """Salted partitioning by ``key``; ``shares`` maps each hot key to its salt bucket count."""

    key: str
    shares: Mapping[Any, int]

    @classmethod
    def of(cls, df: DataFrame, key: str, id_cols: Sequence[str]) -> Self:
        """Sample rows by a hash of ``id_cols`` to find keys too large for one partition."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        stride = max(ordered.BLOCK_ROWS // ordered.SAMPLES_PER_BLOCK, 1)
        sample_df = df.where((xxhash64(*id_cols) % stride == 0) & col(key).isNotNull())
        key_counts = dict(
            sample_df.rollup(key)
            .count()
            .orderBy(desc("count"))
            .take(num_partitions + 1)
        )
        target_size = max(
            key_counts.pop(None, 0) / num_partitions, ordered.SAMPLES_PER_BLOCK
        )
        return cls(
            key,
            {
                value: math.ceil(n / target_size)
                for value, n in key_counts.items()
                if n > target_size
            },
        )

    def deal(self, df: DataFrame, *salt_by: Column | str) -> DataFrame:
        """Add ``SALT_COLUMN`` and repartition, colocating rows with equal key and ``salt_by``.

        Windows and aggregations need no further shuffle if their keys include the salt and ``key``.
        """
        return self._dealt(df, pmod(xxhash64(*salt_by), self._share_count()))

    def join(
        self,
        salted_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Inner or left join salted rows to a lookup table that has few rows per ``key``."""
        salts = sequence(lit(0).cast("long"), self._share_count() - 1)
        right_aliases = {key: f"_right_{key}" for key in (*keys, SALT_COLUMN)}
        replicated_df = self._dealt(lookup_df, explode(salts)).withColumnsRenamed(
            right_aliases
        )
        join_condition = expr(
            " AND ".join(f"{key} = {alias}" for key, alias in right_aliases.items())
        )
        if condition is not None:
            join_condition &= condition
        return salted_df.join(replicated_df, join_condition, how).drop(
            *right_aliases.values()
        )

    def _dealt(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(SALT_COLUMN, salt).repartition(self.key, SALT_COLUMN)

    def _share_count(self) -> Column:
        num_buckets, key = lit(1), col(self.key)
        if self.shares:
            buckets_by_key = map_from_arrays(
                lit([*self.shares]), lit([*self.shares.values()])
            )
            num_buckets = when(key.isin([*self.shares]), buckets_by_key[key]).otherwise(
                num_buckets
            )
        return num_buckets.cast("long")
