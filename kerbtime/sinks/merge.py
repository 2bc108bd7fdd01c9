"""Upserts into a partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.sinks import folders
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sinks.scratch import Scratch


def upsert_max_by_key(
    table: PartitionedTable, updates_df: DataFrame, keys: Sequence[str]
) -> list:
    """Upsert rows, keeping the maximum row per key, and return the rewritten partitions.

    The keys must determine a non-null partition; partitions with no incoming rows are neither
    read nor written. Keeping the maximum row makes the upsert idempotent and independent of
    batch order.

    Affected partitions are first backed up to a hidden directory in the table. A merge that
    fails partway leaves its backup in place and later merges read it too, so no data is lost.
    """
    affected_partitions = table.partitions_of(updates_df)
    if not affected_partitions:
        return []
    backup_root = f"{table.path}/_backups"
    candidates_df = updates_df.select(*table.columns)
    with Scratch(table.spark, "merge", parent=backup_root) as scratch:
        if not set(table.partitions()).isdisjoint(map(str, affected_partitions)):
            scratch.save(table.read(affected_partitions))
        if backup_names := folders.list_child_names(table.spark, backup_root, "*"):
            reader = table.spark.read.schema(table.schema).option(
                "recursiveFileLookup", True
            )
            backup_df = reader.parquet(
                *(f"{backup_root}/{name}" for name in backup_names)
            )
            candidates_df = candidates_df.union(
                backup_df.where(col(table.partition_by[0]).isin(affected_partitions))
            )
        return table.replace_partitions(get_max_row_per_key(candidates_df, keys))
