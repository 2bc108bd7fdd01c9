"""Test that upserts are idempotent, order-independent and recoverable after a failure."""

import shutil

import pytest
from pyspark.sql.functions import col

from kerbtime.session import create_literal_df
from kerbtime.sinks.merge import upsert_max_by_key
from kerbtime.sinks.partitioned import PartitionedTable
from tests.support.comparison import assert_same_rows
from tests.support.rows import list_parquet_files

SCHEMA = "version int, key string, shard int"
EXISTING_ROWS = [(1, "a", 0), (5, "b", 0), (1, "c", 1)]
INCOMING_ROWS = [(2, "a", 0), (4, "b", 0), (None, "d", 0)]
MERGED_ROWS = [(2, "a", 0), (5, "b", 0), (1, "c", 1), (None, "d", 0)]


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), SCHEMA, ["shard"])


def merge(table, rows):
    return upsert_max_by_key(
        table, create_literal_df(table.spark, rows, SCHEMA), ["shard", "key"]
    )


@pytest.mark.parametrize(
    "deliveries",
    [[EXISTING_ROWS, INCOMING_ROWS], [INCOMING_ROWS, [], EXISTING_ROWS, INCOMING_ROWS]],
)
def test_upsert_is_idempotent_and_order_independent(table, deliveries):
    for rows in deliveries:
        merge(table, rows)
    assert_same_rows(table.read().collect(), MERGED_ROWS)


def test_upsert_skips_unaffected_partitions_and_removes_backups(table, tmp_path):
    merge(table, EXISTING_ROWS)
    files_before = list_parquet_files(tmp_path / "shard=1")
    assert merge(table, INCOMING_ROWS) == [0]
    assert list_parquet_files(tmp_path / "shard=1") == files_before
    assert not list_parquet_files(tmp_path / "_backups")


def test_retry_restores_partition_lost_during_merge(table, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "shard=0")
        raise OSError("made-up failure")

    merge(table, EXISTING_ROWS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(PartitionedTable, "replace_partitions", delete_partition_and_fail)
        merge(table, INCOMING_ROWS)
    assert table.read().where(col("shard") == 0).isEmpty()
    merge(table, INCOMING_ROWS)
    assert_same_rows(table.read().collect(), MERGED_ROWS)
