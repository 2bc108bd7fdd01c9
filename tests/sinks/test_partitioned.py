"""Test full-table and partition-level overwrites."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from kerbtime.operators import sizes
from kerbtime.session import create_literal_df, settings
from kerbtime.sinks import folders
from kerbtime.sinks.catalog import register_external_table
from kerbtime.sinks.partitioned import PartitionedTable
from tests.support.comparison import assert_same_rows
from tests.support.rows import october, list_parquet_files
from tests.support.sessions import inject_task_failure

SCHEMA = "dt date, name string"
INITIAL_ROWS = [(october(1), "b"), (october(1), "a"), (october(2), "c"), (None, "d")]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["dt"], ["name"]
    )
    partitioned_table.replace_all(create_literal_df(spark, INITIAL_ROWS, SCHEMA))
    return partitioned_table


def test_writes_sorted_partitions_and_reads_them_back(table, tmp_path):
    (file,) = list_parquet_files(tmp_path / "table" / "dt=2025-10-01")
    assert pq.ParquetFile(file).read()["name"].to_pylist() == ["a", "b"]
    assert table.partitions() == ["2025-10-01", "2025-10-02"]
    assert_same_rows(table.read().collect(), INITIAL_ROWS)
    assert_same_rows(
        table.read([october(2), october(9), None]).collect(), INITIAL_ROWS[2:]
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = PartitionedTable(spark, str(tmp_path / "absent"), SCHEMA, ["dt"])
    assert (missing_table.partitions(), missing_table.read().columns) == (
        [],
        ["dt", "name"],
    )
    assert missing_table.read().isEmpty()


def test_partition_overwrite_leaves_other_partitions_untouched(spark, table, tmp_path):
    files_before = list_parquet_files(tmp_path / "table" / "dt=2025-10-01")
    new_rows = [(october(2), "x"), (october(3), "y")]
    assert table.replace_partitions(create_literal_df(spark, new_rows, SCHEMA)) == [
        october(2),
        october(3),
    ]
    assert list_parquet_files(tmp_path / "table" / "dt=2025-10-01") == files_before
    assert_same_rows(
        table.read().collect(), [*INITIAL_ROWS[:2], INITIAL_ROWS[3], *new_rows]
    )


def test_empty_input_clears_only_covered_partitions(spark, table):
    table.replace_partitions(
        create_literal_df(spark, [], SCHEMA), covering=[october(1), october(9)]
    )
    assert_same_rows(table.read().collect(), INITIAL_ROWS[2:])


def test_overwrite_can_read_from_target_table(table):
    table.replace_all(table.read().where("name = 'c'"))
    assert table.partitions() == ["2025-10-02"]
    assert_same_rows(table.read().collect(), INITIAL_ROWS[2:3])


@pytest.mark.parametrize("write", ["replace_all", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    with pytest.raises(PySparkException, match="made-up failure"):
        getattr(table, write)(
            inject_task_failure(create_literal_df(spark, [(october(1), "x")], SCHEMA))
        )
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


def test_failed_swap_rolls_back_to_previous_table(spark, table, monkeypatch):
    original_rename = folders.rename

    def fail_on_staging_rename(spark, path, new_path):
        if "_draft" in path:
            raise OSError("made-up failure")
        original_rename(spark, path, new_path)

    monkeypatch.setattr(folders, "rename", fail_on_staging_rename)
    with pytest.raises(OSError, match="made-up failure"):
        table.replace_all(create_literal_df(spark, [(october(1), "x")], SCHEMA))
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


def test_full_overwrite_keeps_backup_of_previous_table(spark, table, tmp_path):
    table.replace_all(create_literal_df(spark, [], SCHEMA))
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert table.read().isEmpty() and spark.read.parquet(
        str(backup_dir)
    ).count() == len(INITIAL_ROWS)


def test_large_partition_is_written_by_multiple_tasks(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_BYTES", 1000)
    columns = lit(october(5)).alias("dt"), md5(col("id").cast("string")).alias("name")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.replace_partitions(
            spark.range(0, 20_000, numPartitions=4).select(*columns)
        )
    assert len(list_parquet_files(tmp_path / "table" / "dt=2025-10-05")) > 1


def test_reregistering_discovers_new_partitions_and_drop_keeps_files(spark, table):
    register_external_table("days", table)
    table.replace_partitions(create_literal_df(spark, [(october(3), "e")], SCHEMA))
    assert spark.table("days").count() == 4
    register_external_table("days", table)
    assert spark.table("days").count() == 5
    spark.sql("DROP TABLE days")
    assert table.read().count() == 5


def test_register_refuses_to_drop_managed_table(spark, table):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        register_external_table("precious", table)
    assert spark.table("precious").count() == 3
