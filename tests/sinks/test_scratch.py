"""Test materializing intermediate tables in the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kerbtime.sinks.folders import list_child_names
from kerbtime.sinks.scratch import (
    Scratch,
    keeping_only_result,
    materialize,
    get_shared_root,
)
from tests.support.sessions import inject_first_attempt_failure


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(urlparse(root).path in file for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_scratch_collects_metrics_and_removes_only_its_own_dir(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with Scratch(spark, "work", parent=str(tmp_path)) as scratch:
        saved = scratch.save(spark.range(5), total=F.sum("id"))
        assert (saved.row_count, saved.metrics, saved.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "neighbour")]


def test_keeping_only_result_drops_intermediate_tables(spark):
    @keeping_only_result
    def double_ids(df):
        return materialize(df, "working").selectExpr("2 * id AS id")

    dirs_before = set(list_child_names(spark, get_shared_root(spark), "*"))
    assert double_ids(spark.range(3, 4)).collect() == [(6,)]
    assert (
        len(set(list_child_names(spark, get_shared_root(spark), "*")) - dirs_before)
        == 1
    )


def test_retried_task_is_not_double_counted(spark):
    with Scratch(spark, "work") as scratch:
        saved = scratch.save(
            inject_first_attempt_failure(spark.range(5, numPartitions=2)),
            total=F.sum("id"),
        )
        assert (saved.row_count, saved.metrics, saved.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
