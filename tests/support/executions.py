"""Capture query plans and task metrics for a block of code from a temporary Spark event log."""

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from kerbtime.session import settings


@dataclass
class ExecutionMetrics:
    """Physical plan text per query, rows read per task, and scan and shuffle totals."""

    plans: list[str] = field(default_factory=list)
    task_rows: list[int] = field(default_factory=list)
    scanned_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0

    def partition_filters(self, table: str) -> list[str]:
        """Return the partition filters for each scan of the given table."""
        pattern = (
            rf"FileScan .*/{table}\.parquet\], PartitionFilters: \[(.*?)\], Pushed"
        )
        return re.findall(pattern, "\n".join(self.plans))


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for the block; the yielded object is only populated on exit."""
    metrics = ExecutionMetrics()
    explain_conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with tempfile.TemporaryDirectory() as log_dir:
        with settings(spark, explain_conf), _capture_event_log(spark, Path(log_dir)):
            yield metrics
        (log_file,) = Path(log_dir).glob("events*")
        events = [json.loads(line) for line in log_file.read_bytes().splitlines()]
    for event in events:
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        elif shuffle_write := event.get("Task Metrics", {}).get(
            "Shuffle Write Metrics"
        ):
            metrics.shuffled_rows += shuffle_write["Shuffle Records Written"]
            metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
            input_rows = event["Task Metrics"]["Input Metrics"]["Records Read"]
            shuffle_read_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.scanned_rows += input_rows
            metrics.task_rows.append(input_rows + shuffle_read_rows)


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
