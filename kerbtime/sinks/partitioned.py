"""Parquet tables with partition-level reads and overwrites."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if
from pyspark.sql.types import StructType

from kerbtime.operators.sizes import is_small
from kerbtime.session import create_literal_df
from kerbtime.sinks import folders
from kerbtime.sinks.drafts import StagedWrite

MAX_SMALL_WRITE_TASKS = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``partition_by``, with each file sorted by ``cluster_by``.

    Partitions are identified by the value of the first partition column. That is a day, a month
    or a shard number, so partition lists stay short regardless of row count. Set ``is_summary``
    if the partitions stay small at any feed volume, for example one row per route.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    cluster_by: Sequence[Column | str] = ()
    is_summary: bool = False

    @cached_property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    def partitions(self) -> list[str]:
        """Return the existing non-null partition values as strings, in ascending order."""
        values = [name.partition("=")[2] for name in self._stored_folders()]
        return [value for value in values if value != _NULL_PARTITION]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only ``partitions`` without listing the files of any others."""
        if partitions is None:
            paths = [self.path] if folders.exists(self.spark, self.path) else []
        else:
            requested_dirs = {self._folder_name(value) for value in partitions}
            paths = [
                f"{self.path}/{name}"
                for name in self._stored_folders()
                if name in requested_dirs
            ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``; a failure leaves the table unchanged."""
        with StagedWrite(self.spark, self.path) as staged_write:
            self._arranged(df).write.partitionBy(*self.partition_by).parquet(
                staged_write.path
            )
            staged_write.publish()

    @contextmanager
    def drafted_partition(
        self,
        value: object,
        df: DataFrame,
        final_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Iterator[StagedWrite]:
        """Stage one partition and yield the staged write, which the caller may publish.

        ``final_transform`` runs in the write tasks, where Spark counts each row once even if
        tasks are retried.
        """
        partition_col, *subpartition_cols = self.partition_by
        with StagedWrite(
            self.spark, f"{self.path}/{self._folder_name(value)}"
        ) as staged_write:
            sorted_df = self._sorted(
                final_transform(self._spread(df)), subpartition_cols
            )
            sorted_df.drop(partition_col).write.partitionBy(*subpartition_cols).parquet(
                staged_write.path
            )
            yield staged_write

    def replace_partitions(self, df: DataFrame, covering: Collection = ()) -> list:
        """Overwrite the partitions present in ``df`` and return their non-null values.

        Spark commits partitions only after every task has succeeded, so a failed write leaves
        the table unchanged. Partitions in ``covering`` are truncated if ``df`` has no rows for
        them.
        """
        observation = Observation()
        partition_col = col(self.partition_by[0])
        metrics = collect_set(partition_col).alias("filled"), count_if(
            partition_col.isNull()
        ).alias("nulls")
        observed_df = self._spread(df.select(*self.columns)).observe(
            observation, *metrics
        )
        # Sort last, or the writer may not recognise the ordering and will sort again.
        writer = self._sorted(observed_df, self.partition_by).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, partitionBy=list(self.partition_by)
        )
        written_partitions = sorted(observation.get["filled"])
        stale_partitions = set(covering) - {
            *written_partitions,
            *([None] if observation.get["nulls"] else []),
        }
        self._empty({self._folder_name(value) for value in stale_partitions})
        return written_partitions

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self._sorted(self._spread(df.select(*self.columns)), self.partition_by)

    def _sorted(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.select(*self.columns).sortWithinPartitions(
            *partition_cols, *self.cluster_by
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition so a small partition gets one file and a large one is split across tasks.

        The rebalance hint does both, but would leave one task opening every file of a small write.
        """
        if self.is_summary or is_small(df):
            num_tasks = min(
                self.spark.sparkContext.defaultParallelism, MAX_SMALL_WRITE_TASKS
            )
            return df.repartition(num_tasks, *self.partition_by)
        return df.hint("rebalance", *self.partition_by)

    def _empty(self, partition_dirs: Iterable[str]) -> None:
        for name in partition_dirs:
            if folders.exists(self.spark, f"{self.path}/{name}"):
                empty_df = create_literal_df(self.spark, [], self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def _stored_folders(self) -> list[str]:
        return folders.list_child_names(
            self.spark, self.path, f"{self.partition_by[0]}=*"
        )

    def _folder_name(self, value: object) -> str:
        return f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
