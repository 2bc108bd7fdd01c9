"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of a loop, and tells the optimizer its
true size, so that it is broadcast only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kerbtime.session import is_local
from kerbtime.sinks import folders

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


class Written(NamedTuple):
    """A table as read back from storage, with the figures taken while it was written."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]


def get_shared_root(spark: SparkSession) -> str:
    """The shared working folder; only a single-machine session may do without the setting."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not is_local(context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kerbtime-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A path that nothing has used yet, by default in the shared working folder."""
    return f"{parent or _temporary_root.get() or get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, **metrics: Column) -> Written:
    """Store rows as the whole table at ``path``, counting and measuring them on the way."""
    observation = Observation()
    figures = [value.alias(name) for name, value in metrics.items()]
    observed = rows.observe(observation, count("*").alias("row_count"), *figures)
    observed.write.mode("overwrite").parquet(path)
    measured = observation.get
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Written(stored, measured.pop("row_count"), measured)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, for a result that reads them several times or outlives its inputs."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label)).rows


class Scratch:
    """A fresh folder of working tables, removed when its ``with`` block ends without an error."""

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self.folder = new_scratch_path(spark, label, parent)

    def save(self, rows: DataFrame, **metrics: Column) -> Written:
        """Store one more working table."""
        return write_table(
            rows, new_scratch_path(self._spark, "table", self.folder), **metrics
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            _delete_scratch_dir(self._spark, self.folder)


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[None]:
    """Put all working tables that a block makes in one fresh folder, and remove that after it."""
    folder = new_scratch_path(spark, label)
    outer = _temporary_root.set(folder)
    try:
        yield
    finally:
        _temporary_root.reset(outer)
        _delete_scratch_dir(spark, folder)


def keeping_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of DataFrames store its result and nothing else."""

    @wraps(job)
    def tidily(*arguments, **options) -> DataFrame:
        given = (*arguments, *options.values())
        spark = next(rows.sparkSession for rows in given if isinstance(rows, DataFrame))
        folder = new_scratch_path(spark, job.__name__)
        with temporary_tables(spark, f"{job.__name__}-work"):
            return write_table(job(*arguments, **options), folder).rows

    return tidily


def _delete_scratch_dir(spark: SparkSession, folder: str) -> None:
    file_system, location = folders.resolve_hadoop_path(spark, folder)
    file_system.delete(location, True)
