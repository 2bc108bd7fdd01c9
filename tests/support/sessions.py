"""Helpers for inspecting query plans, forcing skew handling and injecting task failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, rand

from kerbtime.operators import ordered

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after a collect, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def tiny_blocks() -> Iterator[None]:
    """Lower the block size so that ordered groups of a few dozen rows are split as skewed."""
    with patch.object(ordered, "BLOCK_ROWS", 20):
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails every task that evaluates a row."""
    return df.repartition(2).where(assert_true(rand() > 2, "made-up failure").isNull())


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)
