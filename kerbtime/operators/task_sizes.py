"""Partition sizing that bounds per-task memory regardless of input size.

Spark sizes partitions by compressed bytes. Feed rows expand about 20x when sorted, so with the
default settings task memory grows with the table until it reaches gigabytes.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import RLock

from pyspark.sql import DataFrame

from kerbtime.operators.sizes import scanned_bytes
from kerbtime.session import settings
from kerbtime.sinks.scratch import keeping_only_result, materialize

FILE_BYTES_PER_TASK = 16 << 20
SHUFFLED_BYTES_PER_TASK = 8 << 20
# Shuffle data can be several times larger than the input files; AQE coalesces small partitions.
FILE_BYTES_PER_PARTITION = 4 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark conf is session-wide, so threads must hold this lock to override and restore it.
_conf_lock = RLock()


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to run with small partitions and retain only its materialized result."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_dfs = [
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ]
        with _small_partition_conf(max(input_dfs, key=scanned_bytes)):
            return keeping_only_result(job)(*args, **kwargs)

    return wrapper


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize with small partitions if the session conf would produce large input partitions."""
    bytes_per_core = (
        scanned_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
    )
    if (
        rows.isStreaming
        or min(bytes_per_core, _get_conf_bytes(rows, _MAX_PARTITION_BYTES_KEY))
        <= FILE_BYTES_PER_TASK
    ):
        return rows
    with _small_partition_conf(rows):
        return materialize(rows, label)


def materialize_if_memory_intensive(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize_if_large``, for tasks that buffer all input, e.g. grouping by every column.

    Input partitions are capped at ``FILE_BYTES_PER_PARTITION``, the same as shuffle partitions.
    """
    spark = rows.sparkSession
    bytes_per_core = scanned_bytes(rows) // spark.sparkContext.defaultParallelism
    if (
        min(bytes_per_core, _get_conf_bytes(rows, _MAX_PARTITION_BYTES_KEY))
        <= FILE_BYTES_PER_PARTITION
    ):
        return rows
    with _small_partition_conf(rows), settings(
        spark, {_MAX_PARTITION_BYTES_KEY: str(FILE_BYTES_PER_PARTITION)}
    ):
        return materialize(rows, label)


@contextmanager
def _small_partition_conf(rows: DataFrame) -> Iterator[None]:
    spark = rows.sparkSession
    min_partitions = scanned_bytes(rows) // FILE_BYTES_PER_PARTITION
    with _conf_lock:
        overrides = {
            _MAX_PARTITION_BYTES_KEY: min(
                _get_conf_bytes(rows, _MAX_PARTITION_BYTES_KEY), FILE_BYTES_PER_TASK
            ),
            _ADVISORY_PARTITION_SIZE_KEY: min(
                _get_conf_bytes(rows, _ADVISORY_PARTITION_SIZE_KEY),
                SHUFFLED_BYTES_PER_TASK,
            ),
            _SHUFFLE_PARTITIONS_KEY: max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), min_partitions
            ),
        }
        with settings(spark, {key: str(value) for key, value in overrides.items()}):
            yield


def _get_conf_bytes(rows: DataFrame, key: str) -> int:
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", rows.sparkSession.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
