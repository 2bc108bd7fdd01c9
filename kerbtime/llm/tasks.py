"""Helpers for running NumPy code on bounded-size chunks of Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from kerbtime.llm.arrays import lengths_to_offsets, iter_chunk_slices
from kerbtime.session import settings
from kerbtime.sinks import folders
from kerbtime.sinks.scratch import new_scratch_path, get_shared_root

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Fixed per-row overhead, so that chunks of empty texts are also bounded in size.
ROW_BYTES = 256

Columns = Mapping[str, Any]


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name, get_shared_root(spark))}.zip"
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(folders.to_uri(spark, path))


def low_footprint_execution(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small Arrow batches and delete shuffle files when each query ends."""
    conf_overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return settings(spark, conf_overrides)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``size`` bytes of text."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in iter_chunk_slices(lengths_to_offsets(row_sizes), size):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it yields column mappings matching ``schema``."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), output_schema)

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows; its output may have any number of rows."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk, with one array per input column."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): array for i, array in enumerate(arrays)})
        results = [
            pa.array(func(*chunk.columns), arrow_type)
            for chunk in split_batches([batch])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, result_type)
