"""Yearly load of the timetable CSV files."""

import logging
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from kerbtime.outcomes import FAILED, LOADED, SKIPPED
from kerbtime.session import run_in_parallel, create_literal_df
from kerbtime.sinks import folders
from kerbtime.sinks.drafts import StagedWrite
from kerbtime.sources.csv_tables import parse_header_columns, read_header, read_records
from kerbtime.sources.schemas import TABLE_SCHEMAS, TIMETABLE_TABLES, quoted
from kerbtime.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2025
COLUMN_STATS_SCHEMA = (
    "table_name string, column_name string, filled_rows bigint, distinct_values bigint, "
    "greatest_text string, greatest_number double"
)
_CELL_TYPE = "struct<column: string, text: string, number: double>"


class TableLoadResult(NamedTuple):
    """Load status of one file and its table's current row count (None if the table is missing)."""

    table_name: str
    status: str
    table_rows: int | None


def load_table(
    csv_path: str, lake: Tables, name: str, by_header: bool = True
) -> TableLoadResult:
    """Overwrite a table from a CSV file; a missing file, bad record or crash leaves it unchanged.

    Columns are taken from the file's header and may appear in any order. If ``by_header`` is false,
    the header is skipped and the fields must match the table's declared schema by position.
    """
    spark = lake.spark
    if not folders.exists(spark, csv_path):
        log.info("%s: no file at %s, skipped", name, csv_path)
        return TableLoadResult(name, SKIPPED, _count_stored_rows(lake, name))
    header = read_header(spark, csv_path) if by_header else []
    columns = (
        parse_header_columns(header, TABLE_SCHEMAS[name])
        if by_header
        else TABLE_SCHEMAS[name]
    )
    if not columns:
        log.error("%s: %s does not begin with a header, not loaded", name, csv_path)
        return TableLoadResult(name, FAILED, _count_stored_rows(lake, name))

    # Publisher-defined columns can have any name, so use positional names until the write.
    positional_cols = [f"field_{i}" for i in range(len(columns))]
    records = read_records(spark, csv_path, columns, header).toDF(
        *positional_cols, "fault", "fault_column"
    )
    observation = Observation()
    df = (
        records.observe(observation, count("fault").alias("faults"))
        .select(positional_cols)
        .toDF(*columns)
    )
    with StagedWrite(spark, lake.path(name)) as staged:
        df.write.parquet(staged.path)
        if bad_record_count := observation.get["faults"]:
            log.error(
                "%s: %d bad records in %s, not loaded", name, bad_record_count, csv_path
            )
            return TableLoadResult(name, FAILED, _count_stored_rows(lake, name))
        staged.publish()
    result = TableLoadResult(name, LOADED, _count_stored_rows(lake, name))
    log.info("%s: loaded %d rows", name, result.table_rows)
    return result


def load_timetable(
    csv_pattern: str, lake: Tables, year: int = DEFAULT_YEAR, by_header: bool = True
) -> list[TableLoadResult]:
    """Load a year's eight files from a path such as ``archive/{year}/{table}.txt``."""

    def load(name: str) -> TableLoadResult:
        return load_table(
            csv_pattern.format(year=year, table=name), lake, name, by_header
        )

    return run_in_parallel(lake.spark, load, TIMETABLE_TABLES)


def compute_column_stats(lake: Tables, name: str) -> DataFrame:
    """Profile each column of a stored table to help detect swapped or empty columns."""
    df = lake.spark.read.parquet(lake.path(name))

    def to_cell_struct(column: str, dtype: str) -> Column:
        value, null = col(quoted(column)), lit(None)
        text, number = (value, null) if dtype == "string" else (null, value)
        return struct(lit(column), text, number).cast(_CELL_TYPE)

    value = coalesce("text", (col("number") + 0.0).cast("string"))
    # Add a null placeholder per column so that each gets a stats row even if the table is empty.
    placeholders = create_literal_df(
        lake.spark, [(column, None, None) for column in df.columns], _CELL_TYPE
    )
    return (
        df.select(inline(array(*starmap(to_cell_struct, df.dtypes))))
        .union(placeholders)
        .groupBy(lit(name), "column")
        .agg(count(value), count_distinct(value), F.max("text"), F.max("number"))
        .toDF(*StructType.fromDDL(COLUMN_STATS_SCHEMA).names)
    )


def _count_stored_rows(lake: Tables, name: str) -> int | None:
    return lake[name].count() if folders.exists(lake.spark, lake.path(name)) else None
