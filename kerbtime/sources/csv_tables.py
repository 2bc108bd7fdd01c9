"""Strict parsing of timetable CSV, from files or from a column of lines.

Fields are parsed as strings and then cast individually, so each record carries its own validation
error: ``fault`` is 'field_count', 'bad_number' or null, and ``fault_column`` names the first
invalid numeric column. Empty fields become null; all other text is preserved exactly.
"""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_count,
    regexp_replace,
)

from kerbtime.sources.schemas import TIMETABLE_TABLES, to_ddl, quoted

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"

_CSV_OPTIONS = {"quote": '"', "escape": '"'}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?'
# A cast alone would also accept 'NaN', 'Infinity' and '1d'.
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw fields of a CSV file's first line, or an empty list if the file is empty."""
    first_row = spark.read.text(path, recursiveFileLookup=True).first()
    return (
        next(csv.reader([first_row.value.removeprefix("\ufeff")])) if first_row else []
    )


def parse_header_columns(
    header: Sequence[str], known_columns: Mapping[str, str]
) -> dict[str, str] | None:
    """Map the header's column names to their known types, defaulting to string.

    Return None if the header is invalid: it has no known column, or a blank or duplicate name.
    """
    names = [
        name.lower() if name.lower() in known_columns else name
        for name in map(str.strip, header)
    ]
    distinct_names = {name.lower() for name in names if name}
    if len(distinct_names) < len(names) or distinct_names.isdisjoint(known_columns):
        return None
    return {name: known_columns.get(name, "string") for name in names}


def read_records(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    header: Sequence[str] = (),
) -> DataFrame:
    """Read typed records from a CSV file or a directory of part files, each with a header line.

    Fields map to ``columns`` by position. If the ``header`` they were parsed from is given, the
    read fails on any part file with a different header.
    """
    reader = spark.read.options(**_CSV_OPTIONS, header=True, recursiveFileLookup=True)
    raw_df = (
        reader.options(columnNameOfCorruptRecord="_miscounted", columnPruning=False)
        .schema(to_ddl(dict.fromkeys([*(header or columns), "_miscounted"], "string")))
        .csv(path, enforceSchema=not header)
        .toDF(*columns, "_miscounted")
    )
    return raw_df.selectExpr(*_build_cast_exprs(columns, "_miscounted IS NOT NULL"))


def write_records(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV part files that ``read_records`` can read back."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, header=True, **_CSV_OPTIONS, **whitespace_options)


def parse_archived_records(static_files: DataFrame, table: str) -> DataFrame:
    """Parse a table's archived lines into typed records with provenance and ``field_count``."""
    columns = TIMETABLE_TABLES[table]
    provenance_cols = ["archive_year", "file_name", "line_no"]
    unquoted_text = regexp_replace("line_text", _QUOTED_FIELD_PATTERN, "")
    parsed = from_csv(
        "line_text", to_ddl(dict.fromkeys(columns, "string")), _CSV_OPTIONS
    )
    # The generator blocks predicate pushdown, which would parse the line again for later filters.
    raw_df = static_files.where(
        (col("file_name") == f"{table}.txt") & (col("line_no") != 1)
    ).select(
        *provenance_cols,
        (regexp_count(unquoted_text, lit(",")) + 1).alias("field_count"),
        inline(array(parsed)),
    )
    count_mismatch_expr = f"field_count != {len(columns)}"
    return raw_df.selectExpr(
        *provenance_cols,
        "field_count",
        *_build_cast_exprs(columns, count_mismatch_expr),
    )


def read_archived_table(static_files: DataFrame, table: str, year: int) -> DataFrame:
    """Read one year's table, dropping rows with a wrong field count and nulling invalid numbers."""
    records_df = parse_archived_records(
        static_files.where(col("archive_year") == year), table
    )
    return records_df.where(~col("fault").eqNullSafe(FIELD_COUNT)).select(
        *TIMETABLE_TABLES[table]
    )


def _build_cast_exprs(
    columns: Mapping[str, str], count_mismatch_expr: str
) -> list[str]:
    """Build SQL expressions that cast each field, followed by ``fault`` and ``fault_column``."""
    numeric_casts = {
        name: f"if({name} RLIKE r'{_DECIMAL_PATTERN}', try_cast({name} AS {data_type}), NULL)"
        for name, data_type in columns.items()
        if data_type != "string"
    }
    invalid_col_exprs = [
        f"if({name} IS NOT NULL AND {cast_expr} IS NULL, '{name}', NULL)"
        for name, cast_expr in numeric_casts.items()
    ]
    first_invalid_col = f"coalesce({', '.join([*invalid_col_exprs, 'string(NULL)'])})"
    return [
        *(
            f"{numeric_casts.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        ),
        f"CASE WHEN {count_mismatch_expr} THEN '{FIELD_COUNT}' "
        f"WHEN {first_invalid_col} IS NOT NULL THEN '{BAD_NUMBER}' END AS fault",
        f"if({count_mismatch_expr}, NULL, {first_invalid_col}) AS fault_column",
    ]
