"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kerbtime.plain_sql import load_statement
from kerbtime.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_records(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL statement and return its rows as dictionaries."""
    columns, rows = run_sql(load_statement(name), data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named reference SQL."""
    columns, rows = run_sql(load_statement(name), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
