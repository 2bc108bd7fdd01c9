"""Declarative data quality checks, evaluated together in a single table scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbtime.operators.joins import union_all

ERROR = "error"
WARN = "warn"
PASS = "pass"

RESULT_SCHEMA = (
    "check_name string, column_names string, severity string, failures bigint, "
    "rows_checked bigint, status string"
)


@dataclass(frozen=True)
class Check:
    """A data quality rule. Failures block the build at ERROR and are only reported at WARN."""

    name: str
    columns: tuple[str, ...]
    severity: str
    bounds: tuple[float, float] | None = None

    @property
    def is_on_keys(self) -> bool:
        """Whether the check counts duplicate keys rather than invalid rows."""
        return self.name in ("unique", "unique_combination")

    @property
    def offence(self) -> str:
        """The SQL failure predicate, evaluated per row or per key with row count ``_rows``."""
        column = f"`{self.columns[0]}`"
        if self.bounds:
            return f"{column} NOT BETWEEN {self.bounds[0]} AND {self.bounds[1]}"
        return {
            "not_null": f"{column} IS NULL",
            "unique": f"_rows > 1 AND {column} IS NOT NULL",
            "unique_combination": "_rows > 1",
        }[self.name]

    def offends(self) -> Column:
        """Return a predicate matching rows that violate this not-null or range check."""
        return expr(self.offence)


def not_null(*columns: str, severity: str = ERROR) -> list[Check]:
    """Build one check per column that counts its null values."""
    return [Check("not_null", (column,), severity) for column in columns]


def accepted_range(
    column: str, bounds: tuple[float, float], severity: str = ERROR
) -> Check:
    """Build a check that counts rows outside the inclusive bounds; null passes and NaN fails."""
    return Check("accepted_range", (column,), severity, bounds)


def unique(column: str, severity: str = ERROR) -> Check:
    """Build a check that counts the non-null values occurring more than once."""
    return Check("unique", (column,), severity)


def unique_combination(*columns: str, severity: str = ERROR) -> Check:
    """Build a check that counts duplicated composite keys, treating nulls as equal."""
    return Check("unique_combination", columns, severity)


def violates_any_check(checks: Sequence[Check]) -> Column:
    """Return a predicate matching rows that violate any of the given not-null or range checks."""
    return expr(" OR ".join(check.offence for check in checks))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per check, with status 'pass' or the check's severity.

    Row-level checks share a scan with the first uniqueness check, so most models are read once.
    """
    row_checks = [check for check in checks if not check.is_on_keys]
    first_key_check, *other_key_checks = [
        check for check in checks if check.is_on_keys
    ] or [None]
    result_dfs = [
        _count_failures(df, row_checks, first_key_check),
        *(_count_failures(df, [], check) for check in other_key_checks),
    ]
    return union_all(result_dfs).selectExpr(
        "*", f"if(failures = 0, '{PASS}', severity) AS status"
    )


def _count_failures(
    df: DataFrame, row_checks: Sequence[Check], key_check: Check | None
) -> DataFrame:
    checks_by_alias = {
        f"_offences_{index}": check for index, check in enumerate(row_checks)
    }
    counts_df = df.groupBy(*(key_check.columns if key_check else ())).agg(
        expr("count(*) AS _rows"),
        *(
            expr(f"count_if({check.offence}) AS {alias}")
            for alias, check in checks_by_alias.items()
        ),
    )
    result_exprs = [
        _build_result_expr(check, f"sum({alias})")
        for alias, check in checks_by_alias.items()
    ]
    if key_check:
        result_exprs.append(
            _build_result_expr(key_check, f"count_if({key_check.offence})")
        )
    summary_df = counts_df.selectExpr(
        f"array({', '.join(result_exprs)}) AS results", "sum(_rows) AS _rows"
    )
    return summary_df.selectExpr("inline(results)", "zeroifnull(_rows) AS rows_checked")


def _build_result_expr(check: Check, failures_expr: str) -> str:
    return (
        f"struct('{check.name}' AS check_name, '{','.join(check.columns)}' AS column_names, "
        f"'{check.severity}' AS severity, zeroifnull({failures_expr}) AS failures)"
    )
