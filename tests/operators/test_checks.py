"""Tests that each data quality check detects the injected violations with no false positives."""

import math

from kerbtime.operators import checks
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.sessions import get_physical_plan

SCHEMA = "id string, time bigint, speed double"
ROWS = [
    ("a", 1, 0.0),
    ("a", 2, 120.0),
    ("a", 2, 120.1),
    ("A", 2, -1.0),
    (None, 3, None),
    (None, 3, math.nan),
    ("", 4, 5.0),
]
CHECKS = [
    *checks.not_null("id", "time"),
    checks.accepted_range("speed", (0, 120), checks.WARN),
    checks.unique("id"),
    checks.unique_combination("id", "time", severity=checks.WARN),
]


def test_reports_failure_counts_and_statuses(spark):
    assert_same_rows(
        checks.run_checks(create_literal_df(spark, ROWS, SCHEMA), CHECKS).collect(),
        [
            ("not_null", "id", "error", 2, 7, "error"),
            ("not_null", "time", "error", 0, 7, "pass"),
            ("accepted_range", "speed", "warn", 3, 7, "warn"),
            ("unique", "id", "error", 1, 7, "error"),
            ("unique_combination", "id,time", "warn", 2, 7, "warn"),
        ],
    )


def test_empty_table_passes_all_checks(spark):
    results = checks.run_checks(create_literal_df(spark, [], SCHEMA), CHECKS).collect()
    assert [(row.failures, row.rows_checked, row.status) for row in results] == [
        (0, 0, "pass")
    ] * 5


def test_row_checks_and_uniqueness_check_share_one_scan(spark, tmp_path):
    create_literal_df(spark, ROWS, SCHEMA).write.parquet(f"{tmp_path}/rows")
    results = checks.run_checks(spark.read.parquet(f"{tmp_path}/rows"), CHECKS[:4])
    assert get_physical_plan(results).count("FileScan") == 1
