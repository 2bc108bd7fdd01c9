"""Tests for selecting the maximum row per key."""

from kerbtime.operators.latest import get_max_row_per_key
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows
from tests.support.sessions import get_physical_plan

SCHEMA = "time bigint, key string, note string, extra int"
ROWS = [
    (1, "a", "z", 1),
    (2, "a", None, 2),
    (None, "a", "z", 3),
    (5, "b", "X", 4),
    (5, "b", "x", 5),
    (5, "b", None, 6),
    (7, None, "p", 7),
    (7, None, "p", 7),
]


def test_selects_max_row_with_nulls_lowest_and_null_keys_grouped(spark):
    actual = get_max_row_per_key(
        create_literal_df(spark, ROWS, SCHEMA), ["key"], count_as="rows"
    )
    expected = [("a", 2, None, 2, 3), ("b", 5, "x", 5, 3), (None, 7, "p", 7, 2)]
    assert_same_rows(actual.collect(), expected)


def test_orders_by_unselected_leading_columns_and_prunes_trailing_columns(
    spark, tmp_path
):
    create_literal_df(spark, ROWS, SCHEMA).write.parquet(f"{tmp_path}/rows")
    actual = get_max_row_per_key(
        spark.read.parquet(f"{tmp_path}/rows"), ["key"], ["note"]
    )
    assert_same_rows(actual.collect(), [("a", None), ("b", "x"), (None, "p")])
    assert "extra" not in get_physical_plan(actual)
