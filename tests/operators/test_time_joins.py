"""Test as-of and band joins against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import col

from kerbtime.operators.time_joins import asof_join, band_join
from kerbtime.session import create_literal_df, settings
from tests.support.comparison import assert_same_rows
from tests.support.sessions import NO_BROADCAST_CONF, get_physical_plan

TOLERANCE = 7

_rng = random.Random(5)
LEFT = [
    (_rng.choice(["a", "a", "b", None]), _rng.randrange(-60, 60)) for _ in range(150)
]
RIGHT_ROWS = sorted({(_rng.choice("aac"), _rng.randrange(-60, 60)) for _ in range(50)})


def times():
    return col("asked"), col("told")


@pytest.fixture
def sides(spark):
    return (
        create_literal_df(spark, [*LEFT, ("a", None)], "key string, asked bigint"),
        create_literal_df(spark, [*RIGHT_ROWS, (None, 0)], "key string, told bigint"),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(sides, forward):
    def find_match(left_key, left_ts):
        ts_by_gap = {
            right_ts - left_ts if forward else left_ts - right_ts: right_ts
            for right_key, right_ts in RIGHT_ROWS
            if right_key == left_key
        }
        return next(
            (ts_by_gap[gap] for gap in range(TOLERANCE + 1) if gap in ts_by_gap), None
        )

    result_df = asof_join(*sides, ["key"], times(), TOLERANCE, forward=forward)
    assert_same_rows(
        result_df.collect(),
        [*((*row, find_match(*row)) for row in LEFT), ("a", None, None)],
    )


def test_asof_join_returns_one_match_per_group(spark):
    left_df = create_literal_df(spark, [("a", 10)], "key string, asked bigint")
    right_rows = [
        ("a", "x", 4),
        ("a", "x", 9),
        ("a", "y", 3),
        ("a", "y", 11),
        ("a", "z", 2),
    ]
    right_df = create_literal_df(
        spark, right_rows, "key string, kind string, told bigint"
    )
    result_df = asof_join(
        left_df, right_df, ["key"], times(), TOLERANCE, per=["kind"], how="inner"
    )
    assert_same_rows(result_df.collect(), [("a", 10, "x", 9), ("a", 10, "y", 3)])


def test_asof_join_uses_equi_join_without_residual_condition(sides):
    with settings(sides[0].sparkSession, NO_BROADCAST_CONF):
        plan = get_physical_plan(asof_join(*sides, ["key"], times(), TOLERANCE))
    (join_node,) = [line for line in plan.splitlines() if "Join" in line]
    assert "_time" in join_node and join_node.endswith("LeftOuter")


def test_band_join(sides):
    expected = [
        (left_key, left_ts, right_ts)
        for left_key, left_ts in LEFT
        for right_key, right_ts in RIGHT_ROWS
        if left_key == right_key and abs(left_ts - right_ts) <= TOLERANCE
    ]
    assert_same_rows(band_join(*sides, ["key"], times(), TOLERANCE).collect(), expected)
