"""Test that window functions over block-partitioned groups match native Spark windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number

from kerbtime.operators import ordered
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.spells import sessionize
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows

parametrize_block_sizes = pytest.mark.parametrize(
    ("block_rows", "is_split"), [(10**6, False), (30, True)]
)


@pytest.fixture(scope="module")
def series(spark):
    """Return a skewed time series with one hot key, long runs of nulls, and many small groups."""
    rng = random.Random(3)
    times = sorted(rng.sample(range(3000), 900))
    rows = [
        (
            "hot" if rng.random() < 0.7 else f"cold{rng.randrange(60)}",
            time,
            None if 500 < time < 1500 else rng.choice([None, 1, 1, 1, -4, 9]),
        )
        for time in times
    ]
    return create_literal_df(spark, rows, "key string, time bigint, value bigint")


@parametrize_block_sizes
def test_lags_and_running_aggregates(series, block_rows, is_split):
    value = col("value")
    groups = OrderedGroups.of(series, ["key"], ["time"], block_rows)
    result = (
        groups.lag(one=(value, 1), nine=(col("time"), 9))
        .over_earlier(total=(F.sum, value), most=(F.max, value))
        .over_later(least=(F.min, value))
        .numbered("place")
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = series.select(
        "*",
        lag(value).over(window),
        lag("time", 9).over(window),
        F.sum(value).over(preceding_window),
        F.max(value).over(preceding_window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        row_number().over(window) - 1,
    )
    assert groups.is_split == is_split
    assert_same_rows(result.rows.collect(), expected_df.collect())


@parametrize_block_sizes
def test_sessionize(series, block_rows, is_split):
    expected, state_by_key = [], {}
    for key, time, value in sorted(series.collect(), key=lambda row: row.time):
        prev_time, prev_value, session_start = state_by_key.get(key, (None, None, None))
        if prev_time is None or time - prev_time > 12 or prev_value != value:
            session_start = time
        state_by_key[key] = time, value, session_start
        expected.append((key, time, session_start))
    groups = OrderedGroups.of(series, ["key"], ["time"], block_rows)
    result_df = sessionize(groups, "time", 12, ["value"]).rows.select(
        "key", "time", "spell_start"
    )
    assert groups.is_split == is_split
    assert_same_rows(result_df.collect(), expected)


def test_block_size_grows_when_max_cuts_exceeded(series, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 8)
    groups = OrderedGroups.of(series, ["key"], ["time"], block_rows=10)
    row_index = row_number().over(Window.partitionBy("key").orderBy("time")) - 1
    assert groups.is_split
    assert_same_rows(
        groups.numbered("place").rows.collect(), series.select("*", row_index).collect()
    )


def test_handles_empty_input_and_rejects_excessive_lag(series):
    groups = OrderedGroups.of(series.limit(0), ["key"], ["time"])
    assert groups.numbered("place").rows.isEmpty()
    with pytest.raises(ValueError, match="lag"):
        groups.lag(far=(col("value"), 10))
