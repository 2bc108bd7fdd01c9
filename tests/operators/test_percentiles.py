"""Test histogram-based percentiles against a sort-based reference implementation."""

import math
from collections import Counter

from kerbtime.operators.percentiles import percentile, with_cumulative_counts
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows

PERCENTS = (1, 10, 50, 85, 100)
GROUPS = {
    "many": [*range(-5, 15), 3, 3, 3, None],
    "one": [7],
    "none": [None],
    None: [1, 2],
}


def test_percentiles_ignore_nulls(spark):
    def compute_percentile(values, percent):
        non_null = sorted(value for value in values if value is not None)
        return (
            non_null[math.ceil(len(non_null) * percent / 100) - 1] if non_null else None
        )

    bins = [
        (key, *value_count)
        for key, values in GROUPS.items()
        for value_count in Counter(values).items()
    ]
    histogram_df = create_literal_df(
        spark, bins, "key string, value bigint, times bigint"
    )
    result_df = (
        with_cumulative_counts(histogram_df, ["key"], "value", "times")
        .groupBy("key")
        .agg(*(percentile("value", percent) for percent in PERCENTS))
    )
    expected = [
        (key, *(compute_percentile(values, p) for p in PERCENTS))
        for key, values in GROUPS.items()
    ]
    assert_same_rows(result_df.collect(), expected)
