"""Tests that salting distributes a hot key's rows without changing join results."""

import pytest

from kerbtime.operators.colocation import SALT_COLUMN, SaltedPartitioning
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, small_blocks, how
):
    keys = ["hot"] * 400 + ["cold", "unlisted", None] * 5
    df = create_literal_df(spark, enumerate(keys), "number int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, value int")
    partitioning = SaltedPartitioning.of(df, "key", ["number"])
    joined = partitioning.join(partitioning.deal(df, "number"), lookup_df, ["key"], how)
    assert joined.where("key = 'hot'").select(SALT_COLUMN).distinct().count() == 4
    actual = joined.select("key", "number", "value")
    assert_same_rows(actual.collect(), df.join(lookup_df, "key", how).collect())
