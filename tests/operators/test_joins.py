"""Tests for skew join handling and size-based broadcasting of lookup tables."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from kerbtime.operators.joins import splittable_join
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.session import create_literal_df, settings
from tests.support.comparison import assert_same_rows
from tests.support.sessions import NO_BROADCAST_CONF, get_physical_plan

AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_plain_join(spark, how):
    left = create_literal_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right = create_literal_df(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    actual = splittable_join(left, right, ["key"], how)
    assert_same_rows(actual.collect(), left.join(right, "key", how).collect())


def test_splits_skewed_partition_when_other_side_is_aggregated(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        key, xxhash64("id").alias("load")
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined = splittable_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_rejects_mismatched_join_key_types(spark):
    int_key_df = spark.range(3).select(col("id").cast("int"))
    with pytest.raises(TypeError, match="id"):
        splittable_join(spark.range(3), int_key_df, ["id"])


@pytest.mark.parametrize(("lookup_rows", "is_broadcast"), [(10, True), (10**8, False)])
def test_broadcasts_only_small_lookup_tables(spark, lookup_rows, is_broadcast):
    with settings(spark, NO_BROADCAST_CONF):
        joined = spark.range(10).join(
            broadcast_if_small(spark.range(lookup_rows)), "id", "left"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
