"""As-of and band joins on time.

Both joins split time into buckets and add the bucket to the join keys. This spreads a skewed key
across its buckets, and each row is only compared with rows in the same bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, floor, last, sequence, struct

from kerbtime.operators.joins import splittable_join


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[Column, Column],
    tolerance: int,
    *,
    forward: bool = False,
    per: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, within ``tolerance``.

    With ``forward``, match the earliest right row at or after its time instead. With ``per``,
    return one match for each value of those right columns. Right rows must be unique by ``keys``,
    ``per`` and time, which must be an integer.

    The distinct left times are unioned with the right rows, sorted within each bucket and forward
    filled. This avoids generating candidate pairs and limits a bucket to a few rows per time unit.
    """
    left_time, right_time = (-time if forward else time for time in time_cols)
    bucket_width = tolerance + 1
    event_time = col("_time")
    timed_left_df = left.withColumn("_time", left_time.cast("long"))
    probes_df = (
        timed_left_df.select(
            *keys, event_time, floor(event_time / bucket_width).alias("_slot")
        )
        .dropna()
        .distinct()
    )
    candidates_df = right.select(
        *keys,
        *per,
        right_time.cast("long").alias("_time"),
        struct(right_time.alias("_time"), *right.drop(*keys).columns).alias("_offer"),
        _explode_time_buckets(right_time, right_time + tolerance, bucket_width).alias(
            "_slot"
        ),
    )
    if per:
        groups_df = candidates_df.select(*keys, "_slot", *per).distinct()
        probes_df = splittable_join(probes_df, groups_df, [*keys, "_slot"])

    is_probe = col("_offer").isNull()
    fill_window = (
        Window.partitionBy(*keys, *per, "_slot")
        .orderBy(event_time, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_df = (
        candidates_df.unionByName(probes_df, allowMissingColumns=True)
        .withColumn("_match", last("_offer", ignorenulls=True).over(fill_window))
        .where(is_probe & (event_time - col("_match._time") <= tolerance))
        .select(*keys, event_time, col("_match").dropFields("_time").alias("_match"))
    )
    return splittable_join(timed_left_df, matches_df, [*keys, "_time"], how).select(
        *left.columns, "_match.*"
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[Column, Column],
    tolerance: int,
) -> DataFrame:
    """Join rows with equal keys whose times differ by at most ``tolerance`` in either direction."""
    left_time, right_time = time_cols
    bucket_width = 2 * tolerance + 1
    lower_bound = left_time - tolerance
    upper_bound = left_time + tolerance
    return splittable_join(
        left.withColumn(
            "_slot", _explode_time_buckets(lower_bound, upper_bound, bucket_width)
        ),
        right.withColumn("_slot", floor(right_time / bucket_width)),
        [*keys, "_slot"],
        condition=right_time.between(lower_bound, upper_bound),
    ).drop("_slot")


def _explode_time_buckets(start: Column, end: Column, bucket_width: int) -> Column:
    """Emit one row per bucket the range overlaps: at most two, as it is no wider than a bucket."""
    return explode(sequence(floor(start / bucket_width), floor(end / bucket_width)))
