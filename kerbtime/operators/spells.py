"""Sessionization of time series."""

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from kerbtime.operators.ordered import OrderedGroups


def sessionize(
    series: OrderedGroups, time_col: str, max_gap: int, state_cols: Sequence[str] = ()
) -> OrderedGroups:
    """Add ``spell_start`` (the session's start time) and ``gap`` (time since the previous row).

    A session is a maximal run of consecutive rows at most ``max_gap`` apart with equal values in
    ``state_cols``, compared null-safely. The series must be ordered by ``time_col`` first.
    """
    event_time = col(time_col)
    is_same_session = col("gap") <= max_gap
    for name in state_cols:
        is_same_session &= col("_before")[name].eqNullSafe(col(name))
    new_session_start = when(is_same_session, None).otherwise(event_time)
    return (
        series.lag(_before=(struct(time_col, *state_cols), 1))
        .transform(
            lambda df: df.withColumn("gap", event_time - col("_before")[time_col])
        )
        .over_earlier(_opened=(F.max, new_session_start))
        .transform(
            lambda df: df.withColumn(
                "spell_start", coalesce(new_session_start, "_opened")
            ).drop("_before", "_opened")
        )
    )
