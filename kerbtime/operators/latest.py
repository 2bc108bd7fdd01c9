"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from kerbtime.operators.task_sizes import materialize_if_large


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the keys and the given columns (default: all) of the maximum row for each key.

    Rows are compared column by column in schema order, with nulls lowest; null keys are grouped
    together. If the first compared column is a timestamp, this selects the latest row and breaks
    ties deterministically. Columns after the last requested one cannot affect the result, so they
    are never read. ``count_as`` names an optional extra column holding the row count per key.

    This uses an aggregation rather than a window: each task partially aggregates before the
    shuffle, so a hot key costs one row per task. The aggregation is sort-based, which is why a
    large input is aggregated eagerly, in small tasks, into a scratch table.
    """
    sort_cols = [name for name in df.columns if name not in keys]
    output_cols = sort_cols if columns is None else list(columns)
    sort_cols = sort_cols[: max(map(sort_cols.index, output_cols)) + 1]
    count_cols = [count_as] if count_as else []
    aggregated_df = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(sort_cols)})) AS greatest"),
        *(count("*").alias(name) for name in count_cols),
    )
    deduplicated_df = aggregated_df.selectExpr(
        *keys, *(f"greatest.{name}" for name in output_cols), *count_cols
    )
    return materialize_if_large(deduplicated_df, "greatest")
