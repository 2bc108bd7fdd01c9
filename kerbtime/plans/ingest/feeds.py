"""Monthly ingestion of raw snapshots into the flattened feed tables."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from kerbtime.functions.times import month_label, utc_date
from kerbtime.operators.joins import union_all
from kerbtime.outcomes import FAILED, LOADED, SKIPPED
from kerbtime.session import run_in_parallel, create_literal_df
from kerbtime.sinks import folders
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sources import snapshots
from kerbtime.sources.schemas import (
    FEED_PARTITION_COLUMNS,
    FEED_TABLES,
    FOLDER_COLUMNS,
    to_ddl,
)
from kerbtime.sources.tables import Tables

log = logging.getLogger(__name__)

_INGEST_LOG_SCHEMA = (
    "feed string, month string, status string, file_count bigint, row_count bigint"
)


class MonthIngestResult(NamedTuple):
    """Result of ingesting one month of a feed."""

    feed: str
    month: str
    status: str
    file_count: int = 0
    row_count: int = 0


def months_between(first_month: str, last_month: str) -> list[str]:
    """Return the months from ``first_month`` to ``last_month`` inclusive, all as yyyy-MM."""
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1 for month in (first_month, last_month)
    )
    return [f"{index // 12:04}-{index % 12 + 1:02}" for index in range(start, end + 1)]


def get_feed_table(lake: Tables, feed: str) -> PartitionedTable:
    """Return a flattened feed table, partitioned by landing month and UTC snapshot date.

    This lets a month be overwritten as a unit and a date be found by partition pruning, even for
    late-arriving files. Rows are sorted in landing order, which keeps the predictions for a stop
    visit together so that partial aggregation removes most of them before a shuffle.
    """
    schema = to_ddl(FEED_TABLES[feed] | FEED_PARTITION_COLUMNS)
    sort_cols = [*FOLDER_COLUMNS, "feed_timestamp"]
    return PartitionedTable(
        lake.spark, lake.path(feed), schema, [*FEED_PARTITION_COLUMNS], sort_cols
    )


def overwrite_months(lake: Tables, feed: str, df: DataFrame) -> None:
    """Overwrite the feed table's partition for each landing month present in ``df``."""
    table = get_feed_table(lake, feed)
    df = _with_partition_columns(df)
    for month in table.partitions_of(df):
        with table.drafted_partition(month, df.where(col("month") == month)) as staged:
            staged.publish()


def ingest_month(
    landing: str, lake: Tables, feed: str, month: str
) -> MonthIngestResult:
    """Ingest one month (yyyy-MM) of a feed, overwriting only that month's partition.

    A month with no files is skipped. Any unreadable file fails the whole month and nothing is
    published: the JSON is parsed and written once to staging, then swapped in or discarded.
    """
    files = snapshots.read_month(lake.spark, landing, feed, month)
    file_count = 0 if files is None else folders.count_listed_files(files)
    if not file_count:
        log.info("%s %s: no files, skipped", feed, month)
        return MonthIngestResult(feed, month, SKIPPED)

    observation = Observation()

    def observe_and_filter(df: DataFrame) -> DataFrame:
        flag_cols = {"files": "opens_readable_file", "rows": "is_row"}
        metrics = [
            count_if(flag_col).alias(name) for name, flag_col in flag_cols.items()
        ]
        return df.observe(observation, *metrics).where("is_row")

    flattened = _with_partition_columns(
        snapshots.unnest(snapshots.parse_bodies(files), feed)
    )
    with get_feed_table(lake, feed).drafted_partition(
        month, flattened, observe_and_filter
    ) as staged:
        # Spark lists zero-byte files but returns no rows for them, so they also count as unreadable.
        if unreadable_count := file_count - observation.get["files"]:
            log.error(
                "%s %s: %d of %d files are unreadable",
                feed,
                month,
                unreadable_count,
                file_count,
            )
            return MonthIngestResult(feed, month, FAILED, file_count)
        staged.publish()
    log.info(
        "%s %s: wrote %d rows from %d files",
        feed,
        month,
        observation.get["rows"],
        file_count,
    )
    return MonthIngestResult(feed, month, LOADED, file_count, observation.get["rows"])


def ingest_months(
    landing: str, lake: Tables, feed: str, months: Sequence[str]
) -> list[MonthIngestResult]:
    """Ingest several months of a feed in parallel, including any that are already loaded."""
    return run_in_parallel(
        lake.spark, partial(ingest_month, landing, lake, feed), months
    )


def backfill(
    landing: str, lake: Tables, first_month: str, last_month: str, redo: bool = False
) -> DataFrame:
    """Backfill both feeds month by month, oldest first, and return the result for each month.

    Each result is written to the ingest log after the month's rows are stored, so an interrupted
    run can be resumed. Loaded months are skipped unless ``redo`` is set; all others are retried.
    """
    months = months_between(first_month, last_month)

    def backfill_feed(feed: str) -> DataFrame:
        path = f"{lake.folder}/ingest_ledger/{feed}"
        ingest_log = PartitionedTable(lake.spark, path, _INGEST_LOG_SCHEMA, ["month"])
        loaded_entries = ingest_log.read(months).where(col("status") == LOADED)
        months_to_skip = [] if redo else ingest_log.partitions_of(loaded_entries)
        for month in months:
            if month not in months_to_skip:
                result = ingest_month(landing, lake, feed, month)
                ingest_log.replace_partitions(
                    create_literal_df(lake.spark, [result], _INGEST_LOG_SCHEMA)
                )
        return ingest_log.read(months)

    return union_all(run_in_parallel(lake.spark, backfill_feed, FEED_TABLES))


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"month": month_label("dt"), "feed_date": utc_date("feed_timestamp")}
    )
