"""Maintain deduplicated feed tables that are smaller and faster to read than the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from kerbtime.functions.times import utc_date
from kerbtime.plans.warehouse.observations import (
    VISIT_KEY,
    get_forecasts_with_complete_key,
)
from kerbtime.sinks.merge import upsert_max_by_key
from kerbtime.sinks.partitioned import PartitionedTable
from kerbtime.sources.schemas import (
    FEED_TABLES,
    FOLDER_COLUMNS,
    get_payload_columns,
    to_ddl,
)


def get_forecast_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of latest forecasts per stop visit, partitioned by UTC date.

    All columns are stored because they are needed to break ties.
    """
    payload_types = {
        name: FEED_TABLES["trip_updates"][name]
        for name in get_payload_columns("trip_updates")
    }
    schema = f"{to_ddl(payload_types)}, filed_dt date, hour string, dt date"
    return PartitionedTable(spark, path, schema, ["dt"], cluster_by=["trip_id"])


def upsert_forecasts(table: PartitionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of trip updates. A late-arriving older forecast never replaces a newer one."""
    upsert_max_by_key(table, get_forecasts_with_complete_key(batch_df), VISIT_KEY)


def compact_positions(positions: DataFrame, path: str) -> DataFrame:
    """Write deduplicated positions partitioned by snapshot UTC date and return daily row counts.

    Among rows that differ only in their source partition, the earliest partition's row is kept.
    """
    schema = f"{to_ddl(FEED_TABLES['vehicle_position'])}, feed_date date"
    table = PartitionedTable(
        positions.sparkSession,
        path,
        schema,
        ["feed_date"],
        ["vehicle_id", "feed_timestamp"],
    )
    feed_date = utc_date("feed_timestamp").alias("feed_date")
    deduplicated_df = positions.groupBy(*get_payload_columns("vehicle_position")).agg(
        F.min(struct(*FOLDER_COLUMNS)).alias("folder")
    )
    table.replace_all(deduplicated_df.select("*", "folder.*", feed_date))

    partition_changed = ~col("dt").eqNullSafe(col("feed_date"))
    source_df = positions.select(feed_date, lit(None).cast("boolean").alias("moved"))
    compacted_df = table.read().select("feed_date", partition_changed.alias("moved"))
    return (
        source_df.unionByName(compacted_df)
        .groupBy("feed_date")
        .agg(
            count_if(col("moved").isNull()).alias("rows_before"),
            count("moved").alias("rows_after"),
            count_if("moved").alias("rows_moved"),
        )
    )
