"""Run the models' data-quality checks and find the source rows that fail them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from kerbtime.operators import checks
from kerbtime.operators.joins import union_all
from kerbtime.operators.task_sizes import materialize_if_memory_intensive
from kerbtime.plans.warehouse import models
from kerbtime.plans.warehouse.mart import aggregate_daily_otp
from kerbtime.plans.warehouse.observations import get_route_observations
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import Scratch, write_table
from kerbtime.sources.schemas import FOLDER_COLUMNS

FEED_MODELS = {
    "trip_updates": models.STAGED_TRIP_UPDATES,
    "vehicle_position": models.STAGED_POSITIONS,
}
# Staging-to-source name mapping for checked columns that are renamed in staging.
_SOURCE_COLUMNS = {"feed_at": "feed_timestamp"}


def check_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every check on every model and return the results; unlike a build, nothing is skipped."""
    observations_df = get_route_observations(
        tables["trip_updates"], tables["route_id_mapping"]
    )
    with Scratch(observations_df.sparkSession, "observations") as scratch:
        observations_df = scratch.save(observations_df).rows
        model_outputs = [
            *((model, model.rows(tables)) for model in models.STAGING_MODELS),
            (models.LATEST_TRIP_UPDATES, observations_df),
            (
                models.OTP_MART,
                aggregate_daily_otp(observations_df, tables["stop_times"]),
            ),
        ]
        report = union_all(
            checks.run_checks(df, model.checks).select(
                lit(model.name).alias("model"), "*"
            )
            for model, df in model_outputs
        ).drop("rows_checked")
        return create_literal_df(report.sparkSession, report.collect(), report.schema)


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find keys that fail staging's uniqueness checks; one distinct row means exact duplicates.

    Whole rows are compared and nearly all are distinct, so large feeds are run in small tasks.
    """
    null_timestamp = lit(None).cast("long")
    keyed_tables = {
        name: tables[name].withColumnRenamed("entity_id", "id") for name in FEED_MODELS
    }
    for name, key in (("routes", "route_id"), ("stops", "stop_id")):
        keyed_df = (
            tables[name].withColumnRenamed(key, "id").where(col("id").isNotNull())
        )
        keyed_tables[name] = keyed_df.withColumn("feed_timestamp", null_timestamp)
    duplicates = union_all(
        _find_duplicate_keys(name, df) for name, df in keyed_tables.items()
    )
    return materialize_if_memory_intensive(duplicates, "duplicate-keys")


def find_range_violations(feed_name: str, df: DataFrame) -> DataFrame:
    """Return one row for each feed value outside its accepted range."""
    range_checks = [check for check in FEED_MODELS[feed_name].checks if check.bounds]
    violations = [
        when(check.offends(), _violation_struct(check)) for check in range_checks
    ]
    invalid_df = df.where(checks.violates_any_check(range_checks))
    return invalid_df.select(
        lit(feed_name).alias("table_name"), inline(array_compact(array(*violations)))
    )


def split_incomplete(feed_name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into complete and incomplete rows using staging's not-null checks.

    Incomplete rows keep all their columns, and ``missing`` lists the required ones that are null.
    """
    required_columns = [
        check.columns[0]
        for check in FEED_MODELS[feed_name].checks
        if check.name == "not_null"
    ]
    null_checks = checks.not_null(
        *sorted(_SOURCE_COLUMNS.get(name, name) for name in required_columns)
    )
    is_incomplete = checks.violates_any_check(null_checks)
    missing = concat_ws(
        ",", *(when(check.offends(), check.columns[0]) for check in null_checks)
    )
    return df.where(~is_incomplete), df.where(is_incomplete).withColumn(
        "missing", missing
    )


def quarantine(
    feed_name: str, df: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write a feed's complete and incomplete rows separately and return the incomplete rows.

    The clean table is revalidated after writing because builds depend on it.
    """
    complete_df, incomplete_df = split_incomplete(feed_name, df)
    _, still_incomplete_df = split_incomplete(
        feed_name, write_table(complete_df, clean_path).rows
    )
    if not still_incomplete_df.isEmpty():
        raise RuntimeError(f"{clean_path} does not pass its not-null checks.")
    return write_table(incomplete_df, quarantine_path).rows


def _find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.drop(*FOLDER_COLUMNS).columns).count()
    return (
        row_counts.groupBy(lit(table_name).alias("table_name"), "id", "feed_timestamp")
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .where(col("row_count") > 1)
    )


def _violation_struct(check: checks.Check) -> Column:
    (column_name,) = check.columns
    return struct(
        lit(column_name).alias("column_name"),
        "entity_id",
        "trip_id",
        "feed_timestamp",
        col(column_name).cast("double").alias("value"),
        when(col(column_name) < check.bounds[0], "low").otherwise("high").alias("side"),
    )
