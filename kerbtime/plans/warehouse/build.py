"""Build the warehouse models in dependency order, gating each on its data quality checks."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from kerbtime.operators import checks
from kerbtime.outcomes import FAILED, PASSED, SKIPPED
from kerbtime.plans.warehouse.mart import OtpMart
from kerbtime.plans.warehouse.models import (
    LATEST_TRIP_UPDATES,
    MODEL_LAYERS,
    OTP_MART,
    Model,
)
from kerbtime.plans.warehouse.observations import get_route_observations
from kerbtime.plans.warehouse.route_names import RouteMappingTracker
from kerbtime.session import run_in_parallel, create_literal_df
from kerbtime.sinks.scratch import Scratch, write_table
from kerbtime.sources.tables import (
    is_folder_date_since,
    empty_route_mapping,
    is_snapshot_since,
)

log = logging.getLogger(__name__)


class ModelBuildResult(NamedTuple):
    """Build status of a model. ``row_count`` is None if the model was skipped."""

    model: str
    status: str
    row_count: int | None


def get_mart_path(warehouse: str) -> str:
    """Return the path of the OTP mart in a warehouse directory."""
    return f"{warehouse}/{OTP_MART.name}"


def build_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: str,
    full_refresh: bool = False,
    redo_days: int = 0,
    check_since: date | None = None,
) -> list[ModelBuildResult]:
    """Load the route mapping, then build and validate the models layer by layer.

    Each model is registered as a temp view under its name. The mart is also written to storage:
    unless ``full_refresh`` is set, only new days are added and the last ``redo_days`` are
    recomputed. A failed error-level check skips all downstream models, so bad input never reaches
    the stored mart. Warnings are non-blocking. The results of all checks that ran are written to
    ``check_results``.

    Validating a long history costs far more than adding a month to the mart. ``check_since``
    limits the feed checks and row counts to rows ingested on or after that date, plus every trip
    update that this build aggregates into the mart. Forecasts are deduplicated once and reused for
    both validation and aggregation.
    """
    mapping_tracker = RouteMappingTracker(spark, warehouse)
    route_mapping = mapping_tracker.adopt(
        sources.get("route_id_mapping", empty_route_mapping(spark))
    )
    tables = {**sources, "route_id_mapping": route_mapping}
    mart = OtpMart(get_mart_path(warehouse), tables["stop_times"], route_mapping)
    start_date = None if full_refresh else mart.first_open_day(redo_days)
    tables_to_check = tables | _filter_recent_feeds(tables, check_since, start_date)
    build_results: dict[str, ModelBuildResult] = {}
    report_rows: list[tuple] = []
    scratch = Scratch(spark, "build")

    @cache
    def get_observations() -> DataFrame:
        return scratch.save(
            get_route_observations(tables_to_check["trip_updates"], route_mapping)
        ).rows

    def build_model(model: Model) -> ModelBuildResult:
        if any(
            build_results[upstream.name].status != PASSED for upstream in model.after
        ):
            return ModelBuildResult(model.name, SKIPPED, None)
        if model is OTP_MART:
            mart.store(get_observations(), start_date)
            if start_date is None:
                mapping_tracker.settle()
            view_df = df_to_check = mart.table.read()
        else:
            view_df = model.rows(tables)
            df_to_check = (
                get_observations()
                if model is LATEST_TRIP_UPDATES
                else model.rows(tables_to_check)
            )
        view_df.createOrReplaceTempView(model.name)
        check_results = checks.run_checks(df_to_check, model.checks).collect()
        report_rows.extend([(model.name, *result) for result in check_results])
        return _to_build_result(model, check_results)

    with scratch:
        for layer in MODEL_LAYERS:
            build_results |= {
                result.model: result
                for result in run_in_parallel(spark, build_model, layer)
            }
    report_df = create_literal_df(
        spark, report_rows, f"model string, {checks.RESULT_SCHEMA}"
    )
    write_table(report_df.coalesce(1), f"{warehouse}/check_results")
    return list(build_results.values())


def _filter_recent_feeds(
    tables: Mapping[str, DataFrame], since: date | None, mart_start_date: date | None
) -> dict[str, DataFrame]:
    """Return the feeds that can be validated incrementally, filtered to the rows to check."""
    if since is None:
        return {}
    updates = tables["trip_updates"]
    positions = tables["vehicle_position"]
    recent_feeds = {
        "vehicle_position": positions.where(is_folder_date_since(positions, since))
    }
    if mart_start_date:
        needs_check = is_folder_date_since(updates, since) | is_snapshot_since(
            updates, mart_start_date
        )
        recent_feeds["trip_updates"] = updates.where(needs_check)
    return recent_feeds


def _to_build_result(model: Model, check_results: list[Row]) -> ModelBuildResult:
    for result in check_results:
        if result.status != checks.PASS:
            level = logging.ERROR if result.status == checks.ERROR else logging.WARNING
            log_args = (
                model.name,
                result.check_name,
                result.column_names,
                result.failures,
            )
            log.log(level, "%s: %s(%s) fails %d times", *log_args)
    has_errors = any(result.status == checks.ERROR for result in check_results)
    return ModelBuildResult(
        model.name, FAILED if has_errors else PASSED, check_results[0].rows_checked
    )
