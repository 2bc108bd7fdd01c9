"""Run-level delay models: downstream delay during a run and late-finish risk before departure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, log, struct

from kerbtime.functions.punctuality import is_late
from kerbtime.functions.times import clock_seconds, day_type, local_hour
from kerbtime.operators.regression import EffectsModel
from kerbtime.plans.operations.runs import (
    RUN_KEY,
    order_run_observations,
    build_run_facts,
)
from kerbtime.plans.timetable.entities import deduplicate_trips
from kerbtime.sinks.scratch import keeping_only_result, materialize

# The feed occasionally reports delays of hours. Cap an outlier's influence at this residual size.
MAX_PULL_MINUTES = 10

DELAY_GAIN_MODEL = EffectsModel(
    target="gain",
    categories=[
        ["route_id"],
        ["stop_id"],
        ["stop_id", "target_stop_id"],
        ["day_type", "hour"],
    ],
    numbers=["last_gain", "recent_gain", "gain_at_stop"],
    max_pull=MAX_PULL_MINUTES,
)
LATE_FINISH_MODEL = EffectsModel(
    target="late",
    categories=[["route_id"], ["shape_id"], ["block_id"], ["day_type", "hour"]],
    numbers=["log_calls"],
    logistic=True,
)


def build_lookahead_examples(
    trip_updates: DataFrame, stops_ahead: int = 5
) -> DataFrame:
    """Pair each observation's point-in-time features with the delay ``stops_ahead`` stops later."""
    delay = col("arrival_delay")
    extra_cols = ["feed_timestamp", "route_id", "departure_delay"]
    runs = order_run_observations(trip_updates, *extra_cols).lag(
        known=(struct("stop_id", "stop_sequence", delay, *extra_cols), stops_ahead),
        one_before=(delay, stops_ahead + 1),
        three_before=(delay, stops_ahead + 3),
    )
    known_delay = col("known.arrival_delay")
    gain_features = {
        "last_gain": known_delay - col("one_before"),
        "recent_gain": known_delay - col("three_before"),
        "gain_at_stop": col("known.departure_delay") - known_delay,
    }
    return runs.rows.where(col("known").isNotNull()).select(
        *RUN_KEY,
        "known.stop_id",
        "known.stop_sequence",
        col("stop_id").alias("target_stop_id"),
        known_delay.alias("known_delay"),
        delay.alias("actual_delay"),
        "known.route_id",
        day_type("dt").alias("day_type"),
        local_hour("known.feed_timestamp").alias("hour"),
        (delay - known_delay).alias("gain"),
        *(_dampen_gain(gain).alias(name) for name, gain in gain_features.items()),
    )


@keeping_only_result
def predict_delays(trip_updates: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on the days before ``cutoff``, save the model, and score the remaining examples."""
    examples = materialize(build_lookahead_examples(trip_updates), "delay-cases")
    is_train = col("dt") < cutoff
    DELAY_GAIN_MODEL.train(examples.where(is_train), "dt", model_path)
    return DELAY_GAIN_MODEL.score(
        examples.where(~is_train), model_path, "predicted_gain"
    ).select(
        *RUN_KEY,
        "stop_id",
        "stop_sequence",
        "target_stop_id",
        "known_delay",
        "actual_delay",
        (col("known_delay") + col("predicted_gain")).alias("predicted_delay"),
    )


def finish_cases(
    trip_updates: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Build one example per run of a known trip, with timetable features and a late-finish label."""
    schedule_features = stop_times.groupBy("trip_id").agg(
        log(count("*")).alias("log_calls"),
        floor(avg(clock_seconds("arrival_time")) / 3600).alias("hour"),
    )
    unique_trips = deduplicate_trips(trips, "route_id", "block_id", "shape_id")
    labelled_runs = build_run_facts(trip_updates).select(
        *RUN_KEY,
        is_late("last_delay").cast("int").alias("late"),
        day_type("dt").alias("day_type"),
    )
    return labelled_runs.join(
        unique_trips.join(schedule_features, "trip_id", "left"), "trip_id"
    )


def predict_late_finishes(
    examples: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on the runs before ``cutoff``, save the model, and score the remaining runs."""
    examples = materialize(examples, "finish-cases")
    is_train = col("dt") < cutoff
    LATE_FINISH_MODEL.train(examples.where(is_train), "dt", model_path)
    scored = LATE_FINISH_MODEL.score(
        examples.where(~is_train), model_path, "late_probability"
    )
    return scored.select(
        *RUN_KEY, (col("late") == 1).alias("is_late"), "late_probability"
    )


def _dampen_gain(gain: Column) -> Column:
    """Shrink large gains, which are likely feed errors, towards zero; small gains barely change."""
    return gain / (1 + (gain / MAX_PULL_MINUTES) ** 2)
