"""Validate the timetable's foreign keys, unique keys and times, which the mart's join relies on."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from kerbtime.functions.times import clock_seconds
from kerbtime.operators.joins import splittable_join, union_all
from kerbtime.operators.ordered import OrderedGroups


def find_integrity_violations(timetable: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each ``rule`` and each ``trip_id`` that violates it."""
    has_trip_id = col("trip_id").isNotNull()
    trips = timetable["trips"].where(has_trip_id)
    calls = timetable["stop_times"].where(has_trip_id)
    services = union_all(
        timetable[name].select("service_id") for name in ("calendar", "calendar_dates")
    )
    trips_with_shape = trips.where(col("shape_id").isNotNull())
    orphans_by_rule = {
        "unknown_route": _find_orphan_rows(trips, "route_id", timetable["routes"]),
        "unknown_service": _find_orphan_rows(trips, "service_id", services),
        "unknown_shape": _find_orphan_rows(
            trips_with_shape, "shape_id", timetable["shapes"]
        ),
        "unknown_stop": _find_orphan_rows(calls, "stop_id", timetable["stops"]),
    }
    fk_violations = [
        df.select(lit(rule).alias("rule"), "trip_id")
        for rule, df in orphans_by_rule.items()
    ]
    return union_all(
        [
            *fk_violations,
            _find_trip_violations(trips, calls),
            _find_sequence_violations(calls),
        ]
    ).distinct()


def _find_orphan_rows(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    return splittable_join(df, parent_df.select(key).distinct(), [key], "left_anti")


def _find_trip_violations(trips: DataFrame, calls: DataFrame) -> DataFrame:
    is_malformed = _is_malformed_time("arrival_time") | _is_malformed_time(
        "departure_time"
    )
    trips_and_calls = trips.select("trip_id").unionByName(
        calls.select("trip_id", is_malformed.eqNullSafe(True).alias("malformed")),
        allowMissingColumns=True,
    )
    per_trip = trips_and_calls.groupBy("trip_id").agg(
        count_if(col("malformed").isNull()).alias("listings"),
        count("malformed").alias("calls"),
        bool_or("malformed").alias("malformed"),
    )
    return _explode_violations(
        per_trip,
        repeated_trip=col("listings") > 1,
        unknown_trip=col("listings") == 0,
        no_calls=col("calls") == 0,
        bad_time=col("malformed"),
    )


def _find_sequence_violations(calls: DataFrame) -> DataFrame:
    arrival = clock_seconds("arrival_time")
    per_sequence = (
        calls.where(col("stop_sequence").isNotNull())
        .groupBy("trip_id", "stop_sequence")
        .agg(
            count("*").alias("uses"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
    )
    ordered_calls = OrderedGroups.of(per_sequence, ["trip_id"], ["stop_sequence"])
    return _explode_violations(
        ordered_calls.over_earlier(reached=(F.max, col("last"))).rows,
        repeated_sequence=col("uses") > 1,
        time_goes_back=col("first") < col("reached"),
    )


def _is_malformed_time(column_name: str) -> Column:
    return (col(column_name) != "") & clock_seconds(column_name).isNull()


def _explode_violations(df: DataFrame, **rules: Column) -> DataFrame:
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return df.select(explode(violations).alias("rule"), "trip_id").where(
        col("rule").isNotNull()
    )
