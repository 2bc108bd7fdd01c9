"""Expand the service calendar and aggregate scheduled trips, kilometres and departures."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    dayofmonth,
    explode,
    lit,
    month,
    sequence,
    try_to_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from kerbtime.functions.geo import great_circle_metres
from kerbtime.functions.times import clock_seconds, service_date
from kerbtime.operators.joins import splittable_join
from kerbtime.plans.timetable.entities import (
    exclude_last_calls,
    deduplicate_calls,
    order_shape_points,
    allows_pickup,
    deduplicate_trips,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
# GTFS exception_type codes in calendar_dates.
SERVICE_ADDED, SERVICE_REMOVED = 1, 2


def get_active_services(
    calendar: DataFrame, calendar_dates: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the active (``service_id``, ``service_date``) pairs in an inclusive date range."""
    date_col = col("service_date")
    weekly_services = (
        calendar.withColumn("service_date", explode(sequence(lit(first), lit(last))))
        .where(_to_date_int(date_col).between(col("start_date"), col("end_date")))
        .where(array(*WEEKDAYS)[weekday(date_col)] == 1)
        .select("service_id", date_col, lit(SERVICE_ADDED).alias("exception_type"))
    )
    exception_date = try_to_date(col("date").cast("string"), "yyyyMMdd")
    exceptions = calendar_dates.where(
        col("date").between(_to_date_int(lit(first)), _to_date_int(lit(last)))
        & col("exception_type").isin(SERVICE_ADDED, SERVICE_REMOVED)
    ).select("service_id", exception_date.alias("service_date"), "exception_type")
    return (
        weekly_services.unionByName(exceptions)
        .dropna()
        .groupBy("service_id", "service_date")
        .agg(bool_and(col("exception_type") == SERVICE_ADDED).alias("runs"))
        .where("runs")
        .drop("runs")
    )


def get_observed_trips(trip_updates: DataFrame, first: date, last: date) -> DataFrame:
    """Return the feed's distinct (``trip_id``, ``service_date``) pairs in a date range."""
    trip_dates = trip_updates.select(
        "trip_id", service_date("feed_timestamp").alias("service_date")
    )
    return trip_dates.distinct().where(col("service_date").between(first, last))


def compute_trip_coverage(
    trips: DataFrame, services: DataFrame, observed_trips: DataFrame
) -> DataFrame:
    """Count scheduled, observed-as-scheduled and unscheduled trips per day and route.

    Trips are pre-aggregated per service before the calendar join fans them out by date.
    """
    unique_trips = deduplicate_trips(trips, "route_id", "service_id")
    scheduled_counts = (
        unique_trips.groupBy("service_id", "route_id")
        .agg(count("*").alias("scheduled_trips"))
        .join(services, "service_id")
    )
    observed_counts = (
        observed_trips.join(unique_trips, "trip_id")
        .groupBy("service_id", "service_date", "route_id")
        .agg(count("*").alias("seen_trips"))
    )
    per_service = (
        scheduled_counts.unionByName(observed_counts, allowMissingColumns=True)
        .groupBy("service_date", "route_id", "service_id")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("scheduled_trips", "seen_trips")
            )
        )
    )
    is_scheduled = col("scheduled_trips") > 0
    return per_service.groupBy("service_date", "route_id").agg(
        F.sum("scheduled_trips").alias("scheduled_trips"),
        F.sum(when(is_scheduled, col("seen_trips")).otherwise(0)).alias(
            "observed_trips"
        ),
        F.sum(when(is_scheduled, 0).otherwise(col("seen_trips"))).alias(
            "unscheduled_trips"
        ),
    )


def compute_shape_lengths(shapes: DataFrame) -> DataFrame:
    """Compute each shape's length as ``km``; a single-point shape has length 0."""
    segments = order_shape_points(shapes).lag(
        from_lat=(col("shape_pt_lat"), 1), from_lon=(col("shape_pt_lon"), 1)
    )
    metres = great_circle_metres("from_lat", "from_lon", "shape_pt_lat", "shape_pt_lon")
    return segments.rows.groupBy("shape_id").agg(
        (zeroifnull(F.sum(metres)) / 1000).alias("km")
    )


def compute_planned_supply(
    trips: DataFrame, services: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Compute planned trips and bus kilometres per day and route."""
    trip_counts = (
        deduplicate_trips(trips, "route_id", "service_id", "shape_id")
        .groupBy("service_id", "route_id", "shape_id")
        .agg(count("*").alias("trips"))
    )
    metrics = {
        "trip_count": col("trips"),
        "unmeasured_trips": when(col("km").isNull(), col("trips")).otherwise(0),
        "planned_km": col("trips") * zeroifnull("km"),
    }
    return (
        splittable_join(
            trip_counts, compute_shape_lengths(shapes), ["shape_id"], "left"
        )
        .groupBy("service_id", "route_id")
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
        .join(services, "service_id")
        .groupBy("service_date", "route_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def compute_stop_service_levels(
    stop_times: DataFrame, trips: DataFrame, services: DataFrame
) -> DataFrame:
    """Compute boardable departures, route count and first/last departure per day and stop.

    Calls are pre-aggregated per service and route before the calendar join fans them out by date.
    """
    calls = deduplicate_calls(stop_times, "departure_time", "stop_id", "pickup_type")
    calls = exclude_last_calls(calls, stop_times)
    pickup_calls = calls.where(col("stop_id").isNotNull() & allows_pickup())
    departure = clock_seconds("departure_time")
    per_service = (
        splittable_join(
            pickup_calls,
            deduplicate_trips(trips, "route_id", "service_id"),
            ["trip_id"],
        )
        .groupBy("service_id", "stop_id", "route_id")
        .agg(
            count("*").alias("calls"),
            F.min(departure).alias("first"),
            F.max(departure).alias("last"),
        )
    )
    return (
        splittable_join(per_service, services, ["service_id"])
        .groupBy("service_date", "stop_id")
        .agg(
            F.sum("calls").alias("departures"),
            count_distinct("route_id").alias("route_count"),
            F.min("first").alias("first_departure_seconds"),
            F.max("last").alias("last_departure_seconds"),
        )
    )


def _to_date_int(date_col: Column) -> Column:
    """Convert a date to the timetable's yyyyMMdd integer format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
