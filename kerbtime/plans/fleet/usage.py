"""Fleet utilisation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, row_number, struct

from kerbtime.functions.times import service_date, utc_timestamp


def peak_vehicles(positions: DataFrame) -> DataFrame:
    """Return the vehicle count, peak concurrent vehicles and first peak time for each service day.

    Uses two sweep-line passes over trip start and end events: the first merges each vehicle's
    overlapping trips and the second counts active vehicles. Deltas are pre-aggregated per second,
    so each window partition is bounded by the number of seconds in a day.
    """
    service_day = service_date("feed_timestamp").alias("service_date")
    trip_intervals = (
        positions.dropna(subset=["vehicle_id", "trip_id", "feed_timestamp"])
        .groupBy(service_day, "vehicle_id", "trip_id")
        .agg(
            F.min("feed_timestamp").alias("began"),
            F.max("feed_timestamp").alias("ended"),
        )
    )
    trip_deltas = trip_intervals.selectExpr(
        "service_date",
        "vehicle_id",
        "stack(2, began, 1, ended + 1, -1) AS (second, change)",
    )
    vehicle_window = Window.partitionBy("service_date", "vehicle_id").orderBy("second")
    active_trips = F.sum("change").over(vehicle_window)
    vehicle_delta = (active_trips > 0).cast("int") - (
        active_trips > col("change")
    ).cast("int")
    vehicle_deltas = (
        trip_deltas.groupBy("service_date", "vehicle_id", "second")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "change": vehicle_delta,
                "is_first": row_number().over(vehicle_window) == 1,
            }
        )
    )
    in_service = F.sum("change").over(
        Window.partitionBy("service_date").orderBy("second")
    )
    first_peak_ts = min_by("second", struct(-col("in_service"), "second"))
    return (
        vehicle_deltas.groupBy("service_date", "second")
        .agg(F.sum("change").alias("change"), count_if("is_first").alias("newcomers"))
        .withColumn("in_service", in_service)
        .groupBy("service_date")
        .agg(
            F.sum("newcomers").alias("vehicles"),
            F.max("in_service").alias("peak_vehicles"),
            utc_timestamp(first_peak_ts).alias("peak_at"),
        )
    )
