"""Map matching of GPS fixes to trip shapes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    ifnull,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from kerbtime.functions.geo import project_to_map
from kerbtime.functions.times import nearest_scheduled_time, service_date, utc_timestamp
from kerbtime.operators.colocation import (
    SHUFFLE_REUSE_CONF,
    SALT_COLUMN,
    SaltedPartitioning,
)
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.polylines import Polylines
from kerbtime.operators.task_sizes import in_small_tasks
from kerbtime.plans.fleet.trails import (
    FIX_KEY,
    MAX_FIX_GAP_SECONDS,
    deduplicate_fixes,
    build_trajectories,
)
from kerbtime.plans.timetable.entities import (
    order_shape_points,
    get_stop_locations,
    deduplicate_trips,
)
from kerbtime.plans.timetable.schedule import interpolate_arrivals
from kerbtime.policy import PLAUSIBLE_SPEED_KMH
from kerbtime.session import settings
from kerbtime.sinks.scratch import materialize

ON_ROUTE_METRES = 100
# A bus this close to a stop has arrived. The tolerance exceeds the GPS jitter of a stationary bus.
ARRIVAL_TOLERANCE_METRES = 20
# Where a shape passes a location twice, candidates within this distance are equally good matches.
AMBIGUITY_METRES = 40
# Tie-breaker: each metre of deviation from the expected progress costs this many metres of offset.
EXPECTED_PROGRESS_WEIGHT = 0.05
STRETCH_METRES = 500


def build_route_polylines(shapes: DataFrame) -> Polylines:
    """Convert shapes to polylines in planar coordinates."""
    xy_cols = project_to_map("shape_pt_lat", "shape_pt_lon")
    vertices = order_shape_points(shapes).transform(lambda df: df.withColumns(xy_cols))
    return Polylines(vertices, "shape_id")


def find_off_route_positions(
    positions: DataFrame, trips: DataFrame, paths: Polylines
) -> DataFrame:
    """Return the fixes more than ``ON_ROUTE_METRES`` from their trip's shape."""
    fixes_df = _with_shape_id(_project_fixes(positions), trips)
    points_df = fixes_df.select(*FIX_KEY, "trip_id", "shape_id", "x", "y")
    off_route_df = paths.strays(points_df, beyond=ON_ROUTE_METRES)
    return off_route_df.drop("x", "y").withColumnRenamed("offset", "offset_metres")


def project_stop_times_onto_shapes(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, paths: Polylines
) -> DataFrame:
    """Return each stop time with its ``arrival_seconds`` and ``progress`` along the trip's shape.

    A loop trip serves the same stop twice; the relative stop sequence disambiguates the two visits.
    """
    sequence_bounds_df = (
        stop_times.groupBy("trip_id")
        .agg(
            F.min("stop_sequence").alias("first"), F.max("stop_sequence").alias("last")
        )
        .join(deduplicate_trips(trips, "shape_id"), "trip_id")
    )
    trip_lengths_df = splittable_join(sequence_bounds_df, paths.lengths(), ["shape_id"])
    arrivals_df = splittable_join(
        interpolate_arrivals(stop_times), get_stop_locations(stops), ["stop_id"]
    )
    arrivals_df = splittable_join(arrivals_df, trip_lengths_df, ["trip_id"])
    trip_fraction = try_divide(
        col("stop_sequence") - col("first"), col("last") - col("first")
    )
    return _find_best_matches(
        paths,
        SaltedPartitioning.of(
            _with_shape_id(stop_times, trips), "shape_id", ["trip_id", "stop_sequence"]
        ),
        arrivals_df.withColumns(project_to_map("stop_lat", "stop_lon")),
        ["trip_id", "stop_sequence", "stop_id", "arrival_seconds"],
        expected=trip_fraction * col("line_length"),
    )


@in_small_tasks
def stop_passings(
    positions: DataFrame, trips: DataFrame, placed_calls: DataFrame, paths: Polylines
) -> DataFrame:
    """Estimate each bus's stop arrival times from GPS alone and compare them with the schedule.

    The arrival time is interpolated along the first leg (a pair of consecutive fixes) that reaches
    the stop; ``uncertainty_seconds`` is that leg's duration. Legs that move backwards, are
    implausibly fast or span a data gap are ignored. A trip's first stop has no arrival, so no row.
    """
    stop_times_df = placed_calls.withColumnRenamed("progress", "stop_progress")
    with settings(positions.sparkSession, SHUFFLE_REUSE_CONF):
        stop_times_df = materialize(stop_times_df, "placed-calls")
        matched_df = materialize(
            _map_match_fixes(positions, trips, stop_times_df, paths), "matched-fixes"
        )
    threshold = col("stop_progress") - ARRIVAL_TOLERANCE_METRES
    start = col("start.progress")
    end = col("progress")
    distance_buckets = sequence(
        floor(start / STRETCH_METRES), floor(end / STRETCH_METRES)
    )
    legs_df = _build_forward_legs(matched_df)
    crossings_df = splittable_join(
        legs_df.withColumn("stretch", explode(distance_buckets)),
        stop_times_df.withColumn("stretch", floor(threshold / STRETCH_METRES)),
        ["trip_id", "stretch"],
        condition=(start < threshold) & (threshold <= end),
    )
    leg_fraction = least((col("stop_progress") - start) / (end - start), lit(1.0))
    arrival_epoch = col("start.feed_timestamp") + rint(
        leg_fraction * col("seconds")
    ).cast("long")
    arrival_key = ["trip_id", "service_date", "vehicle_id", "stop_sequence", "stop_id"]
    scheduled_epoch = nearest_scheduled_time(
        "service_date", "arrival_seconds", "first.passed"
    )["epoch"]
    return (
        crossings_df.withColumns(
            {"passed": arrival_epoch, "service_date": service_date("feed_timestamp")}
        )
        .groupBy(*arrival_key, "stop_progress", "arrival_seconds")
        .agg(F.min(struct("passed", "seconds")).alias("first"))
        .withColumn("due", scheduled_epoch)
        .select(
            *arrival_key,
            F.round("stop_progress", 1).alias("progress_metres"),
            utc_timestamp("first.passed").alias("passed_at"),
            col("first.seconds").alias("uncertainty_seconds"),
            utc_timestamp("due").alias("scheduled_at"),
            (col("first.passed") - col("due")).alias("gps_delay_seconds"),
        )
    )


def _project_fixes(positions: DataFrame, *columns: str) -> DataFrame:
    fixes_df = deduplicate_fixes(
        positions, "trip_id", "latitude", "longitude", *columns
    )
    return fixes_df.withColumns(project_to_map("latitude", "longitude"))


def _with_shape_id(df: DataFrame, trips: DataFrame) -> DataFrame:
    return splittable_join(df, deduplicate_trips(trips, "shape_id"), ["trip_id"])


def _map_match_fixes(
    positions: DataFrame, trips: DataFrame, stop_times_df: DataFrame, paths: Polylines
) -> DataFrame:
    """Return the on-route fixes with their progress along the shape.

    While a bus reports the same next stop, its expected progress is interpolated over time from
    the previous stop to that one. This disambiguates the two sides of a street, even where the
    shape doubles back.
    """
    stop_progress = col("stop_progress")
    ordered_stops = OrderedGroups.of(stop_times_df, ["trip_id"], ["stop_sequence"])
    approach_key = ["trip_id", "current_stop_sequence"]
    approaches_df = (
        ordered_stops.lag(left_at=(stop_progress, 1))
        .rows.withColumn("current_stop_sequence", col("stop_sequence").cast("long"))
        .select(*approach_key, "left_at", stop_progress)
    )
    fixes_df = _project_fixes(positions, "current_stop_sequence")
    fixes_with_shape_df = _with_shape_id(fixes_df, trips)
    vehicle_day_key = ["vehicle_id", service_date("feed_timestamp")]
    if ordered_stops.is_split:
        points_df = splittable_join(
            fixes_with_shape_df, approaches_df, approach_key, "left"
        ).withColumn(SALT_COLUMN, lit(0))
    else:
        trip_partitioning = SaltedPartitioning.of(fixes_df, "trip_id", FIX_KEY)
        points_df = trip_partitioning.deal(fixes_df, *vehicle_day_key)
        points_df = trip_partitioning.join(
            points_df, deduplicate_trips(trips, "shape_id"), ["trip_id"]
        )
        points_df = trip_partitioning.join(
            points_df, approaches_df, approach_key, "left"
        )
    # A bus has at most one fix per second, so per-day window partitions stay small.
    approach_window = Window.partitionBy(*vehicle_day_key, *approach_key, SALT_COLUMN)
    first_ts, last_ts = (
        agg_fn("feed_timestamp").over(approach_window) for agg_fn in (F.min, F.max)
    )
    remaining_fraction = ifnull(
        try_divide(last_ts - col("feed_timestamp"), last_ts - first_ts), lit(0.5)
    )
    expected = stop_progress - remaining_fraction * zeroifnull(
        stop_progress - col("left_at")
    )
    shape_partitioning = SaltedPartitioning.of(fixes_with_shape_df, "shape_id", FIX_KEY)
    return _find_best_matches(
        paths, shape_partitioning, points_df, [*FIX_KEY, "trip_id"], expected
    )


def _find_best_matches(
    paths: Polylines,
    shape_partitioning: SaltedPartitioning,
    points_df: DataFrame,
    keys: list[str],
    expected: Column,
) -> DataFrame:
    """Return the progress of each point's lowest-cost projection onto its shape.

    Unless a shape is very long, each point is shuffled only once, to a partition that holds its
    entire shape.
    """
    probes_df = points_df.select(
        *keys, "shape_id", "x", "y", expected.alias("expected")
    )
    join_fn, partition_cols = splittable_join, []
    if paths.are_short:
        probes_df = shape_partitioning.deal(probes_df, *keys)
        join_fn = shape_partitioning.join
        partition_cols = ["shape_id", SALT_COLUMN]
    candidates_df = paths.project(
        probes_df, slack=AMBIGUITY_METRES, within=ON_ROUTE_METRES, join=join_fn
    )
    penalty = zeroifnull(
        EXPECTED_PROGRESS_WEIGHT * F.abs(col("progress") - col("expected"))
    )
    cost = col("offset") + AMBIGUITY_METRES * penalty / (AMBIGUITY_METRES + penalty)
    best_progress = F.min(struct(cost, "progress"))["progress"].alias("progress")
    return (
        candidates_df.groupBy(*keys, *partition_cols)
        .agg(best_progress)
        .drop(*partition_cols)
    )


def _build_forward_legs(matched_df: DataFrame) -> DataFrame:
    legs_df = (
        build_trajectories(matched_df)
        .lag(start=(struct("feed_timestamp", "trip_id", "progress"), 1))
        .rows
    )
    seconds = col("feed_timestamp") - col("start.feed_timestamp")
    metres = col("progress") - col("start.progress")
    return legs_df.withColumn("seconds", seconds).where(
        (col("trip_id") == col("start.trip_id"))
        & (seconds <= MAX_FIX_GAP_SECONDS)
        & (metres > 0)
        & (metres * 3.6 <= PLAUSIBLE_SPEED_KMH.high * seconds)
    )
