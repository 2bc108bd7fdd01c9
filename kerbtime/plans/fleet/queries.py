"""Entry points that run the vehicle position analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.fleet import matching, speeds, stop_places, trails, trust, usage
from kerbtime.sources.tables import Tables


def position_delay_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus position with its trip's last reported delay, for maps and replays."""
    tables = Tables(spark, data_dir)
    return trails.with_last_delay(tables["vehicle_position"], tables["trip_updates"])


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance in kilometres and tracked time per bus and day."""
    return trails.compute_daily_distances(Tables(spark, data_dir)["vehicle_position"])


def stop_visits_from_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop visit, with its dwell time."""
    return trails.detect_stop_visits(Tables(spark, data_dir)["vehicle_position"])


def stop_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's GPS-observed location with its listed coordinates."""
    tables = Tables(spark, data_dir)
    return stop_places.audit_stop_places(tables["vehicle_position"], tables["stops"])


def peak_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of buses concurrently in service per day."""
    return usage.peak_vehicles(Tables(spark, data_dir)["vehicle_position"])


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate driving speed quantiles per route and hour of day."""
    tables = Tables(spark, data_dir)
    return speeds.compute_speed_quantiles(
        tables["vehicle_position"], tables["route_id_mapping"]
    )


def slow_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congestion zones: clusters of adjacent grid cells with low bus speeds."""
    return speeds.find_slow_zones(Tables(spark, data_dir)["vehicle_position"])


def off_route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions far from their trip's shape, which indicate detours or GPS errors."""
    tables = Tables(spark, data_dir)
    paths = matching.build_route_polylines(tables["shapes"])
    return matching.find_off_route_positions(
        tables["vehicle_position"], tables["trips"], paths
    )


def gps_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bus's arrival time and delay at each stop from its GPS trajectory."""
    tables = Tables(spark, data_dir)
    paths = matching.build_route_polylines(tables["shapes"])
    stop_times_df = matching.project_stop_times_onto_shapes(
        tables["stop_times"], tables["trips"], tables["stops"], paths
    )
    return matching.stop_passings(
        tables["vehicle_position"], tables["trips"], stop_times_df, paths
    )


def gps_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's reported delays and on-time performance with GPS-derived values."""
    tables = Tables(spark, data_dir)
    gps_arrivals_df = gps_map_matching(spark, data_dir)
    return trust.delay_agreement(
        gps_arrivals_df, tables["trip_updates"], tables["route_id_mapping"]
    )


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing positions, implausible speeds, clock errors and frozen readings per bus."""
    return trust.count_tracker_faults(Tables(spark, data_dir)["vehicle_position"])
