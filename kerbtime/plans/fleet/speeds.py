"""Speed quantiles and congestion zone detection for moving buses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    percentile_approx,
    struct,
)

from kerbtime.functions.times import local_hour
from kerbtime.operators.components import connected_components
from kerbtime.plans.fleet.trails import deduplicate_fixes
from kerbtime.plans.warehouse.staging import align_route_ids
from kerbtime.policy import PLAUSIBLE_SPEED_KMH
from kerbtime.sinks.scratch import materialize

CELLS_PER_DEGREE = 1000
# Maximum rank error of the approximate quantiles, as a fraction of a group's row count.
QUANTILE_RELATIVE_ERROR = 0.001

# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_speed_quantiles(
    positions: DataFrame, route_mapping: DataFrame
) -> DataFrame:
    """Compute the approximate p15, p50 and p85 driving speed per route and local hour."""
    percentiles = (15, 50, 85)
    quantiles = percentile_approx(
        "speed", [p / 100 for p in percentiles], round(1 / QUANTILE_RELATIVE_ERROR)
    )
    moving_df = positions.where(_is_moving() & col("feed_timestamp").isNotNull())
    return (
        align_route_ids(moving_df, route_mapping)
        .groupBy("route_id", local_hour("feed_timestamp").alias("local_hour"))
        .agg(count("*").alias("readings"), quantiles.alias("speeds"))
        .withColumns({f"p{p}": col("speeds")[i] for i, p in enumerate(percentiles)})
        .drop("speeds")
    )


def find_slow_zones(
    positions: DataFrame, slow_kmh: float = 15, min_fixes: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells where at least half of the moving fixes are below ``slow_kmh``."""
    cell = _grid_cell(
        *(floor(col(name) * CELLS_PER_DEGREE) for name in ("latitude", "longitude"))
    )
    slow_cells_df = (
        deduplicate_fixes(positions, "latitude", "longitude", "speed")
        .where(_is_moving())
        .groupBy(cell.alias("node"))
        .agg(
            count("*").alias("fix_count"),
            count_if(col("speed") < slow_kmh).alias("slow_count"),
        )
        .where(
            (col("fix_count") >= min_fixes)
            & (2 * col("slow_count") >= col("fix_count"))
        )
    )
    slow_cells_df = materialize(slow_cells_df, "slow-cells")
    neighbours = [
        _grid_cell(col("node.y") + dy, col("node.x") + dx)
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges_df = slow_cells_df.select(
        col("node").alias("a"), explode(array(*neighbours)).alias("b")
    ).join(slow_cells_df.select(col("node").alias("b")), "b", "left_semi")
    return connected_components(slow_cells_df, edges_df).select(
        col("node.y").alias("cell_y"),
        col("node.x").alias("cell_x"),
        "fix_count",
        "slow_count",
        col("component.y").alias("zone_y"),
        col("component.x").alias("zone_x"),
        col("component_size").alias("zone_cells"),
    )


def _is_moving() -> Column:
    return (col("speed") > 0) & (col("speed") <= PLAUSIBLE_SPEED_KMH.high)


def _grid_cell(y: Column, x: Column) -> Column:
    return struct(y.alias("y"), x.alias("x"))
