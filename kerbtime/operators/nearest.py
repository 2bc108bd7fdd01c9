"""Exact geospatial k-nearest-neighbour search that scales linearly regardless of point density.

With a single fixed grid, doubling the points in a cell would quadruple the candidate pairs.
Instead, each location uses the finest grid level at which its own cell contains enough points.
The distance to that cell's farthest corner is an upper bound on the distance to its nearest
neighbours, so only cells within that radius are searched.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    hypot,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from kerbtime.functions.geo import METRES_PER_DEGREE, great_circle_metres
from kerbtime.operators.joins import splittable_join
from kerbtime.sinks.scratch import materialize

# Each level halves the cell width; the coarsest cell width equals the search radius.
NUM_GRID_LEVELS = 16

_LOCATION_COLUMNS = ["lat", "lon"]
_CELL_KEY = ["grid", "cell_x", "cell_y"]
_TIE_TOLERANCE_METRES = 0.001


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int,
    radius_metres: float,
    latitude_bounds: tuple[float, float],
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within the radius, excluding itself.

    ``points_df`` must have a unique ``id``, ``lat`` and ``lon``, and lie within
    ``latitude_bounds``, which must be in one hemisphere. Distances are compared in whole
    millimetres, with ties broken by lowest id. The output columns are ``id``, ``position``,
    ``neighbour_id`` and ``metres``.
    """
    # Among points at the same location, only the lowest k + 1 ids can be neighbours. Search once
    # per location and fetch one extra candidate, since each point is excluded from its own result.
    num_candidates = k + 1
    id_rank = row_number().over(Window.partitionBy(*_LOCATION_COLUMNS).orderBy("id"))
    projected_cols, max_distortion = _lower_bound_projection(latitude_bounds)
    eligible_df = (
        points_df.withColumn("nth", id_rank)
        .where(col("nth") <= num_candidates)
        .withColumns(projected_cols)
    )
    gridded_df = _assign_grid_cells(
        materialize(eligible_df, "eligible-points"), radius_metres
    )
    searches_df = materialize(
        _plan_searches(gridded_df, num_candidates, radius_metres, max_distortion),
        "searches",
    )

    candidates_df = gridded_df.join(
        searches_df.select("grid").distinct(), "grid", "left_semi"
    ).select(*_CELL_KEY, struct("id", *_LOCATION_COLUMNS).alias("other"))
    distance_metres = great_circle_metres("lat", "lon", "other.lat", "other.lon")
    distance_window = Window.partitionBy(*_LOCATION_COLUMNS).orderBy(
        floor(col("metres") * 1000 + 0.5), "other.id"
    )
    neighbour_struct = struct("nth", col("other.id").alias("neighbour_id"), "metres")
    location_neighbours_df = (
        splittable_join(_explode_search_cells(searches_df), candidates_df, _CELL_KEY)
        .withColumn("metres", distance_metres)
        .where(col("metres") <= col("reach"))
        .withColumn("nth", row_number().over(distance_window))
        .where(col("nth") <= num_candidates)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(sort_array(collect_list(neighbour_struct)).alias("found"))
    )
    neighbours = F.slice(
        F.filter("found", lambda candidate: candidate.neighbour_id != col("id")), 1, k
    )
    return (
        splittable_join(points_df, location_neighbours_df, _LOCATION_COLUMNS)
        .select("id", posexplode(neighbours))
        .select(
            "id", (col("pos") + 1).alias("position"), "col.neighbour_id", "col.metres"
        )
    )


def _lower_bound_projection(
    latitude_bounds: tuple[float, float],
) -> tuple[dict[str, Column], float]:
    """Return planar coordinates that never overestimate distance, and their maximum distortion."""
    min_cos, max_cos = sorted(
        math.cos(math.radians(latitude)) for latitude in latitude_bounds
    )
    safety_factor = 0.999
    scale = METRES_PER_DEGREE * safety_factor
    projected_cols = {"x": col("lon") * (scale * min_cos), "y": col("lat") * scale}
    return projected_cols, max_cos / min_cos / safety_factor**2


def _assign_grid_cells(points_df: DataFrame, max_cell_width: float) -> DataFrame:
    return (
        points_df.withColumn(
            "grid", explode(sequence(lit(0), lit(NUM_GRID_LEVELS - 1)))
        )
        .withColumn("width", max_cell_width / F.pow(2.0, "grid"))
        .withColumns({f"cell_{axis}": floor(col(axis) / col("width")) for axis in "xy"})
    )


def _plan_searches(
    gridded_df: DataFrame, num_candidates: int, max_radius: float, max_distortion: float
) -> DataFrame:
    """Choose the grid level and search radius for each location."""
    dense_cells_df = (
        gridded_df.groupBy(*_CELL_KEY).count().where(col("count") >= num_candidates)
    )
    half_width = col("width") / 2
    far_corner_offsets = [
        half_width + F.abs(pmod(axis, "width") - half_width) for axis in "xy"
    ]
    is_dense = col("count").isNotNull()
    search_radius = least(
        when(
            is_dense,
            hypot(*far_corner_offsets) * max_distortion + _TIE_TOLERANCE_METRES,
        ),
        lit(max_radius),
    )
    return (
        splittable_join(
            gridded_df.where(col("nth") == 1), dense_cells_df, _CELL_KEY, "left"
        )
        .where(is_dense | (col("grid") == 0))
        .groupBy(*_LOCATION_COLUMNS, "x", "y")
        .agg(
            F.max("grid").alias("grid"),
            F.min("width").alias("width"),
            F.min(search_radius).alias("reach"),
        )
    )


def _explode_search_cells(searches_df: DataFrame) -> DataFrame:
    for axis in "xy":
        min_cell, max_cell = (
            floor((col(axis) + sign * col("reach")) / col("width")) for sign in (-1, 1)
        )
        searches_df = searches_df.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )
    return searches_df
