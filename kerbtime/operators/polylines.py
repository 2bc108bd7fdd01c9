"""Projection of points onto planar polylines.

Nearby segments are grouped into a bounding box hierarchy with one root per line. A search descends
only into boxes that could contain the point's nearest segment, so the result is exact without
comparing the point to every segment of a long line. The index affects only performance.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from kerbtime.operators.joins import splittable_join
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.sinks.scratch import Scratch, Written, new_scratch_path, write_table

BOX_CAPACITY = 16
# Segments are split into parts of about this length so long ones do not inflate bounding boxes.
PART_LENGTH = 500
MAX_PARTS = 64

Join = Callable[..., DataFrame]


class Polylines:
    """Indexed polylines built from ordered ``x`` and ``y`` vertices grouped by ``line_col``."""

    def __init__(self, vertices: OrderedGroups, line_col: str) -> None:
        with Scratch(vertices.rows.sparkSession, "pieces") as scratch:
            segments_df = scratch.save(_pieces(vertices, line_col)).rows
            write_result = _write_parts(
                _split_and_zorder_segments(segments_df, line_col)
            )
        self._line = line_col
        self._parts = write_result.rows
        self._boxes = [
            self._boxes_of(level)
            for level in range(_compute_tree_depth(write_result), 0, -1)
        ]

    @property
    def are_short(self) -> bool:
        """Whether every line has few enough parts to be processed in a single task."""
        return len(self._boxes) <= 3

    def lengths(self) -> DataFrame:
        """Return the ``line_length`` of each line."""
        segments_df = self._parts.where(col("part") == 0)
        return segments_df.groupBy(self._line).agg(F.sum("length").alias("line_length"))

    def project(
        self,
        points_df: DataFrame,
        slack: float,
        within: float,
        join: Join = splittable_join,
    ) -> DataFrame:
        """Add ``offset`` from and ``progress`` along each point's line, one row per nearby segment.

        The result includes every segment no farther away than ``within`` and at most ``slack``
        farther than the nearest one. ``join`` is used to join the points to boxes and segments.
        """
        search_radius = least(col("_reach") + slack, lit(within))
        bounded_df = self._bounded(points_df, join).withColumn("_reach", search_radius)
        matches_df = self._tried(bounded_df, slack, join).where(col("offset") <= within)
        return matches_df.select(*points_df.columns, "offset", "progress")

    def strays(self, points_df: DataFrame, beyond: float) -> DataFrame:
        """Return the distinct points farther than ``beyond`` from their line, with ``offset``.

        Points that reference an unknown line are dropped.
        """
        candidates_df = self._bounded(points_df).where(col("_reach") > beyond)
        min_offsets_df = (
            self._tried(candidates_df)
            .groupBy(*points_df.columns)
            .agg(F.min("offset").alias("offset"))
        )
        return min_offsets_df.where(col("offset") > beyond)

    def _bounded(self, points_df: DataFrame, join: Join = splittable_join) -> DataFrame:
        """Add ``_reach``, an upper bound on the distance from each point to its line.

        A greedy descent into the nearest box at each level gives a tight bound. This is skipped
        for short lines, where there is too little to prune to justify the cost.
        """
        df = points_df.withColumns(
            {"_box": lit(0).cast("long"), "_reach": lit(math.inf)}
        )
        if len(self._boxes) < 2:
            return df
        for boxes_df in self._boxes:
            box_distances = transform(
                "_inside", lambda box: struct(_distance_to_vertex(box), box.number)
            )
            nearest_box = inline(array(array_min(box_distances))).alias(
                "_distance", "_box"
            )
            df = (
                join(df, boxes_df, [self._line, "_box"])
                .select(*points_df.columns, "_reach", nearest_box)
                .withColumn("_reach", least("_reach", "_distance"))
            )
        return df.drop("_distance").withColumn("_box", lit(0).cast("long"))

    def _tried(
        self, df: DataFrame, slack: float = 0, join: Join = splittable_join
    ) -> DataFrame:
        """Project each point onto the segments of every box within its search radius."""
        join_keys = [self._line, "_box"]
        passthrough_cols = df.drop("_box").columns
        for boxes_df in self._boxes:
            min_vertex_distance = array_min(transform("_inside", _distance_to_vertex))
            candidate_boxes = F.filter(
                "_inside", lambda box: _distance_to_bbox(box) <= col("_reach")
            )
            df = (
                join(df, boxes_df, join_keys)
                .withColumn("_reach", least("_reach", min_vertex_distance + slack))
                .select(
                    *passthrough_cols, explode(candidate_boxes.number).alias("_box")
                )
            )

        parts_df = self._parts.withColumn("_box", floor(col("slot") / BOX_CAPACITY))
        segment_dx = col("x1") - col("x0")
        segment_dy = col("y1") - col("y0")
        point_dx = col("x") - col("x0")
        point_dy = col("y") - col("y0")
        raw_fraction = try_divide(
            point_dx * segment_dx + point_dy * segment_dy,
            segment_dx * segment_dx + segment_dy * segment_dy,
        )
        fraction = least(greatest(raw_fraction, lit(0.0)), lit(1.0))
        # Project onto the whole segment, matching only the part that contains the projected point.
        contains_projection = least(
            floor(fraction * col("parts")), col("parts") - 1
        ) == col("part")
        return join(df, parts_df, join_keys, condition=contains_projection).withColumns(
            {
                "offset": _euclidean_norm(
                    point_dx - fraction * segment_dx, point_dy - fraction * segment_dy
                ),
                "progress": col("before") + fraction * col("length"),
            }
        )

    def _boxes_of(self, level: int) -> DataFrame:
        """Build a level's boxes, each with bounds and a sample vertex, grouped by parent box."""
        parts_per_box = BOX_CAPACITY**level
        distance_from_middle = struct(
            F.abs(col("slot") % parts_per_box - parts_per_box // 2), "slot"
        )
        box_id = floor(col("slot") / parts_per_box).alias("number")
        endpoint_cols = {axis: (f"part_{axis}0", f"part_{axis}1") for axis in "xy"}
        boxes_df = self._parts.groupBy(self._line, box_id).agg(
            *(F.min(least(*endpoint_cols[axis])).alias(f"low_{axis}") for axis in "xy"),
            *(
                F.max(greatest(*endpoint_cols[axis])).alias(f"high_{axis}")
                for axis in "xy"
            ),
            *(
                min_by(endpoint_cols[axis][1], distance_from_middle).alias(
                    f"vertex_{axis}"
                )
                for axis in "xy"
            ),
        )
        parent_id = floor(col("number") / BOX_CAPACITY).alias("_box")
        children = collect_list(struct(*boxes_df.columns[1:])).alias("_inside")
        return boxes_df.groupBy(self._line, parent_id).agg(children)


def _pieces(vertices: OrderedGroups, line_col: str) -> DataFrame:
    """Build each line's numbered segments, with the cumulative length ``before`` each one."""
    # The first vertex yields a zero-length segment, so a single point is also a valid line.
    start_cols = {f"{axis}0": coalesce(f"{axis}0", axis) for axis in "xy"}
    length = _euclidean_norm(col("x") - col("x0"), col("y") - col("y0"))
    return (
        vertices.lag(x0=(col("x"), 1), y0=(col("y"), 1))
        .transform(lambda df: df.withColumns(start_cols))
        .over_earlier(piece=(F.sum, lit(1)), before=(F.sum, length))
        .rows.fillna(0, ["piece", "before"])
        .withColumn("length", length)
        .selectExpr(
            line_col, "piece", "before", "length", "x0", "y0", "x AS x1", "y AS y1"
        )
    )


def _split_and_zorder_segments(segments_df: DataFrame, line_col: str) -> DataFrame:
    """Split segments into short Z-ordered parts, limiting box overlap on self-crossing lines."""
    num_parts = greatest(
        least(ceil(col("length") / PART_LENGTH), lit(MAX_PARTS)), lit(1)
    )
    fractions = [(col("part") + endpoint) / num_parts for endpoint in (0, 1)]
    endpoint_cols = {
        f"part_{axis}{endpoint}": col(f"{axis}0")
        + fraction * (col(f"{axis}1") - col(f"{axis}0"))
        for axis in "xy"
        for endpoint, fraction in enumerate(fractions)
    }
    # Parsing binary digits as base 4 spreads the bits so x and y interleave into a Morton code.
    spread_x, spread_y = (
        conv(F.bin(pmod(floor(f"part_{axis}1"), 2**24)), 4, 10).cast("long")
        for axis in "xy"
    )
    parts_df = (
        segments_df.select("*", num_parts.alias("parts"))
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .withColumns(endpoint_cols)
        .withColumn("place", 2 * spread_y + spread_x)
    )
    numbered_parts = OrderedGroups.of(
        parts_df, [line_col], ["place", "piece", "part"]
    ).numbered("slot")
    return numbered_parts.rows.drop("place", "piece")


def _write_parts(parts_df: DataFrame) -> Written:
    path = new_scratch_path(parts_df.sparkSession, "lines")
    return write_table(parts_df, path, last=zeroifnull(F.max("slot")))


def _compute_tree_depth(write_result: Written) -> int:
    """Return the number of box levels needed below the root for the line with the most parts."""
    depth = 0
    while BOX_CAPACITY ** (depth + 1) <= write_result.metrics["last"]:
        depth += 1
    return depth


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def _distance_to_vertex(box: Column) -> Column:
    return _euclidean_norm(*(col(axis) - box[f"vertex_{axis}"] for axis in "xy"))


def _distance_to_bbox(box: Column) -> Column:
    axis_distances = [
        greatest(
            box[f"low_{axis}"] - col(axis), col(axis) - box[f"high_{axis}"], lit(0.0)
        )
        for axis in "xy"
    ]
    return _euclidean_norm(*axis_distances)
