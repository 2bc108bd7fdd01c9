"""Tests nearest-neighbour and polyline searches against brute-force distance calculations."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from kerbtime.operators.nearest import find_nearest_neighbours
from kerbtime.operators.ordered import OrderedGroups
from kerbtime.operators.polylines import Polylines
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * 6_371_000 * math.asin(half_chord)


def test_nearest_neighbours_for_sparse_dense_and_coincident_points(spark):
    rng = random.Random(8)
    coordinates = [
        (41.1 + rng.uniform(0, spread), 16.8 + rng.uniform(0, spread))
        for spread in (0.04, 0.002, 1e-5, 1e-9, 0)
        for _ in range(50)
    ]
    rng.shuffle(coordinates)
    points = {
        f"{index:03}": point
        for index, point in enumerate([*coordinates, (41.29, 17.0)])
    }
    expected = []
    for point_id, point in points.items():
        distances = [
            (other_id, haversine_metres(point, other))
            for other_id, other in points.items()
        ]
        neighbours = [
            (other_id, metres)
            for other_id, metres in distances
            if other_id != point_id and metres <= 400
        ]
        neighbours.sort(
            key=lambda neighbour: (math.floor(neighbour[1] * 1000 + 0.5), neighbour[0])
        )
        expected += [
            (point_id, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:3], start=1)
        ]

    rows = [(point_id, *point) for point_id, point in points.items()]
    df = create_literal_df(spark, rows, "id string, lat double, lon double")
    assert_same_rows(
        find_nearest_neighbours(df, 3, 400, (40.9, 41.3)).collect(), expected
    )


def make_random_polyline(rng, n_vertices):
    """Generate a self-intersecting polyline with occasional zero-jitter steps and large jumps."""
    line = [(0.0, 0.0)]
    while len(line) < n_vertices:
        max_step = rng.choices([0, 150, 4000], [1, 20, 1])[0]
        line.append(
            tuple(0.9 * value + rng.uniform(-max_step, max_step) for value in line[-1])
        )
    return line


def nearest_on_line(point, line):
    """Return the minimum offset from the line and the distance along it to the nearest point."""
    candidates = [(math.dist(point, line[0]), 0.0)]
    cumulative_length = 0.0
    for (x0, y0), (x1, y1) in pairwise(line):
        length = math.dist((x0, y0), (x1, y1))
        dot = (point[0] - x0) * (x1 - x0) + (point[1] - y0) * (y1 - y0)
        fraction = min(max(dot / length**2, 0), 1) if length else 0
        projection = x0 + fraction * (x1 - x0), y0 + fraction * (y1 - y0)
        candidates.append(
            (math.dist(point, projection), cumulative_length + fraction * length)
        )
        cumulative_length += length
    return min(candidates)


@pytest.mark.parametrize("longest", [5, 100, 700])
def test_polylines_of_varying_size_match_brute_force(spark, longest):
    rng = random.Random(longest)
    lines = {"long": make_random_polyline(rng, longest), "dot": [(30.0, 40.0)]}
    vertices = [
        (name, n, *xy) for name, line in lines.items() for n, xy in enumerate(line)
    ]
    vertices_df = create_literal_df(
        spark, vertices, "line string, n int, x double, y double"
    )
    polylines = Polylines(
        OrderedGroups.of(vertices_df, ["line"], ["n"], block_rows=200), "line"
    )
    query_points = [
        (name, rng.uniform(-span, span), rng.uniform(-span, span))
        for name in ("long", "dot", "unknown", None)
        for span in (200, 3000)
        for _ in range(40)
    ]
    points_df = create_literal_df(
        spark, query_points, "line string, x double, y double"
    )
    expected = [
        (key, *xy, *nearest_on_line(xy, lines[key]))
        for key, *xy in query_points
        if key in lines
    ]

    outliers_df = polylines.strays(points_df, beyond=100)
    assert_same_rows(
        outliers_df.collect(), [row[:4] for row in expected if row[3] > 100]
    )
    matches = polylines.project(points_df, slack=0, within=100).groupBy(
        *points_df.columns
    )
    nearest_df = matches.agg(F.min("offset"), min_by("progress", "offset"))
    assert_same_rows(nearest_df.collect(), [row for row in expected if row[3] <= 100])
    lengths = [
        (name, sum(map(math.dist, line, line[1:]), 0.0)) for name, line in lines.items()
    ]
    assert_same_rows(polylines.lengths().collect(), lengths)


@pytest.mark.parametrize("unused_points", [0, 300])
def test_long_segment_yields_one_match_regardless_of_other_lines(spark, unused_points):
    vertices = [("used", 0, 0.0, 0.0), ("used", 1, 2000.0, 0.0)]
    vertices += [("unused", n, 10.0 * n, 0.0) for n in range(unused_points)]
    vertices_df = create_literal_df(
        spark, vertices, "line string, n int, x double, y double"
    )
    polylines = Polylines(OrderedGroups.of(vertices_df, ["line"], ["n"]), "line")
    query_points = [("used", 496.0, 60.0), ("used", 500.0, 60.0)]
    points_df = create_literal_df(
        spark, query_points, "line string, x double, y double"
    )
    matches = polylines.project(points_df, slack=50, within=100).select(
        "offset", "progress"
    )
    assert_same_rows(matches.collect(), [(60.0, 496.0), (60.0, 500.0)])
