"""K-means on a few proportion-valued features, deterministic regardless of partitioning.

MLlib's k-means samples its initial centres per partition and runs only once. This implementation
runs multiple restarts on a coarse histogram whose size is independent of the number of points,
then refines the best result on the full dataset with Spark.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    struct,
)

CELLS_PER_AXIS = 50
NUM_RESTARTS = 20
SEED = 7
# Sum features as exact decimals so that the result does not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(18, 15)"
_DISTANCE_TOLERANCE = 1e-14


def kmeans(points_df: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based ``cluster``, numbered in ascending order of the last feature's mean.

    Whenever fewer than ``k`` clusters are non-empty, the point farthest from its centre seeds a
    new one. ``points_df`` is scanned on every iteration, so it should be materialized.
    """
    cell = array(*(floor(col(name) * CELLS_PER_AXIS) for name in feature_cols))
    cell_means, weights = _compute_group_means(points_df, feature_cols, cell)
    if not len(cell_means):
        return points_df.withColumn("cluster", lit(0))

    centres = _best_attempt(cell_means, weights, min(k, len(cell_means)))
    seen_centres = set()
    while centres.tobytes() not in seen_centres:
        seen_centres.add(centres.tobytes())
        centres, _ = _compute_group_means(
            points_df, feature_cols, _nearest_centre_index(centres, feature_cols)
        )
        if len(centres) < k:
            centres = _add_farthest_centre(points_df, feature_cols, centres)
    sorted_centres = centres[np.argsort(centres[:, -1], kind="stable")]
    return points_df.withColumn(
        "cluster", _nearest_centre_index(sorted_centres, feature_cols)
    )


def _add_farthest_centre(
    points_df: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Append the point farthest from its nearest centre, unless every point lies on a centre."""
    sort_key = struct(
        array_min(_squared_distances(centres, feature_cols)), array(*feature_cols)
    )
    squared_distance, farthest_point = points_df.agg(F.max(sort_key)).first()[0]
    return (
        np.vstack([centres, farthest_point])
        if squared_distance > _DISTANCE_TOLERANCE**2
        else centres
    )


def _compute_group_means(
    points_df: DataFrame, feature_cols: Sequence[str], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    mean = array(
        *(
            avg(col(name).cast(_EXACT_DECIMAL_TYPE)).cast("double")
            for name in feature_cols
        )
    )
    groups = sorted(points_df.groupBy(group_key).agg(mean, count("*")).collect())
    return np.array([mean for _, mean, _ in groups]), np.array(
        [size for *_, size in groups]
    )


def _squared_distances(centres: np.ndarray, feature_cols: Sequence[str]) -> Column:
    return array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(feature_cols, centre, strict=True)
            )
            for centre in centres.tolist()
        )
    )


def _nearest_centre_index(centres: np.ndarray, feature_cols: Sequence[str]) -> Column:
    distances = _squared_distances(centres, feature_cols)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _best_attempt(cell_means: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    initial_centres = (
        rng.choice(cell_means, k, replace=False, p=weights / weights.sum())
        for _ in range(NUM_RESTARTS)
    )
    return min(
        (_run_lloyd(cell_means, weights, centres) for centres in initial_centres),
        key=lambda result: result[0],
    )[1]


def _run_lloyd(
    cell_means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the weighted cells and return the final inertia and centres."""
    inertia = np.inf
    while True:
        distances = ((cell_means[:, None] - centres) ** 2).sum(axis=2)
        previous_inertia = inertia
        inertia = weights @ distances.min(axis=1)
        membership = (
            distances.argmin(axis=1)[:, None] == np.arange(len(centres))
        ) * weights[:, None]
        if not membership.any(axis=0).all():
            return np.inf, centres
        if inertia >= previous_inertia:
            return inertia, centres
        centres = membership.T @ cell_means / membership.sum(axis=0)[:, None]
