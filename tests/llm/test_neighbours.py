"""Tests that k-NN search meets its recall target and is exact when it probes every leaf."""

import math

import numpy as np
import pytest

from kerbtime.llm import queries
from kerbtime.llm.corpus import read_table
from kerbtime.llm.neighbours import VectorIndex, find_nearest_neighbours
from kerbtime.session import create_literal_df
from tests.llm.support import with_conflicting_columns


def table(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest = [
            vec_id for vec_id in np.argsort(-scores, stable=True) if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, start=1)
        ]
    return rows


def recall(result, ground_truth):
    pairs = {(row.query_id, row.vec_id) for row in result.collect()}
    return np.mean(
        [(query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth]
    )


def test_clustered_vectors_reach_target_recall_probing_few_leaves(spark):
    rng = np.random.default_rng(0)
    vectors = rng.choice(rng.normal(size=(40, 24)), 4000) + rng.normal(
        0, 0.3, (4000, 24)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, leaf_rows=40, sample_values=48_000)
    queries_df = vectors_df.where("vec_id < 400")
    calibration = index.calibrate(queries_df, 10, recall=0.95, max_queries=100)
    assert index.leaf_sizes.sum() == 4000 and calibration.recall >= 0.95
    assert calibration.visits < np.count_nonzero(index.leaf_sizes) / 5
    result = index.search(queries_df, 10, calibration.visits)
    assert recall(result, brute_force_knn(vectors, range(400), 10)) >= 0.93


def test_probing_all_leaves_is_exact_with_small_blocks_ties_and_skew(spark):
    vectors = np.random.default_rng(1).integers(1, 4, (450, 4)) * np.array(
        [0.1, -0.3, 1, 7]
    )
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(table(spark, enumerate(vectors.tolist())))
    index = VectorIndex.build(vectors_df, leaf_rows=20, branching=3)
    result = index.search(
        vectors_df.where("vec_id % 5 = 0"), 7, visits=450, task_rows=40
    )
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        vectors, range(0, 450, 5), 7
    )
    single_probe_result = index.search(vectors_df.where("vec_id = 1"), 100, visits=1)
    assert single_probe_result.count() == 100


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-2.0, 0.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    result = find_nearest_neighbours(vectors_df, vectors_df.where("vec_id != 2"), 20)
    assert sorted(map(tuple, result.collect())) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, -1.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -3.0)],
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match(spark, n_vectors, n_queries):
    single_row_df = table(spark, [(1, [1.0, 2.0])])
    assert (
        find_nearest_neighbours(
            single_row_df.limit(n_vectors), single_row_df.limit(n_queries), 5
        ).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    ground_truth = brute_force_knn(
        np.array([row.embedding for row in rows]), range(0, len(rows), 20), 20
    )
    assert recall(queries.nearest_vectors(spark, data_dir), ground_truth) >= 0.95
