"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

A k-means tree is fitted on a sample, and every vector is assigned to a leaf. Each query probes
leaves in the tree's best-bin-first order. The number of probes is increased until a sample of the
queries reaches the target recall against brute-force ground truth. For the search, small leaves are
packed and large ones split into equal-sized blocks, and blocks probed by many queries are
replicated, so every task holds a bounded number of vectors and queries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline_outer,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from kerbtime.llm.arrays import lengths_to_offsets
from kerbtime.llm.corpus import draw, deduplicate_by_id
from kerbtime.llm.kmeans_tree import KMeansTree
from kerbtime.llm.tasks import Columns, make_arrow_udf, map_partitions
from kerbtime.operators.joins import splittable_join
from kerbtime.sinks.scratch import Scratch, materialize

MIN_LEAF_SAMPLES = 8
DOT_PRODUCT_BATCH_SIZE = 1 << 20
# Rounding may misorder matrix products within this relative tolerance, so both are recomputed.
ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured at that setting."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vec_id``, ``embedding`` and ``leaf`` rows, with the tree and its leaf sizes.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. For duplicate ids the maximum vector is used. Shorter vectors are
    zero-padded, and other columns are ignored. The same rules apply to queries. An empty index or
    query set returns no rows.
    """

    rows: DataFrame
    tree: Broadcast
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        leaf_rows: int = 128,
        branching: int = 16,
        sample_values: int = 1 << 22,
    ) -> Self:
        """Index every row. The tree is fitted on a sample of ``sample_values`` components."""
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        n_rows, dim = valid_vectors.agg(count("*"), F.max(size("embedding"))).first()
        n_samples = max(sample_values // (dim or 1), 1)
        sample_df = draw(valid_vectors, xxhash64("vec_id"), n_samples, n_rows)
        sample = (
            _to_matrix(sample_df.toArrow()["embedding"], dim)
            if n_rows
            else np.zeros((1, 1))
        )
        leaf_samples = max(leaf_rows * len(sample) / max(n_rows, 1), MIN_LEAF_SAMPLES)
        fitted_tree = KMeansTree.fit(sample, leaf_samples, branching)
        tree = spark.sparkContext.broadcast(fitted_tree)

        leaf_udf = make_arrow_udf(
            spark, lambda batch: tree.value.leaves_of(_to_matrix(batch, dim)), "int"
        )
        rows = materialize(
            valid_vectors.withColumn("leaf", leaf_udf("embedding")), "vector-index"
        )
        counts = dict(rows.groupBy("leaf").count().collect())
        return cls(
            rows,
            tree,
            np.array([counts.get(node, 0) for node in range(len(fitted_tree.luck))]),
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_queries: int = 256
    ) -> Calibration:
        """Increase ``visits`` until a query sample exceeds ``recall`` by two standard errors."""
        tree = self.tree.value
        sample = draw(
            _filter_valid_vectors(queries), xxhash64("vec_id", lit(1)), max_queries
        ).toArrow()
        ground_truth = (
            self._brute_force(sample, k).groupBy("query_id").agg(collect_list("leaf"))
        )
        true_leaves = dict(ground_truth.collect())
        vectors = _to_matrix(sample["embedding"], tree.centres.shape[1])
        true_leaf_ranks = []
        for query_id, vector in zip(sample["vec_id"].to_pylist(), vectors, strict=True):
            if query_id in true_leaves:
                rank_by_leaf = {
                    leaf: rank for rank, leaf in enumerate(tree.best_bins(vector))
                }
                true_leaf_ranks.append(
                    np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
                )
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in true_leaf_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * 1.1)

    def search(
        self, queries: DataFrame, k: int, visits: int, task_rows: int = 8192
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` matches.

        A query never matches the row with its own id, and ties go to the smaller id. Extra leaves
        are probed if the first ``visits`` hold too few rows, so a query returns fewer than ``k``
        matches only if the index has no more.
        """
        dim = self.tree.value.centres.shape[1]
        n_rows = max(int(self.leaf_sizes.sum()), 1)
        # Balance the block size so that the last block is as full as the others.
        block_rows = math.ceil(n_rows / math.ceil(n_rows / task_rows))

        def search_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
            return pa.table(
                _search_top_k(
                    block_queries,
                    block,
                    _group_queries_and_rows_by_leaf(block_queries, block),
                    dim,
                    k,
                )
            )

        with Scratch(queries.sparkSession, "visits") as scratch:
            routed = scratch.save(
                self._routed(_filter_valid_vectors(queries), k, visits, block_rows)
            ).rows
            salt_counts = routed.groupBy("block").agg(
                ceil(count("*") / task_rows).alias("crowds")
            )
            salted_queries = splittable_join(routed, salt_counts, ["block"]).withColumn(
                "crowd", pmod(xxhash64("vec_id"), "crowds")
            )
            replicated_blocks = splittable_join(
                self._blocks(k, block_rows), salt_counts, ["block"]
            ).withColumn("crowd", explode(sequence(lit(0), col("crowds") - 1)))
            group_keys = ["block", "crowd"]
            left, right = (
                df.drop("crowds").groupBy(group_keys)
                for df in (salted_queries, replicated_blocks)
            )
            matches = _top_k_per_query(
                left.cogroup(right).applyInArrow(search_block, _MATCH_SCHEMA), k
            )
            return materialize(
                matches.select("query_id", "rank", "vec_id", "score"), "neighbours"
            )

    def _blocks(self, k: int, block_rows: int) -> DataFrame:
        """Assign each row a ``block``, keeping only the ``k + 1`` duplicates a query could need."""
        sizes = lit(self.leaf_sizes)
        offsets = lit(lengths_to_offsets(self.leaf_sizes))
        position = offsets[col("leaf")] + pmod(xxhash64("vec_id"), sizes[col("leaf")])
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = self.rows.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1)
        return rows.drop("copy").withColumn("block", floor(position / block_rows))

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        dim = self.tree.value.centres.shape[1]

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                single_group = [
                    (np.arange(queries.num_rows), np.arange(batch.num_rows))
                ]
                yield _search_top_k(queries, batch, single_group, dim, k)

        return _top_k_per_query(
            map_partitions(self.rows, scan_partition, _MATCH_SCHEMA), k
        )

    def _routed(
        self, queries: DataFrame, k: int, visits: int, block_rows: int
    ) -> DataFrame:
        """Explode each query into one row per ``block`` that holds any of its probed ``leaves``."""
        tree, sizes = self.tree, self.leaf_sizes.tolist()
        offsets = lengths_to_offsets(self.leaf_sizes).tolist()

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_block, n_candidates = {}, 0
            for n_probed, leaf in enumerate(tree.value.best_bins(query)):
                if n_probed >= visits and n_candidates > k:
                    break
                n_candidates += sizes[leaf]
                for block in range(
                    offsets[leaf] // block_rows, -(-offsets[leaf + 1] // block_rows)
                ):
                    leaves_by_block.setdefault(block, []).append(leaf)
            return list(leaves_by_block.items())

        route_udf = make_arrow_udf(
            queries.sparkSession,
            lambda batch: [
                route_query(query)
                for query in _to_matrix(batch, tree.value.centres.shape[1])
            ],
            "array<struct<block: long, leaves: array<int>>>",
        )
        routed = queries.withColumn("routes", route_udf("embedding"))
        return routed.select("vec_id", "embedding", inline_outer("routes"))


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search a ``VectorIndex``; both inputs need ``vec_id``, ``embedding``."""
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(rows, "vec_id", "embedding").where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, truncated or zero-padded to ``dim`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _group_rows_by_leaf(
    leaves: np.ndarray, row_indices: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(leaves)
    unique_leaves, offsets = np.unique(leaves[order], return_index=True)
    return dict(
        zip(
            unique_leaves.tolist(),
            np.split(row_indices[order], offsets)[1:],
            strict=True,
        )
    )


def _group_queries_and_rows_by_leaf(
    queries: pa.Table, block: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the query indices and row indices for each probed leaf in a block."""
    probed_leaves = queries["leaves"].combine_chunks()
    queries_by_leaf = _group_rows_by_leaf(
        probed_leaves.flatten().to_numpy(),
        probed_leaves.value_parent_indices().to_numpy(),
    )
    rows_by_leaf = _group_rows_by_leaf(
        block["leaf"].to_numpy(), np.arange(block.num_rows)
    )
    return [
        (queries_by_leaf[leaf], rows_by_leaf[leaf])
        for leaf in queries_by_leaf.keys() & rows_by_leaf.keys()
    ]


def _search_top_k(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    index_groups: Sequence[tuple[np.ndarray, np.ndarray]],
    dim: int,
    k: int,
) -> Columns:
    """Return each query's ``k`` nearest rows within its ``index_groups``, plus any near ties.

    Candidates are found by matrix multiplication, then rescored by summing component by component,
    so that identical vectors get identical scores regardless of their position.
    """
    query_matrix = _to_matrix(queries["embedding"], dim)
    row_matrix = _to_matrix(rows["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max(initial=0)
    )
    # Track one extra score, since a query may match itself.
    top_scores = np.full((len(query_matrix), k + 1), -np.inf)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for group_queries, group_rows in index_groups:
        for chunk in np.array_split(
            group_queries,
            1 + len(group_queries) * len(group_rows) // DOT_PRODUCT_BATCH_SIZE,
        ):
            products = query_matrix[chunk] @ row_matrix[group_rows].T
            merged_scores = np.partition(
                np.hstack([top_scores[chunk], products]), len(group_rows), axis=1
            )
            top_scores[chunk] = merged_scores[:, len(group_rows) :]
            query_pos, row_pos = np.nonzero(
                products >= (top_scores[chunk, 0] - tolerance[chunk])[:, None]
            )
            candidates.append(
                (chunk[query_pos], group_rows[row_pos], products[query_pos, row_pos])
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*candidates, strict=True))
    mask = (scores >= (top_scores[:, 0] - tolerance)[query_idx]) & (
        query_ids[query_idx] != vec_ids[row_idx]
    )
    query_idx, row_idx = query_idx[mask], row_idx[mask]
    return {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[row_idx],
        "leaf": rows["leaf"].to_numpy()[row_idx],
        "score": sum(
            query_matrix[query_idx, axis] * row_matrix[row_idx, axis]
            for axis in range(dim)
        ),
    }
