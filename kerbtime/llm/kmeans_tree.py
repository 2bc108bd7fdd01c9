"""Hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", TPAMI 2014.
Similarity is the inner product, so a node's score is the query's inner product with its centroid
plus the expected maximum deviation of its vectors along the query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import Self

import numpy as np

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as parallel arrays indexed by node id, with the root at index 0.

    ``luck`` holds each node's expected maximum deviation from its centroid. Leaves have an empty
    ``children`` range.
    """

    centres: np.ndarray
    luck: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, branching_factor: int) -> Self:
        """Split the sample until each leaf has at most ``leaf_size`` vectors or only duplicates."""
        rng = np.random.default_rng(0)
        centroids = [sample.mean(axis=0)]
        max_deviations = [0.0]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            n_clusters = min(branching_factor, int(np.ceil(len(vectors) / leaf_size)))
            child_centroids = (
                _fit_kmeans(vectors, n_clusters, rng) if n_clusters > 1 else []
            )
            if len(child_centroids) < 2:
                continue
            children[node] = range(
                len(centroids), len(centroids) + len(child_centroids)
            )
            labels = _assign_clusters(vectors, child_centroids)
            for label, centroid in enumerate(child_centroids):
                cluster_vectors = vectors[labels == label]
                stack.append((len(centroids), cluster_vectors))
                centroids.append(centroid)
                max_deviations.append(
                    _expected_max_deviation(cluster_vectors - centroid)
                )
                children.append(range(0))
        return cls(np.array(centroids), np.array(max_deviations), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                leaves[rows] = assigned = child_ids.start + _assign_clusters(
                    vectors[rows], self.centres[child_ids]
                )
                stack += [
                    (child, rows[assigned == child]) for child in np.unique(assigned)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the highest-scoring node in a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.luck[child_slice]
                )
                for child, score in zip(child_ids, scores.tolist(), strict=True):
                    heappush(queue, (-score, child))
            else:
                yield node


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)


def _fit_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``n_clusters`` centroids, dropping empty clusters."""
    centroids = rng.choice(vectors, n_clusters, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        labels = _assign_clusters(vectors, centroids)
        membership = labels == np.unique(labels)[:, None]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids


def _expected_max_deviation(deviations: np.ndarray) -> float:
    """Estimate the maximum deviation along any one direction, assuming a normal distribution."""
    if not len(deviations):
        return 0.0
    return float(np.sqrt(2 * np.log(len(deviations)) * (deviations**2).mean()))
