"""Compute connected components over integer node ids in a few rounds of graph contraction.

Each task runs union-find on a bounded partition of the edges. Every node then takes the leader
(component representative) with the smallest hash across all tasks, the edges are relabeled with
those leaders, and edges that are not self-loops go to the next round. Edges are partitioned
round-robin, so a high-degree node does not skew the partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from kerbtime.llm.arrays import mix64
from kerbtime.llm.tasks import Columns, map_partitions
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import Written, materialize, new_scratch_path, write_table

LINKS_PER_TASK = 500_000


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``a``, ``b`` edges with its component's min id as ``leader``."""
    remaining = _write_edges(edges)
    leaders_by_round = []
    while remaining.row_count:
        partitioned_edges = remaining.rows.repartition(
            -(-remaining.row_count // LINKS_PER_TASK)
        )
        candidates = map_partitions(
            partitioned_edges,
            partial(_union_find, len(leaders_by_round)),
            "node long, leader long, rank long",
        )
        leaders = candidates.groupBy("node").agg(
            min_by("leader", "rank").alias("leader")
        )
        leaders_by_round.append(materialize(leaders, "leaders"))
        remaining = _write_edges(
            renamed(remaining.rows, ["a", "b"], leaders_by_round[-1])
        )

    components = (
        leaders_by_round.pop()
        if leaders_by_round
        else remaining.rows.toDF("node", "leader")
    )
    for leaders in reversed(leaders_by_round):
        components = materialize(renamed(leaders, ["leader"], components), "leaders")
    min_ids = components.groupBy("leader").agg(F.min("node")).toDF("node", "leader")
    return materialize(renamed(components, ["leader"], min_ids), "components")


def renamed(rows: DataFrame, columns: list[str], leaders: DataFrame) -> DataFrame:
    """Replace the node ids in ``columns`` with their leaders, leaving unmatched ids unchanged."""
    for column in columns:
        lookup = broadcast_if_small(
            leaders.select("node", "leader").toDF(column, "_leader")
        )
        joined = splittable_join(rows, lookup, [column], "left")
        rows = joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
    return rows


def _write_edges(edges: DataFrame) -> Written:
    return write_table(
        edges.where("a != b"), new_scratch_path(edges.sparkSession, "links")
    )


def _union_find(step: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Attach each edge's larger root to its smaller root and compress paths until convergence."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(step << 32)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    while np.diff(edge_roots := parent[node_indices].reshape(-1, 2)).any():
        np.minimum.at(parent, edge_roots.max(axis=1), edge_roots.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield {
        "node": endpoints[first_indices],
        "leader": endpoints[first_indices[parent]],
        "rank": ranks[parent],
    }
