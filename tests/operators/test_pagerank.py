"""Test PageRank against a direct solve, on a sparse graph where substitution eliminates most equations."""

from itertools import pairwise

import numpy as np
import pytest

from kerbtime.operators.pagerank import pagerank
from kerbtime.session import create_literal_df

NUM_NODES = 100
HUB_NODE = 0


def test_handles_cycles_chains_self_loops_dangling_nodes_and_hub(spark):
    cycle_edges = [(src, dst, 3) for src, dst in pairwise([*range(30), HUB_NODE])]
    round_trip = [HUB_NODE, *range(30, 60), *range(58, 29, -1), HUB_NODE]
    chain_edges = [(src, dst, 1 + src % 4) for src, dst in pairwise(round_trip)]
    hub_edges = [(n, HUB_NODE, 1) for n in range(60, 80)] + [
        (HUB_NODE, n, 2) for n in range(70, 90)
    ]
    loop_edges = [(5, 5, 9), (90, 90, 1), (91, 92, 1), (92, 91, 1)]
    edges = [*cycle_edges, *chain_edges, *hub_edges, *loop_edges, *cycle_edges[:3]]

    weights = np.zeros((NUM_NODES, NUM_NODES))
    for source, target, weight in edges:
        weights[target, source] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(NUM_NODES) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(NUM_NODES, 0.15 / NUM_NODES))

    result_df = pagerank(
        spark.range(NUM_NODES).toDF("node"),
        create_literal_df(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-8
    )
