"""Tests that connected components are the same in one task as over many tasks and iterations."""

import random
from itertools import pairwise

import pytest

from kerbtime.llm import linking
from kerbtime.session import create_literal_df


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_labels_long_chain_skewed_star_and_duplicate_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(1).sample(range(-150, 150), 300)
    leaves = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((2**62, leaf) for leaf in leaves),
        (501, 500),
        (500, 501),
        (600, 600),
    ]
    actual = linking.label_components(
        create_literal_df(spark, edges, "a long, b long")
    ).collect()
    expected = dict.fromkeys(chain, -150) | dict.fromkeys([*leaves, 2**62], 1000)
    assert sorted(actual) == sorted((expected | {500: 500, 501: 500}).items())
