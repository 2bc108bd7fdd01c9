"""Tests that mixing is earliest-deadline-first and stays within one block of the target weights."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbtime.llm import mixing, queries
from kerbtime.llm.mixing import (
    compute_unimax_weights,
    interleave_sources,
    filter_selected_docs,
    build_pfair_schedule,
)
from kerbtime.session import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support.sessions import get_physical_plan

SCHEMA = "doc_id long, source string, text string"


def reference_edf_schedule(weights, n_slots):
    """Yield the source and block of each slot, scheduling one slot at a time."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        released = [
            source
            for source in shares
            if block_counts[source] // shares[source] <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((block_counts[source] + 1) / shares[source]),
        )
        yield source, block_counts[source]
        block_counts[source] += 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=9))
def test_every_source_stays_within_one_block_of_its_share(weight_values):
    weights = {str(index): weight for index, weight in enumerate(weight_values)}
    block_counts = Counter()
    for entry in build_pfair_schedule(weights):
        assert (
            entry.release <= entry.slot < entry.deadline
            and entry.block == block_counts[entry.source]
        )
        block_counts[entry.source] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    block_counts[source]
                    - Fraction(weight * (entry.slot + 1), sum(weight_values))
                )
                < 1
            )


def test_slots_match_reference_schedule_and_stop_when_a_source_is_exhausted(spark):
    sources = ["web"] * 300 + ["books"] * 40 + [None] * 60
    docs = create_literal_df(
        spark, [(*row, "") for row in enumerate(sources)], SCHEMA
    ).repartition(4)
    weights = {"web": 5, "books": 2, None: 1}
    rows = interleave_sources(docs, weights, block_size=2, size=lit(1)).collect()
    expected = list(reference_edf_schedule(weights, 400))
    assert all(expected[row.slot] == (row.source, row.block) for row in rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    end_slot = expected.index(("books", 20))
    assert Counter(row.slot for row in rows if row.selected) == dict.fromkeys(
        range(end_slot), 2
    )


def test_offsets_accumulate_across_buckets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "STRETCH_BITS", 3)
    rows = [
        (doc_id, "ab"[doc_id % 2], "x" * (1 + doc_id % 17)) for doc_id in range(200)
    ]
    docs = create_literal_df(spark, rows, SCHEMA)
    first, second = (
        interleave_sources(docs.repartition(n_partitions), {"a": 1, "b": 1})
        .orderBy("source", "offset")
        .collect()
        for n_partitions in (1, 5)
    )
    assert first == second
    for _, group in groupby(first, lambda row: row.source):
        source_rows = list(group)
        assert [row.offset for row in source_rows] == [
            0,
            *accumulate(row.size for row in source_rows[:-1]),
        ]


def test_edge_case_rows_all_appear_in_output(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "x" * 10**6),
        (4, "unweighted", "x"),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows + [(3, None, "xy")] * 2, SCHEMA)
    )
    assignments = interleave_sources(
        docs, {"a": 1, None: 1, "absent": 1, "unweighted": 0}, budget=10**7
    )
    actual = sorted(
        (row.doc_id or 0, row.size, row.selected) for row in assignments.collect()
    )
    assert actual == [
        *[(0, 10**6, True), (1, 0, True), (2, 0, True)],
        *[(3, 2, True), (3, 2, True), (4, 1, False)],
    ]
    selected_docs = filter_selected_docs(docs, assignments)
    assert (selected_docs.columns, selected_docs.count()) == (docs.columns, 5)
    assert queries.balanced_mixture(docs.limit(0)).count() == 0


def test_unimax_weights_use_small_sources_fully_and_split_remainder_evenly():
    weights = compute_unimax_weights(
        {"huge": 900, "large": 400, "small": 100}, 500, resolution=100
    )
    assert weights == {"huge": 40, "large": 40, "small": 20}


@pytest.mark.parametrize(
    "weights", [{"a": 0.5}, {"a": -1}, {"a": mixing.MAX_PERIOD + 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        build_pfair_schedule(weights)


def test_mixes_sample_corpus_without_global_sort(spark, samples):
    data_dir = samples / "sf0.01"
    assignments = queries.source_mixture(spark, str(data_dir))
    rows = assignments.collect()
    selected_fraction = sum(row.size for row in rows if row.selected) / sum(
        row.size for row in rows
    )
    assert len(rows) == 1000 and selected_fraction == pytest.approx(
        queries.MIXTURE_FRACTION, abs=0.05
    )
    assert "SinglePartition" not in get_physical_plan(assignments)
    selected_docs = filter_selected_docs(
        spark.read.parquet(str(data_dir / "documents.parquet")), assignments
    )
    assert {row.doc_id for row in selected_docs.collect()} == {
        row.doc_id for row in rows if row.selected
    }
