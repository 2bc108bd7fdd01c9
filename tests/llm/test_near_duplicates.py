"""Tests that near-duplicate clusters match those from a full all-pairs alignment."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbtime.llm import near_duplicates, queries
from kerbtime.llm.alignment import meets_alignment_threshold
from kerbtime.llm.corpus import read_table
from kerbtime.llm.near_duplicates import cluster_near_duplicates
from kerbtime.llm.order_minhash import (
    OrderMinHash,
    label_occurrences,
    difference_lower_bounds,
    parity_bitmap,
)
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    generate_words,
    prose,
    word_ngrams,
)
from tests.support.sessions import inject_first_attempt_failure

SYMBOL_SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=30)


def reference_similarity(a, b):
    """Return the fraction of matches in the optimal alignment, using the full LCS table."""
    codes = {symbol: index for index, symbol in enumerate(b)}
    b_codes = np.array([codes[symbol] for symbol in b])
    row = np.zeros(len(b) + 1, int)
    for symbol in a:
        diagonal = row[:-1] + (b_codes == codes.get(symbol))
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], diagonal))
    return Fraction(int(row[-1]), len(a) + len(b) - int(row[-1]))


def expected_class_ids(texts):
    shingles, class_ids = [word_ngrams(words, 5) for words in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        low, high = sorted([class_ids[a], class_ids[b]])
        is_candidate = low != high and not set(shingles[a]).isdisjoint(shingles[b])
        if is_candidate and reference_similarity(shingles[a], shingles[b]) >= Fraction(
            4, 5
        ):
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return class_ids


def actual_class_ids(docs):
    return [
        row.class_id
        for _, row in sorted(collect_by_id(cluster_near_duplicates(docs)).items())
    ]


@pytest.fixture(scope="module")
def families():
    """Generate repeatedly edited copies, so that similarities fall on both sides of the threshold."""
    rng, texts = random.Random(3), []
    for family_id, size in enumerate([70, 20, 5, 2, 2, 1]):
        members = [generate_words(rng.randint(60, 120), family_id)]
        while len(members) < size:
            members.append(
                apply_random_edits(rng.choice(members), rng.randint(0, 4), rng.random())
            )
        texts += members
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(SYMBOL_SEQUENCES, SYMBOL_SEQUENCES, st.sampled_from([2, 5, 8, 10]))
def test_banded_alignment_matches_full_alignment(a, b, tenths):
    assert meets_alignment_threshold(a, b, tenths / 10) == (
        reference_similarity(a, b) >= Fraction(tenths, 10)
    )


@pytest.mark.parametrize("seed", range(4))
def test_threshold_is_exact_for_long_alignments(seed):
    a = random.Random(seed).choices("abcdefgh", k=1500)
    b = apply_random_edits([*a[120:], *a[:120]], 40, seed)
    similarity = float(reference_similarity(a, b))
    assert meets_alignment_threshold(
        a, b, similarity
    ) and not meets_alignment_threshold(a, b, similarity + 1e-4)


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from(generate_words(40, 0)), min_size=1, max_size=200)] * 2
)
def test_bitmap_lower_bound_never_exceeds_true_difference(a, b):
    shingles = OrderMinHash(shingle_words=1).shingles(
        pa.array([" ".join(a), " ".join(b)])
    )
    bitmaps = [
        parity_bitmap(label_occurrences(doc_shingles)) for doc_shingles in shingles
    ]
    (bound,) = difference_lower_bounds(bitmaps, np.array([0]), np.array([1]))
    assert (
        bound <= (Counter(a) - Counter(b)).total() + (Counter(b) - Counter(a)).total()
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [prose(100, seed) for seed in range(10)]
    texts = [
        " ".join(variant)
        for variant in (parts, [*parts, "more"], parts[::-1], parts * 4)
    ]
    sketch = OrderMinHash()
    base_keys, *variant_keys = sketch.band_keys(sketch.shingles(pa.array(texts)))
    longer, reversed_, repeated = ((base_keys == keys).mean() for keys in variant_keys)
    assert longer > 0.9 and reversed_ < 0.1 and repeated < 0.1


def test_clusters_match_brute_force_despite_task_failures(spark, families):
    docs = documents(spark, enumerate(map(" ".join, families)))
    assert actual_class_ids(inject_first_attempt_failure(docs)) == expected_class_ids(
        families
    )


def test_final_pass_alone_finds_every_edge_in_split_buckets(
    spark, families, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    empty_pairs = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_duplicates, "_promising_pairs", lambda *_: empty_pairs)
    docs = documents(spark, enumerate(map(" ".join, families)))
    assert actual_class_ids(docs) == expected_class_ids(families)


def test_skewed_groups_need_few_alignments_per_text(spark, monkeypatch):
    base = generate_words(200, "base")
    boilerplate = generate_words(140, "boilerplate")
    texts = [apply_random_edits(base, 1, seed) for seed in range(600)]
    texts += [boilerplate + generate_words(60, seed) for seed in range(600)] + [
        base
    ] * 600
    pair_counts = []
    original_verified = near_duplicates._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    class_ids = actual_class_ids(documents(spark, enumerate(map(" ".join, texts))))
    assert class_ids == [0] * 600 + list(range(600, 1200)) + [0] * 600
    assert sum(pair_counts) <= 2 * 601


def test_texts_just_below_threshold_skip_pairwise_comparison(spark, monkeypatch):
    texts = [f"{prose(174, 'boilerplate')} {prose(26, seed)}" for seed in range(300)]
    member_counts = []
    original_pairs_in_tiles = near_duplicates._pairs_in_tiles

    def spy_pairs_in_tiles(members, *args):
        member_counts.append(members.count())
        return original_pairs_in_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "_pairs_in_tiles", spy_pairs_in_tiles)
    assert actual_class_ids(documents(spark, enumerate(texts))) == list(range(300))
    assert member_counts[0] > 300 and member_counts[1] == 0


def test_edge_case_rows(spark):
    long_words = generate_words(150_000, "long")
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "Two words"),
            (5, "TWO, words."),
            (6, "two"),
        ],
        *[
            (7, " ".join(long_words)),
            (8, " ".join(apply_random_edits(long_words, 50, 1))),
        ],
        *[(9, " ".join(long_words[:100_000] + generate_words(50_000, "other end")))],
        *[(10, "a"), (10, "two"), (10, "two"), (None, "two")],
    ]
    actual = collect_by_id(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert sorted(map(tuple, actual.values())) == [
        *[(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 2), (5, 4, 2)],
        *[(6, 6, 2), (7, 7, 2), (8, 7, 2), (9, 9, 1), (10, 6, 2)],
    ]


def test_exact_duplicates_in_sample_corpus_share_a_cluster(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = collect_by_id(read_table(spark, data_dir, "documents"))
    clusters = collect_by_id(queries.near_duplicates(spark, data_dir))
    assert clusters.keys() == docs.keys()
    pairs = {(docs[doc_id].text, clusters[doc_id].class_id) for doc_id in docs}
    assert len(pairs) == len({text for text, _ in pairs}) < len(docs)
