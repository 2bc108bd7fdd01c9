"""Tests that passage deduplication removes exact and near duplicates and keeps unique text."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbtime.llm import queries
from kerbtime.llm.alignment import matches_in_band
from kerbtime.llm.compact_windows import compact_windows, fast_isin, find_similar_spans
from kerbtime.llm.corpus import read_table
from kerbtime.llm.passages import (
    PassageSearchConfig,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from kerbtime.llm.probes import choose_probes, prefilter_runs
from kerbtime.llm.spans import find_overlaps_at_depth
from kerbtime.llm.words import WordBatch, ngram_hashes
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    generate_words,
    prose,
    word_ngrams,
    words_of,
)
from tests.support.executions import recorded
from tests.support.sessions import inject_first_attempt_failure


def find_verbatim_words(texts, ngram_size):
    """Return (doc_id, position) for each word in an n-gram that occurs in an earlier document."""
    first_doc_ids, duplicates = {}, set()
    for doc_id, text in sorted(texts):
        for start, ngram in enumerate(word_ngrams(words_of(text.lower()), ngram_size)):
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id:
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return duplicates


def find_repeated_words(texts, config):
    """Return (doc_id, position) for each word removed by a brute-force all-pairs comparison."""
    ids, texts = zip(*sorted(texts), strict=True)
    shingles = WordBatch.of(pa.array(texts)).shingles(config.shingle_words)
    duplicates = set()
    hashed = zip(
        ids,
        shingles,
        (ngram_hashes(target, config.width) for target in shingles),
        strict=True,
    )
    for (_, source, source_runs), (doc_id, target, target_runs) in combinations(
        hashed, 2
    ):
        if fast_isin(target, source).sum() < config.needed:
            continue
        verbatim = fast_isin(target_runs, source_runs)
        starts, stops = find_similar_spans(
            target, source, verbatim, config.width, config.needed
        )
        for start, stop in zip(starts, stops + config.shingle_words - 1, strict=True):
            duplicates.update((doc_id, pos) for pos in range(start, stop))
    return duplicates


def make_partial_quotes(words):
    """Build texts that together repeat every shingle of ``words`` but contain no full passage."""
    quotes = (
        " ".join(words[max(start, 0) : start + 20])
        for start in range(-15, len(words) - 4, 2)
    )
    return [f"{prose(50, quote)} {quote} {prose(50, [quote])}" for quote in quotes]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), min_size=4, max_size=40), max_size=4),
    st.integers(1, 4),
)
def test_compact_windows_yield_each_sliding_window_minimum_once(sequences, width):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    actual = [
        (pos, values[root])
        for root, start, stop in zip(
            *compact_windows(values << 32, lengths, width), strict=True
        )
        for pos in range(start, stop)
    ]
    expected = [
        min(window) for sequence in sequences for window in word_ngrams(sequence, width)
    ]
    assert [minimum for _, minimum in sorted(actual)] == expected


@pytest.mark.parametrize("piece_runs", [7, 1000])
def test_finds_only_exact_duplicates_in_repetitive_texts(spark, piece_runs):
    rng = random.Random(piece_runs)
    phrases = [prose(rng.randint(3, 8), seed) for seed in range(7)] + ["la la la la la"]
    texts = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(0, 14)))) for n in range(80)
    ]
    config = PassageSearchConfig(
        min_words=18, shingle_words=3, threshold=1, piece_runs=piece_runs
    )
    spans = find_duplicate_passages(
        inject_first_attempt_failure(documents(spark, texts)), config
    ).collect()
    actual = {(row.doc_id, pos) for row in spans for pos in range(row.start, row.stop)}
    assert actual == find_verbatim_words(texts, 18) != set()


def test_removes_expected_passages(spark):
    words = generate_words(200, "passage")
    passage = " ".join(words)
    edited = " ".join([*words[:70], "changed", *words[71:140], "added", *words[140:]])
    texts = {
        1: f"Première. {passage}.",
        2: f"Début: {passage.upper()}! Fin é.",
        3: f"{prose(30, 3)} {edited} {prose(30, 33)}",
        4: f"{prose(30, 4)} {' '.join(words[:49])} {prose(30, 44)}",
        5: " ".join(words[100:150]),
        6: f"{prose(200_000, 6)} {passage}",
        7: f"{prose(60, 7)} " * 40,
        8: " ".join(random.Random(8).sample(words, 200)),
        9: None,
        10: "",
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (7, texts[7]), (None, passage)])
    )
    actual = collect_by_id(remove_duplicate_passages(docs))
    spans = {
        doc_id: [tuple(span) for span in row.passages] for doc_id, row in actual.items()
    }
    assert {doc_id: doc_spans for doc_id, doc_spans in spans.items() if doc_spans} == {
        2: [(1, 201, 1)],
        3: [(30, 231, 1)],
        5: [(0, 50, 1)],
        6: [(200_000, 200_200, 1)],
    }
    deduplicated = {2: "Début: Fin é.", 3: f"{prose(30, 3)} {prose(30, 33)}", 5: ""}
    deduplicated[6] = f"{prose(200_000, 6)} "
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | deduplicated
    assert {doc_id for doc_id, row in actual.items() if row.shares_passage} == {
        1,
        2,
        3,
        5,
        6,
    }
    assert (actual[2].n_words, actual[2].n_removed) == (203, 200)


def test_common_passage_is_attributed_to_first_document(spark):
    texts = [
        (n, f"{prose(19, n)} {n} {prose(60, 'common')} {n}") for n in range(1, 1001)
    ]
    spans = find_duplicate_passages(documents(spark, texts)).collect()
    assert sorted(map(tuple, spans)) == [
        (doc_id, 1, 20, 80) for doc_id in range(2, 1001)
    ]


def test_finds_near_duplicate_source_despite_earlier_partial_quotes(spark):
    words = generate_words(80, "quoted")
    texts = [
        (100, " ".join(words)),
        (200, " ".join([*words[:40], "changed", *words[41:]])),
    ]
    spans = find_duplicate_passages(
        documents(spark, [*enumerate(make_partial_quotes(words)), *texts])
    ).collect()
    assert [tuple(span) for span in spans] == [(200, 100, 0, 80)]


def test_near_duplicates_of_frequently_quoted_text_match_brute_force(spark):
    words = generate_words(120, "versions")
    versions = [" ".join(apply_random_edits(words, 5, seed)) for seed in range(150)]
    texts = list(enumerate(make_partial_quotes(words) + versions))
    spans = find_duplicate_passages(documents(spark, texts)).collect()
    actual = {(row.doc_id, pos) for row in spans for pos in range(row.start, row.stop)}
    assert (
        actual
        == find_repeated_words(texts, PassageSearchConfig())
        > find_verbatim_words(texts, 50)
    )


@pytest.mark.parametrize(("n_words", "removed"), [(45, False), (49, False), (60, True)])
def test_boilerplate_between_unique_words_needs_no_probes(n_words, removed):
    doc_freqs = np.zeros(146, np.int64)
    keep_mask = np.ones(150, bool)
    doc_freqs[40 : 40 + n_words - 4], keep_mask[40 : 40 + n_words] = (
        1_000_000,
        not removed,
    )
    positions, max_freqs = choose_probes(doc_freqs, keep_mask, np.arange(101), 46, 41)
    assert not len(positions) and not max_freqs.any()


def stretches_of(target, source):
    target, source = WordBatch.of(pa.array([target, source])).shingles(5)
    verbatim = fast_isin(ngram_hashes(target, 46), ngram_hashes(source, 46))
    return list(zip(*find_similar_spans(target, source, verbatim, 46, 41), strict=True))


@pytest.mark.parametrize("phrase_at", [31, 35, 41, 44])
def test_finds_near_duplicate_when_source_repeats_a_phrase(phrase_at):
    words = generate_words(80, "twice")
    source = " ".join([*words[phrase_at : phrase_at + 5], prose(30, "between"), *words])
    assert stretches_of(" ".join([*words[:40], "changed", *words[41:]]), source) == [
        (0, 76)
    ]


def test_short_repetition_does_not_match_longer_one():
    assert stretches_of("la " * 60, f"{prose(30, 1)} {'la ' * 40} {prose(30, 2)}") == []


def test_long_repetition_avoids_per_window_alignment():
    with patch(
        "kerbtime.llm.compact_windows.matches_in_band", wraps=matches_in_band
    ) as alignment_spy:
        assert stretches_of("la " * 500, f"{prose(30, 1)} {'la ' * 47}") == [(0, 496)]
        assert stretches_of("la " * 500, f"{prose(30, 1)} {'la ' * 40}") == []
    assert alignment_spy.call_count < 50


def test_search_shuffles_rows_per_chunk_not_per_word(spark):
    texts = [(n, f"{prose(800, n)} {n} {prose(100, 'common')}") for n in range(200)]
    with recorded(spark) as executions:
        assert find_duplicate_passages(documents(spark, texts)).count() == 199
    assert executions.shuffled_rows < 30 * len(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), min_size=30, max_size=30),
    st.lists(st.integers(0, 31), max_size=4),
)
def test_prefilter_only_drops_runs_without_probes(doc_freqs, kept_positions):
    doc_freqs = np.array(doc_freqs)
    keep_mask = np.isin(np.arange(32), kept_positions)
    runs = np.arange(23)
    _, max_freqs = choose_probes(doc_freqs, keep_mask, runs, 8, 6)
    assert set(runs[max_freqs > 0]) <= set(
        prefilter_runs(doc_freqs, keep_mask, runs, 8, 6)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 9), st.integers(1, 5))),
    st.integers(1, 3),
)
def test_overlaps_at_depth_match_brute_force_coverage(intervals, depth):
    groups = np.array([group for group, _, _ in intervals], np.int64)
    spans = np.array(
        [(start, start + size) for _, start, size in intervals],
        [("start", int), ("stop", int)],
    )
    covered = [
        (group, start + offset)
        for group, start, size in intervals
        for offset in range(size)
    ]
    overlaps = zip(*find_overlaps_at_depth(groups, spans, depth), strict=True)
    actual = [
        (group, pos) for group, start, stop in overlaps for pos in range(start, stop)
    ]
    assert actual == sorted({pos for pos in covered if covered.count(pos) >= depth})


def test_handles_empty_table(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0


def test_removes_all_exact_duplicates_and_no_unique_text_from_sample_corpus(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    actual = collect_by_id(queries.repeated_passages(spark, data_dir))
    removed = set()
    seen_shingles = set()
    for doc_id, text in sorted(texts):
        words = words_of(text.lower())
        for span in actual[doc_id].passages:
            removed.update((doc_id, pos) for pos in range(span.start, span.stop))
            is_seen = [
                shingle in seen_shingles
                for shingle in word_ngrams(words[span.start : span.stop], 5)
            ]
            assert len(is_seen) >= 46 and np.mean(is_seen) >= 0.8
        seen_shingles.update(word_ngrams(words, 5))
    assert find_verbatim_words(texts, 50) < removed
