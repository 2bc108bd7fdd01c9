"""Tests that winnowing finds the same overlaps as a brute-force comparison of every window."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from kerbtime.llm import decontamination, queries
from kerbtime.llm.decontamination import drop_contaminated, find_overlap, winnow
from kerbtime.llm.words import WordBatch
from kerbtime.session import create_literal_df
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    with_conflicting_columns,
    documents,
    generate_words,
    prose,
    word_ngrams,
    words_of,
)


def items(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def brute_force_contamination(text, benchmark):
    words = words_of(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        window_size = min(len(words_of(item_text)), 10) or 1
        item_ngrams = set(word_ngrams(words_of(item_text), window_size))
        for start, ngram in enumerate(word_ngrams(words, window_size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + window_size))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(("gram", "sieve_bits"), [(5, 1 << 20), (2, 64), (10, 1 << 20)])
def test_overlap_matches_brute_force_on_repetitive_texts(
    spark, monkeypatch, gram, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(gram)

    def generate_text(n_words):
        return " ".join(
            rng.choices(["a", "B,", "b", "é", "É"], [20, 10, 10, 1, 1], k=n_words)
        )

    benchmark = [
        *enumerate(map(generate_text, [6, 8, 9, 10, 11, 25, 25])),
        (7, "É"),
        (None, "é é"),
    ]
    benchmark += [
        (5, generate_text(12)),
        benchmark[3],
        (8, None),
        (9, "?!"),
        (10, "a " * 30),
    ]
    texts = [generate_text(rng.randint(0, 60)) for _ in range(200)] + [
        None,
        "",
        "É",
        "É",
        "a " * 500,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_by_id(
        find_overlap(docs, items(spark, benchmark), gram=gram).per_document()
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == [
        brute_force_contamination(text, benchmark) for text in texts
    ]


def test_winnowing_keeps_about_two_in_seven_ngrams():
    fingerprints = winnow(WordBatch.of(pa.array([prose(20_000, 1)])), length=10, gram=5)
    assert len(fingerprints.hashes) / 20_000 == pytest.approx(2 / 7, abs=0.01)


def test_matches_extend_to_full_span_and_nine_word_overlaps_are_ignored(spark):
    item_words = generate_words(40, "item")
    rows = [
        (1, f"{prose(300_000, 1)} {' '.join(item_words[5:30]).upper()}"),
        (2, " ".join([*item_words[:9], "other", *item_words[9:18]])),
        *[(3, None), (3, None), (None, "clean")],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = items(spark, [(7, ", ".join(item_words))])
    spans = find_overlap(docs, benchmark).spans
    assert [tuple(row) for row in spans.collect()] == [(1, 7, 300_000, 300_025)]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and sorted(collect_by_id(clean_docs)) == [
        2,
        3,
    ]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "one two")])
    benchmark = items(spark, [(1, "one")])
    assert tuple(find_overlap(docs, benchmark.limit(0)).per_document().first()) == (
        1,
        2,
        0,
        [],
    )
    assert find_overlap(docs.limit(0), benchmark).per_document().count() == 0


def test_digest_sorts_item_ids_as_strings(spark, tmp_path):
    documents(spark, [(1, "x y")]).write.parquet(str(tmp_path / "documents.parquet"))
    items(spark, [(9, "x"), (10, "y")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    row = queries.benchmark_overlap(spark, str(tmp_path)).first()
    assert tuple(row) == (1, 2, 2, 2, sha256(b"10,9").hexdigest(), True)


def test_sample_corpus_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        queries.benchmark_overlap(spark, str(data_dir)), "benchmark_overlap", data_dir
    )
