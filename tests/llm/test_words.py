"""Tests that word splitting and hashing match a regex reference regardless of batch contents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from kerbtime.llm.corpus import draw, sample_labelled_docs, deduplicate_by_id
from kerbtime.llm.tasks import split_batches
from kerbtime.llm.words import WordBatch
from kerbtime.session import create_literal_df
from tests.llm.support import with_conflicting_columns, documents, word_ngrams, words_of

TEXTS = st.lists(
    st.none() | st.text("abAB1 .\n\x00é漢", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch.of(pa.array(texts, pa.string()))
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]
    pairs = {
        pair
        for words, hashes in zip(map(words_of, texts), batch.shingles(3), strict=True)
        for pair in zip(
            word_ngrams(words, min(len(words), 3) or 1), hashes.tolist(), strict=True
        )
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_hash_depends_on_every_byte_of_long_word():
    texts = ["x" * pos + "y" + "x" * (999 - pos) for pos in range(1000)]
    assert len(set(WordBatch.of(pa.array(texts)).hashes)) == 1000


def test_split_batches_keeps_rows_intact():
    texts = ["a" * 5000, None, "", "b" * 100, "c" * 100]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert batches == [texts[:1], texts[1:4], texts[4:]]


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")])
    )
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [(1, "b"), (2, None)]


def test_sampling_prefilter_does_not_change_result(spark):
    df = spark.range(50_000)
    sort_key = xxhash64("id")
    assert draw(df, sort_key, 300).collect() == df.orderBy(sort_key).take(300)


def test_labelled_sample_is_bounded_and_excludes_missing_documents(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(20)] * 2)
    labels = [(doc_id, 1) for doc_id in range(10, 500)] + [(1, None), (2, 7), (None, 1)]
    sample = sample_labelled_docs(
        docs, create_literal_df(spark, labels, "doc_id long, label int"), 6
    )
    sampled_ids = [row.doc_id for row in sample.collect()]
    assert len(sampled_ids) == 6 and set(sampled_ids) < set(range(10, 20))
