"""Tests that each pipeline stage consumes the previous stage's output and applies its filter."""

import pytest

import corpus_pipeline
from kerbtime.llm.token_files import read_tokens
from kerbtime.session import create_literal_df
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    apply_random_edits,
    generate_words,
    prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = set(range(100))


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    for name, df in {
        "documents": with_conflicting_columns(
            create_literal_df(spark, docs, DOCUMENTS_SCHEMA)
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {doc_id: prose(400, doc_id) for doc_id in CLEAN_DOC_IDS}
    # Synthetic test data: low-quality documents, duplicates and a leaked benchmark item.
    texts |= {
        doc_id: " | ".join(generate_words(80, doc_id)) for doc_id in range(100, 120)
    }
    texts |= {
        120: None,
        121: "",
        130: texts[1],
        131: " ".join(apply_random_edits(generate_words(400, 2), 3, 0)),
    }
    texts[140] = f"{prose(100_000, 140)} {prose(12, 'item')}"
    sources = ["web", "web", "web", "books", None]
    docs = [
        (doc_id, text, None, sources[doc_id % 5], None)
        for doc_id, text in texts.items()
    ]
    docs += [docs[3], (None, prose(400, "no id"), None, None, None)]
    labels = [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(60, 120)] + [
        (1, None)
    ]
    benchmark_items = [(1, prose(12, "item")), (2, None)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, benchmark_items
    )


def test_each_stage_retains_expected_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]

    assert set(ids_by_stage["quality"]) == CLEAN_DOC_IDS | {130, 131, 140, None}
    assert sorted(ids_by_stage["near_duplicates"]) == sorted(CLEAN_DOC_IDS | {140})
    assert sorted(ids_by_stage["decontamination"]) == sorted(CLEAN_DOC_IDS)
    dropped_ids = CLEAN_DOC_IDS - set(ids_by_stage["mixing"])
    assert 15 <= len(dropped_ids) <= 25 and all(
        doc_id % 5 < 3 for doc_id in dropped_ids
    )
    assert sorted(ids_by_stage["tokens"]) == sorted(ids_by_stage["mixing"])


def test_run_writes_token_files_for_most_of_sample_corpus(spark, samples, tmp_path):
    index = corpus_pipeline.run(spark, str(samples / "sf0.001"), f"{tmp_path}/tokens")
    stored = collect_by_id(read_tokens(spark, f"{tmp_path}/tokens"))
    assert collect_by_id(index).keys() == stored.keys() and 100 < len(stored) < 170


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
