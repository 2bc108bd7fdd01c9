"""Tests that quality scores match exact k-NN voting and generalize to unseen documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from kerbtime.llm import quality, queries
from kerbtime.llm.corpus import read_table
from kerbtime.llm.quality import QualityModel, filter_by_quality, score_quality
from kerbtime.session import create_literal_df
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    generate_words,
    prose,
)
from tests.support.sessions import get_physical_plan

LABELS_SCHEMA = "doc_id long, label int"


def junk(count, seed):
    """Generate one of three kinds of synthetic low-quality text, selected by the seed."""
    words = generate_words(count, seed)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * count)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (doc_id, (prose if doc_id % 2 else junk)(60, doc_id)) for doc_id in range(60)
    ]
    labels = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    return QualityModel.fit(with_conflicting_columns(documents(spark, texts)), labels)


def test_batched_voting_matches_brute_force_knn(model, monkeypatch):
    monkeypatch.setattr(quality, "COSINES_AT_ONCE", 200)
    texts = [f"{prose(5 * seed, seed)} {junk(40, seed)}" for seed in range(100, 120)]
    vectors = model.embed(pa.array([text[-700:] for text in texts]))
    expected = []
    for vector in vectors:
        cosines = np.array([vector @ example for example in model.examples])
        nearest = np.argsort(cosines)[-model.neighbours :]
        expected.append(np.average(model.labels[nearest], weights=cosines[nearest]))
    assert model.vote(vectors) == pytest.approx(expected, abs=1e-8)


def test_tied_neighbours_all_vote_weighted_by_cosine_similarity():
    examples = np.array([[1.0, 0.0], [0.6, 0.8], [0.6, -0.8], [-1.0, 0.0]])
    model = QualityModel(
        np.eye(2), examples, np.array([1.0, 0.0, 1.0, 1.0]), neighbours=2
    )
    assert model.vote(np.array([[1.0, 0.0]])) == pytest.approx([1.6 / 2.2])


def test_scores_edge_case_rows_and_tail_of_long_text(spark, model):
    clean_text = prose(80, "new")
    junk_tail_text = prose(2_000, "head") + " " + junk(200_000, 300)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, junk_tail_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = [
        (row.doc_id or 0, row.score) for row in score_quality(docs, model).collect()
    ]
    assert sorted(scores) == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, 0)]
    filtered_df = filter_by_quality(docs, model, 0.7)
    assert (filtered_df.columns, filtered_df.count(), filtered_df.first().score) == (
        docs.columns,
        3,
        "extra",
    )


def test_scoring_does_not_shuffle(spark, samples, model):
    docs = read_table(spark, str(samples / "sf0.001"), "documents")
    assert "Exchange" not in get_physical_plan(score_quality(docs, model))


def test_model_without_training_examples_scores_zero(spark):
    empty_model = QualityModel.fit(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "some text")]), empty_model).first().score
        == 0
    )
    assert score_quality(documents(spark, []), empty_model).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    scored = queries.quality_votes(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_correct = (col("predicted") == col("quality")).cast("int")
    per_class = (
        scored.where("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct))
    )
    assert [recall >= 0.95 for _, recall in per_class.collect()] == [True, True]

    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = (
        read_table(spark, data_dir, "documents").select("doc_id", "text").repartition(5)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(queries.quality_votes(spark, str(tmp_path))) == collect_by_id(
        scored
    )
