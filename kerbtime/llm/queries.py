"""Run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from kerbtime.llm import mixing
from kerbtime.llm.corpus import read_table
from kerbtime.llm.decontamination import find_overlap
from kerbtime.llm.licenses import scan_licenses
from kerbtime.llm.near_duplicates import cluster_near_duplicates
from kerbtime.llm.neighbours import find_nearest_neighbours
from kerbtime.llm.passages import remove_duplicate_passages
from kerbtime.llm.quality import QualityModel, score_quality
from kerbtime.llm.token_files import read_tokens, write_tokens
from kerbtime.llm.toxicity import learn_lexicon, score_toxicity
from kerbtime.llm.url_filter import ALLOW, BLOCK, classify_urls
from kerbtime.session import create_literal_df
from kerbtime.sinks.scratch import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# Mixture budget, as a fraction of the total characters in the corpus.
MIXTURE_FRACTION = 0.8
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def quality_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality by a vote of labelled nearest neighbours, with a 25% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored.select(*_prediction_columns(_is_quality_holdout(), QUALITY_THRESHOLD))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a source-balanced mixture."""
    return balanced_mixture(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page."""
    rules = create_literal_df(spark, URL_RULES.items(), "rule string, verdict string")
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity with a lexicon extended from the labels, with a 20% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = _fold(5) == 0
    labels = read_table(spark, sf_dir, "labels").where(~is_holdout)
    lexicon = learn_lexicon(docs, labels.select("doc_id", col("toxic").alias("label")))
    return score_toxicity(docs, lexicon).select(
        *_prediction_columns(is_holdout, TOXICITY_THRESHOLD), "terms"
    )


def token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    return written_tokens(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    report = find_overlap(docs, benchmark).per_document()
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest neighbours of every 20th embedding by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    query_vectors = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_duplicate_passages(read_table(spark, sf_dir, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the labels outside the holdout set."""
    train_labels = labels.where(~_is_quality_holdout()).select(
        "doc_id", col("quality").alias("label")
    )
    return QualityModel.fit(docs, train_labels)


def balanced_mixture(docs: DataFrame) -> DataFrame:
    """Build a mixture of ``MIXTURE_FRACTION`` of the text by downsampling the largest sources."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", length("text").alias("size")), "sizes"
    )
    source_sizes = mixing.get_source_sizes(doc_sizes, col("size"))
    budget = MIXTURE_FRACTION * sum(source_sizes.values())
    weights = mixing.compute_unimax_weights(source_sizes, budget)
    return mixing.interleave_sources(
        doc_sizes, weights, budget=budget, size=col("size")
    )


def written_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write token files to a new folder and read back each document's offset, length and CRC32."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_tokens(docs, folder, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _fold(4) == 2


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_holdout.alias("held_out"), col("score"), predicted]
