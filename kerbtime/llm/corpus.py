"""Shared helpers for reading corpus tables and deduplicating, filtering and sampling by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from kerbtime.operators.joins import splittable_join
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import materialize


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``content_col`` value per id.

    The id column is scanned first, so the content is shuffled only if there are duplicate ids.
    """
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(col("count") > 1).isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content_col, to_json(row_struct)))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def get_unique_texts(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per integer ``doc_id``, selected by ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_utf8_text())
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``excluded_df``.

    The excluded ids are materialized first, so the broadcast decision uses their actual size.
    """
    excluded_ids_df = broadcast_if_small(
        materialize(excluded_df.select("doc_id"), "unwanted")
    )
    valid_df = docs.where(col("doc_id").isNotNull())
    return valid_df.join(
        excluded_ids_df, valid_df["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )


def draw(
    df: DataFrame, key_hash: Column, sample_size: int, n_rows: int | None = None
) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows with the lowest 64-bit ``key_hash``.

    A prefilter keeps about twice the sample size overall, so that each task does not have to send
    ``sample_size`` rows to the final merge.
    """
    fraction = (2 * sample_size + 100) / max(
        df.count() if n_rows is None else n_rows, 1
    )
    cutoff = min(int(2**64 * fraction), 2**64 - 1) - 2**63
    return df.where(key_hash <= cutoff).orderBy(key_hash).limit(sample_size)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored. If an id
    has multiple labels or texts, the maximum of each is used.
    """
    valid_labels_df = (
        labels.where(col("label").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").cast("int").alias("label"))
    )
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_utf8_text())
    matched_labels_df = splittable_join(
        valid_labels_df, texts_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sampled_labels_df = draw(matched_labels_df, xxhash64("doc_id"), max_rows)
    examples_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    return examples_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
