"""Score text quality with a k-nearest-neighbours vote over labelled examples.

Each text is a bag of hashed terms. Terms are weighted by inverse document frequency (IDF) over the
whole corpus and projected onto the top singular vectors of the labelled examples: latent semantic
analysis (Deerwester et al., 1990). The example vectors are broadcast, exact cosine similarities are
computed in blocks, and each document's nearest examples vote, weighted by similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log

from kerbtime.llm.corpus import sample_labelled_docs
from kerbtime.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_partitions,
    map_chunks,
    split_batches,
)
from kerbtime.llm.words import TOKEN_TRANSLATION_TABLE, WordBatch
from kerbtime.sinks.scratch import Scratch

# Each token yields three terms: its hash bucket, its shape, and whether it repeats earlier text.
TOKEN_TERMS = 512
# Down-weight token terms, since topic is a weaker quality signal than structure.
TOKEN_WEIGHT = 0.25
_CHARACTER_CLASSES = [
    str.islower,
    str.isupper,
    str.isdigit,
    ".,;:".__contains__,
    "!?".__contains__,
]
_SYMBOL = len(_CHARACTER_CLASSES)
_BEYOND_ASCII = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, predicate in enumerate(_CHARACTER_CLASSES)
                if predicate(chr(byte))
            ),
            _SYMBOL,
        )
        for byte in range(0x80)
    ]
    + [_BEYOND_ASCII] * 0x80
)
_SHAPE_DIMS = (_BEYOND_ASCII + 1, _BEYOND_ASCII + 1, 5)
SHAPE_TERMS = int(np.prod(_SHAPE_DIMS))
REPEAT_TERMS = 3
N_TERMS = TOKEN_TERMS + SHAPE_TERMS + REPEAT_TERMS

# Each fit task returns an N_TERMS x N_TERMS matrix to the driver.
NUM_FIT_TASKS = 4
COSINES_AT_ONCE = 1 << 20
# Tolerance for cosine ties, so results do not depend on floating-point summation order.
EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A latent-space projection and the labelled examples as unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 10_000,
        dimensions: int = 48,
        neighbours: int = 5,
    ) -> Self:
        """Fit the model on the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

        At most ``max_examples`` are sampled, which bounds the fit cost and broadcast size. IDF is
        computed over all documents. Duplicate examples are merged into one with their mean label.
        """
        term_weights = _compute_idf(docs)
        term_weights[:TOKEN_TERMS] *= TOKEN_WEIGHT
        with Scratch(docs.sparkSession, "examples") as scratch:
            vectorize_udf = make_arrow_udf(
                docs.sparkSession, _pack_term_vectors, "binary"
            )
            sample = scratch.save(
                sample_labelled_docs(docs, labels, max_examples)
                .select(vectorize_udf("text").alias("bag"), "label")
                .groupBy("bag")
                .agg(avg("label").alias("label"))
            ).rows.coalesce(NUM_FIT_TASKS)
            projection = term_weights[:, None] * _top_singular_vectors(
                sample, term_weights, dimensions
            )
            examples = _embed_examples(sample, projection)
        return cls(
            projection, examples[:, :-1].copy(), examples[:, -1].copy(), neighbours
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space; a text with no terms maps to zero."""
        return _l2_normalize(compute_term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each vector's nearest examples, weighted by cosine similarity.

        Ties with the k-th neighbour are included; examples with no positive similarity are not.
        """
        scores = np.zeros(len(vectors))
        if not len(self.examples):
            return scores
        kth = max(len(self.examples) - self.neighbours, 0)
        block_size = max(COSINES_AT_ONCE // len(self.examples), 1)
        for start in range(0, len(vectors), block_size):
            cosines = vectors[start : start + block_size] @ self.examples.T
            cutoffs = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - EPSILON, EPSILON
            )
            query_idx, example_idx = np.nonzero(cosines >= cutoffs[:, None])
            weights = cosines[query_idx, example_idx]
            positive_weight = np.bincount(
                query_idx, weights * self.labels[example_idx], len(cosines)
            )
            total_weight = np.bincount(query_idx, weights, len(cosines))
            scores[start : start + block_size] = positive_weight / np.maximum(
                total_weight, EPSILON
            )
        return scores.round(9)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed only from each row's full ``text``.

    A text similar to no example scores 0, including null or blank texts and all texts if the model
    has no examples. Duplicate rows are kept, an empty input stays empty, and an existing ``score``
    column is overwritten.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.where(_score_column(docs, model) >= threshold)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term counts, so length does not affect the cosines."""
    tokens = WordBatch.of(texts, TOKEN_TRANSLATION_TABLE)
    data = np.frombuffer(tokens.data, np.uint8)
    text_idx = np.repeat(np.arange(len(texts)), tokens.counts)
    length_buckets = (
        np.minimum(np.frexp(tokens.stops - tokens.starts)[1], _SHAPE_DIMS[2]) - 1
    )
    boundary_classes = (
        _BYTE_TO_CLASS[data[tokens.starts]],
        _BYTE_TO_CLASS[data[tokens.stops - 1]],
    )
    shapes = np.ravel_multi_index((*boundary_classes, length_buckets), _SHAPE_DIMS)
    counts = [
        _count_terms(
            text_idx,
            (tokens.hashes % TOKEN_TERMS).astype(np.int64),
            len(texts),
            TOKEN_TERMS,
        ),
        _count_terms(text_idx, shapes, len(texts), SHAPE_TERMS),
        _count_repetitions(tokens, text_idx),
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _count_terms(
    text_idx: np.ndarray, terms: np.ndarray, n_texts: int, n_terms: int
) -> np.ndarray:
    return np.bincount(text_idx * n_terms + terms, minlength=n_texts * n_terms).reshape(
        -1, n_terms
    )


def _count_repetitions(tokens: WordBatch, text_idx: np.ndarray) -> np.ndarray:
    """Count each text's distinct trigrams, repeated trigrams and consecutive duplicate tokens."""
    trigrams = tokens.shingles(3)
    n_repeated = np.array(
        [np.count_nonzero(np.diff(np.sort(hashes)) == 0) for hashes in trigrams]
    )
    repeats_previous = (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    n_distinct = np.array([len(hashes) for hashes in trigrams]) - n_repeated
    return np.column_stack(
        [
            n_distinct,
            n_repeated,
            np.bincount(text_idx[1:][repeats_previous], minlength=len(trigrams)),
        ]
    )


def _pack_term_vectors(texts: pa.Array) -> list[bytes]:
    return [vector.tobytes() for vector in compute_term_vectors(texts)]


def _unpack_term_vectors(packed_vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed_vectors.to_pylist()), np.float32).reshape(
        -1, N_TERMS
    )


def _top_singular_vectors(
    sample: DataFrame, term_weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of the weighted term vectors via their Gram matrix."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((N_TERMS, N_TERMS))
        for chunk in split_batches(batches):
            weighted = _l2_normalize(_unpack_term_vectors(chunk["bag"]) * term_weights)
            gram += weighted.T @ weighted
        yield {"part": [gram.tobytes()]}

    parts = map_partitions(sample, compute_partial_gram, "part binary").collect()
    gram = sum((np.frombuffer(part) for (part,) in parts), np.zeros(N_TERMS**2))
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(N_TERMS, N_TERMS))
    return eigenvectors[:, eigenvalues > EPSILON][:, -dimensions:]


def _embed_examples(sample: DataFrame, projection: np.ndarray) -> np.ndarray:
    """Return one row per example: its unit vector followed by its label."""

    def embed(chunk: pa.RecordBatch) -> Columns:
        vectors = _l2_normalize(_unpack_term_vectors(chunk["bag"]) @ projection)
        return {
            "row": [row.tobytes() for row in np.column_stack([vectors, chunk["label"]])]
        }

    rows = sorted(row for (row,) in map_chunks(sample, embed, "row binary").collect())
    return np.frombuffer(b"".join(rows)).reshape(-1, projection.shape[1] + 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freq, n_docs = np.zeros(N_TERMS, np.int64), 0
        for chunk in split_batches(batches):
            doc_freq += np.count_nonzero(compute_term_vectors(chunk["text"]), axis=0)
            n_docs += chunk.num_rows
        yield {
            "term": np.arange(N_TERMS),
            "holders": doc_freq,
            "n_docs": np.full(N_TERMS, n_docs),
        }

    counts = map_partitions(
        docs.select("text"),
        count_doc_frequencies,
        "term long, holders long, n_docs long",
    )
    smoothed_idf = 1 + log((1 + F.sum("n_docs")) / (1 + F.sum("holders")))
    idf_by_term = dict(counts.groupBy("term").agg(smoothed_idf).collect())
    return np.array([idf_by_term.get(term, 1.0) for term in range(N_TERMS)])


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        return broadcast_model.value.vote(broadcast_model.value.embed(texts))

    return make_arrow_udf(docs.sparkSession, score, "double")("text")
