"""Detect benchmark contamination in training documents using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting",
SIGMOD 2003. The minimum k-gram hash in each sliding window of words is selected as a fingerprint.
The selection depends only on the window, so two texts that share a window also share its
fingerprint and there are no false negatives. Corpus and benchmark are joined on fingerprint, and
each candidate match is expanded to its surrounding windows, which are compared word for word.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z are lowercased.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
)

from kerbtime.llm.arrays import concat_ranges
from kerbtime.llm.corpus import (
    deduplicate_by_id,
    get_unique_texts,
    sanitize_utf8_text,
    exclude_doc_ids,
)
from kerbtime.llm.spans import merge_spans
from kerbtime.llm.tasks import make_arrow_udf
from kerbtime.llm.words import WordBatch, ngram_hashes
from kerbtime.operators.joins import splittable_join
from kerbtime.operators.sizes import broadcast_if_small
from kerbtime.sinks.scratch import materialize

# A bitset, capped at 32 MB, filters out most corpus fingerprints before the join.
BITSET_BITS_PER_FINGERPRINT = 1024
MAX_SIEVE_BITS = 1 << 28

# A seed is a fingerprint plus the words of the consecutive windows that selected it.
_WINNOWED_SCHEMA = (
    "struct<n_words: long,"
    " seeds: array<struct<fingerprint: long, start: long, length: int, context: string>>>"
)


class Fingerprints(NamedTuple):
    """Fingerprint hashes with the word offsets of the first and last window that selected each."""

    length: int
    hashes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def where(self, mask: np.ndarray) -> "Fingerprints":
        """Filter the fingerprints by a boolean mask."""
        return Fingerprints(
            self.length, self.hashes[mask], self.firsts[mask], self.lasts[mask]
        )


@dataclass(frozen=True)
class BenchmarkOverlap:
    """The overlap between a corpus and a benchmark."""

    sizes: DataFrame
    """``doc_id`` and ``n_words`` of every document."""
    spans: DataFrame
    """``doc_id``, ``item_id``, and ``start`` and ``stop`` word offsets of each maximal match."""

    def per_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (words in any span) and sorted ``item_ids``."""
        item_ids = collect_set("item_id").alias("item_ids")
        hits = (
            merge_spans(self.spans, ["doc_id"], item_ids)
            .groupBy("doc_id")
            .agg(
                F.sum(col("stop") - col("start")).alias("n_hit"),
                array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
            )
        )
        return self.sizes.join(hits, "doc_id", "left").select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        )


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> BenchmarkOverlap:
    """Find every occurrence of ``window`` consecutive words of a benchmark item.

    Items shorter than ``window`` must match in full. ``benchmark`` has ``item_id`` and ``text``.
    ``gram`` affects performance only, never the result. A null text has no words. Duplicate items
    are allowed, and an item with a null id counts towards matched words but is not listed.
    Documents with a null id are dropped, and duplicate ids resolve to the maximum text. Texts are
    not truncated, other columns are ignored, and an empty benchmark produces no matches.
    """
    spark = docs.sparkSession

    def extract_seeds(
        df: DataFrame, id_column: str, extractor: Callable[[pa.Array], list]
    ) -> DataFrame:
        seeds_col = make_arrow_udf(spark, extractor, _WINNOWED_SCHEMA)(
            sanitize_utf8_text()
        )
        seeds_df = df.select(id_column, seeds_col.alias("found"))
        return materialize(seeds_df.select(id_column, "found.*"), "winnowed")

    winnowed_items = extract_seeds(
        benchmark, "item_id", lambda texts: _extract_item_seeds(texts, window, gram)
    )
    item_seeds = winnowed_items.select("item_id", inline("seeds"))
    item_windows = materialize(
        _expand_seed_windows(item_seeds).drop("start").distinct(), "windows"
    )
    lengths = [length for (length,) in item_seeds.select("length").distinct().collect()]
    bitset = spark.sparkContext.broadcast(_build_fingerprint_bitset(item_seeds))

    winnowed_docs = extract_seeds(
        get_unique_texts(docs),
        "doc_id",
        lambda texts: _extract_doc_seeds(texts, lengths, gram, bitset.value),
    )
    candidates = winnowed_docs.select("doc_id", inline("seeds")).join(
        broadcast_if_small(item_windows.select("fingerprint")),
        "fingerprint",
        "left_semi",
    )
    matches = splittable_join(
        _expand_seed_windows(candidates),
        broadcast_if_small(item_windows.select("words", "item_id")),
        ["words"],
    )
    windows = matches.select(
        "doc_id", "item_id", "start", expr("start + length").alias("stop")
    )
    spans = merge_spans(windows.repartition("doc_id"), ["doc_id", "item_id"])
    return BenchmarkOverlap(winnowed_docs.select("doc_id", "n_words"), spans)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents for which ``find_overlap`` finds no match, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, find_overlap(docs, benchmark, window).spans)


def winnow(words: WordBatch, length: int, gram: int) -> Fingerprints:
    """Select fingerprints for windows of ``length`` words; windows never cross text boundaries."""
    gram = min(gram, length)
    min_hashes = ngram_hashes(words.hashes, gram).view(np.int64)
    for _ in range(length - gram):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
    )
    selected = min_hashes[window_starts]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    # Single-word windows leave no offset gap to mark a text boundary, so they are never merged.
    is_boundary[1:-1] = (
        (selected[1:] != selected[:-1]) | (np.diff(window_starts) > 1) | (length == 1)
    )
    offsets = np.flatnonzero(is_boundary)
    return Fingerprints(
        length,
        selected[offsets[:-1]],
        window_starts[offsets[:-1]],
        window_starts[offsets[1:] - 1],
    )


def _extract_item_seeds(texts: pa.Array, window: int, gram: int) -> list[tuple]:
    words = WordBatch.of(texts)
    window_lengths = np.repeat(np.minimum(words.counts, window), words.counts)
    fingerprint_sets = [
        winnow(words, length, gram) for length in np.unique(window_lengths).tolist()
    ]
    return _build_seed_rows(
        words,
        [
            fps.where(window_lengths[fps.firsts] == fps.length)
            for fps in fingerprint_sets
        ],
    )


def _extract_doc_seeds(
    texts: pa.Array, lengths: list[int], gram: int, bitset: np.ndarray
) -> list[tuple]:
    def filter_by_bitset(fingerprints: Fingerprints) -> Fingerprints:
        bits = bitset[(fingerprints.hashes >> 6) & (len(bitset) - 1)]
        return fingerprints.where((bits >> (fingerprints.hashes & 63)) & 1 == 1)

    words = WordBatch.of(texts)
    return _build_seed_rows(
        words, [filter_by_bitset(winnow(words, length, gram)) for length in lengths]
    )


def _build_seed_rows(
    words: WordBatch, fingerprint_sets: list[Fingerprints]
) -> list[tuple]:
    """Return a ``(word count, seeds)`` tuple for each text."""
    seeds = [[] for _ in words.counts]
    for length, hashes, first_starts, last_starts in fingerprint_sets:
        text_indices = np.searchsorted(words.bounds, first_starts, "right") - 1
        starts = first_starts - words.bounds[text_indices]
        contexts = words.phrases(first_starts, last_starts + length)
        for text_index, fingerprint, start, context in zip(
            text_indices, hashes, starts, contexts, strict=True
        ):
            seeds[text_index].append((fingerprint, start, length, context))
    return list(zip(words.counts, seeds, strict=True))


def _build_fingerprint_bitset(seeds: DataFrame) -> np.ndarray:
    """Build a bitset indexed by the fingerprints' low bits.

    A saturated bitset only passes more false positives to the join; the result is unchanged.
    """
    target_bits = min(
        max(seeds.count(), 1) * BITSET_BITS_PER_FINGERPRINT, MAX_SIEVE_BITS
    )
    bitset = np.zeros(1 << (target_bits // 64 - 1).bit_length(), np.int64)
    slot_index = shiftright("fingerprint", 6).bitwiseAND(len(bitset) - 1)
    bits = bit_or(expr("shiftleft(1L, int(fingerprint & 63))"))
    nonzero_slots = (
        seeds.groupBy(slot_index.alias("place")).agg(bits.alias("bits")).toArrow()
    )
    bitset[nonzero_slots["place"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bitset


def _expand_seed_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed into one row per window, with that window's ``start`` and ``words``."""
    shifts = sequence(lit(0), size("context") - col("length"))
    return (
        seeds.withColumn("context", split("context", " "))
        .withColumn("shift", explode(shifts))
        .withColumn("start", col("start") + col("shift"))
        .withColumn(
            "words", array_join(F.slice("context", col("shift") + 1, "length"), " ")
        )
        .drop("context", "shift")
    )
