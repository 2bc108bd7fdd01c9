"""Score texts for toxicity using a weighted lexicon.

A text's term density is the total weight of its matched terms per 100 words. The word count is
padded by 100 so that a single mild term does not flag a short text. The score is
``1 - 2 ** -density``: 0 with no matches and 0.5 at a density of 1. Given labels, the lexicon can be
extended to cover the languages and slang of the corpus.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    lit,
    substring,
    when,
)

from kerbtime.llm.corpus import sample_labelled_docs, sanitize_utf8_text
from kerbtime.llm.lexicon import TermMatcher, normalize_term, normalize_words
from kerbtime.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_partitions,
    map_chunks,
    split_batches,
)
from kerbtime.sinks.scratch import Scratch

# Common English insults. Strong terms are almost always abusive; mild terms also have benign uses.
STRONG_TERMS = (
    *(
        "asshole*",
        "bastard",
        "bastards",
        "bitch*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "idiot*",
    ),
    *(
        "imbecile*",
        "kill yourself",
        "moron",
        "moronic",
        "morons",
        "piece of shit",
        "scumbag*",
    ),
)
MILD_TERMS = (
    *(
        "clown",
        "disgusting",
        "dumb",
        "hate you",
        "jerk",
        "loser",
        "losers",
        "pathetic",
        "scum",
    ),
    *("shit", "shut up", "stupid", "trash", "ugly", "vermin", "worthless"),
)
BASE_LEXICON = {**dict.fromkeys(STRONG_TERMS, 1.5), **dict.fromkeys(MILD_TERMS, 0.8)}
# Allowlist of benign phrases that contain a lexicon term.
EXCEPTIONS = (
    *(
        "bastard file",
        "circus clown",
        "clown fish",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
    ),
    *(
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)

PADDING_WORDS = 100
MAX_WEIGHT = 2.0
MIN_WEIGHT = 0.05
STEM_LENGTHS = (5, 6, 7, 8)
# Pseudo-count added to each term's total rate in non-toxic texts, to suppress spurious terms.
PENALTY = 0.5
FIT_ITERATIONS = 200
WORD_COUNT_BATCH_BYTES = 1 << 23


def score_toxicity(
    docs: DataFrame,
    lexicon: Mapping[str, float] = BASE_LEXICON,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the sorted ``terms`` matched in each row's full ``text``.

    Terms and exceptions use ``TermMatcher`` syntax. A null or empty text scores 0. Duplicate rows
    are preserved, empty input gives empty output, and existing output columns are overwritten.
    """
    if any(weight < 0 for weight in lexicon.values()):
        raise ValueError(
            "Weights must not be negative; name harmless phrases as exceptions."
        )
    terms = list(lexicon)
    weights = list(lexicon.values())
    matcher = TermMatcher(terms, exceptions)

    def score_text(text: str | None) -> tuple[float, list[str]]:
        words = normalize_words(text)
        hits = matcher.hits(words)
        density = sum(weights[hit] for hit in hits) * _per_hundred_words_factor(
            len(words)
        )
        return 1 - 2.0**-density, sorted({terms[hit] for hit in hits})

    result = make_arrow_udf(
        docs.sparkSession,
        lambda texts: [score_text(text) for text in texts.to_pylist()],
        "struct<score: double, terms: array<string>>",
    )(sanitize_utf8_text())
    return docs.withColumns({"score": result["score"], "terms": result["terms"]})


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Mapping[str, float] = BASE_LEXICON,
    exceptions: Sequence[str] = EXCEPTIONS,
    *,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
) -> dict[str, float]:
    """Extend ``base`` with words and stems that predict ``labels`` (see ``sample_labelled_docs``).

    To bound the cost of fitting, at most ``max_examples`` labelled documents are sampled and at
    most ``max_terms`` candidate terms are considered. Sampled texts are deduplicated. Weights in
    ``base`` can increase but never decrease, and only they are returned if there are no toxic
    examples. Terms are returned in normalized form.
    """
    base_weights = {normalize_term(term): weight for term, weight in base.items()}
    with Scratch(docs.sparkSession, "lexicon") as scratch:
        labelled_docs = sample_labelled_docs(docs, labels, max_examples)
        sample = scratch.save(labelled_docs.select("text", "label").distinct()).rows
        terms = sorted({*base_weights, *_select_candidate_terms(sample, max_terms)})
        term_rates = map_chunks(
            sample,
            partial(_compute_term_rates, TermMatcher(terms, exceptions)),
            "label int, terms array<int>, rates array<double>",
        ).toArrow()
    weights = _fit_weights(
        term_rates, np.array([base_weights.get(term, 0.0) for term in terms])
    )
    return {
        term: weight
        for term, weight in zip(terms, weights.round(3).tolist(), strict=True)
        if weight >= MIN_WEIGHT or term in base_weights
    }


def _per_hundred_words_factor(n_words: int) -> float:
    return 100 / (n_words + PADDING_WORDS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in split_batches(batches, WORD_COUNT_BATCH_BYTES):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for row in chunk.to_pylist():
            words = set(normalize_words(row["text"]))
            doc_freq.update(words)
            toxic_doc_freq.update(words if row["label"] else ())
        yield {
            "word": list(doc_freq),
            "seen": list(doc_freq.values()),
            "toxic": [toxic_doc_freq[word] for word in doc_freq],
        }


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the words and stems that are frequent in toxic texts and rare in non-toxic ones."""
    word = col("word")
    doc_freq = col("seen")
    toxic_doc_freq = col("toxic")
    totals = [F.sum(name).alias(name) for name in ("seen", "toxic")]
    stems = [
        when(F.length(word) >= length, concat(substring(word, 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    ranked = (
        map_partitions(sample, _count_words, "word string, seen long, toxic long")
        .groupBy(word)
        .agg(*totals)
        .select(
            explode(array_compact(array(word, *stems))).alias("term"),
            doc_freq,
            toxic_doc_freq,
        )
        .groupBy("term")
        .agg(*totals)
        .where((toxic_doc_freq >= 2) & (2 * toxic_doc_freq > doc_freq))
        .orderBy(desc(toxic_doc_freq * F.pow(toxic_doc_freq / doc_freq, 4)), "term")
    )
    # A stem is redundant if it is a prefix of the next, longer term and has the same counts.
    top_terms = sorted(
        ranked.take(max_terms), key=lambda row: (row.term.rstrip("*"), -len(row.term))
    )
    return [
        row.term
        for row, next_row in zip_longest(top_terms, top_terms[1:])
        if not (
            next_row
            and row[1:] == next_row[1:]
            and fnmatchcase(next_row.term, row.term)
        )
    ]


def _compute_term_rates(matcher: TermMatcher, portion: pa.RecordBatch) -> Columns:
    """Return the label, matched terms and hits per 100 words for each text that has a match."""
    columns = {"label": [], "terms": [], "rates": []}
    for row in portion.to_pylist():
        words = normalize_words(row["text"])
        if counts := Counter(matcher.hits(words)):
            columns["label"].append(row["label"])
            columns["terms"].append(list(counts))
            columns["rates"].append(
                [
                    count * _per_hundred_words_factor(len(words))
                    for count in counts.values()
                ]
            )
    return columns


def _fit_weights(term_rates: pa.Table, min_weights: np.ndarray) -> np.ndarray:
    """Fit term weights by maximum likelihood, using damped multiplicative updates.

    A term's weight increases with toxic texts that other terms do not explain, and decreases with
    every non-toxic text it appears in. Rare words that occur in toxic texts only by chance
    therefore decay towards zero.
    """
    term_lists = term_rates["terms"].combine_chunks()
    doc_idx = term_lists.value_parent_indices().to_numpy()
    term_idx = term_lists.flatten().to_numpy()
    rates = term_rates["rates"].combine_chunks().flatten().to_numpy()
    is_toxic = term_rates["label"].to_numpy()[doc_idx] == 1
    neg_evidence = (
        np.bincount(term_idx[~is_toxic], rates[~is_toxic], len(min_weights)) + PENALTY
    )
    doc_idx = doc_idx[is_toxic]
    term_idx = term_idx[is_toxic]
    rates = rates[is_toxic]

    weights = np.maximum(min_weights, MIN_WEIGHT)
    for _ in range(FIT_ITERATIONS):
        p_non_toxic = 2.0 ** -(
            np.bincount(doc_idx, weights[term_idx] * rates) + MIN_WEIGHT
        )
        pos_evidence = np.bincount(
            term_idx,
            rates * (p_non_toxic / (1 - p_non_toxic))[doc_idx],
            len(min_weights),
        )
        weights = np.maximum(
            np.minimum(weights * (pos_evidence / neg_evidence) ** 0.2, MAX_WEIGHT),
            min_weights,
        )
    return weights
