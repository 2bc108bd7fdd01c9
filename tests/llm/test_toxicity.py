"""Tests for detecting obfuscated terms, ignoring benign uses and learning terms from labels.

The insults and their obfuscated variants are synthetic test data.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from kerbtime.llm import queries
from kerbtime.llm.corpus import read_table
from kerbtime.llm.lexicon import TermMatcher, normalize_words
from kerbtime.llm.toxicity import BASE_LEXICON, learn_lexicon, score_toxicity
from kerbtime.session import create_literal_df
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    prose,
    word_ngrams,
)

LABELS_SCHEMA = "doc_id long, label int"
PHRASE = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(tuple)


@pytest.mark.parametrize(
    "disguise",
    [
        "LOSER",
        "l0s3r",
        "1o5er!!",
        "lo$er$$$",
        "lоsеr",
        "ｌｏｓｅｒ",
        "𝐥𝐨𝐬𝐞𝐫",
        "lösér",
        "lo\u200bser",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"you {disguise}.") == normalize_words("you loser")


def test_normalization_ignores_numbers_and_prices():
    assert normalize_words("455 or $455, not 4$5") == normalize_words("or not ass")


@settings(deadline=None, database=None)
@given(
    st.lists(PHRASE, unique=True, max_size=6),
    st.lists(st.sampled_from(["a", "b", "ab"])),
)
def test_term_matcher_matches_brute_force(phrases, words):
    exceptions, terms = phrases[:1], phrases[1:]

    def find_spans(phrase):
        ngrams = word_ngrams(words, len(phrase))
        return [
            set(range(start, start + len(phrase)))
            for start, ngram in enumerate(ngrams)
            if ngram == phrase
        ]

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    expected = [
        term_index
        for term_index, term in enumerate(terms)
        for span in find_spans(term)
        if not any(span <= other for other in exception_spans)
    ]
    matcher = TermMatcher([" ".join(term) for term in terms], map(" ".join, exceptions))
    assert sorted(matcher.hits(words)) == expected


def test_scores_match_expected_values(spark):
    filler = prose(98, 1)
    rows = [
        (1, f"{filler} 1d10ts trash"),
        (2, "Take the trash can to the scummy yard"),
        (3, f"{prose(199_899, 2)} idiot"),
        *[(4, None), (5, ""), (None, "")],
    ]
    lexicon = {"idiot*": 1.5, "trash": 0.5, "scum": 1.0}
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows * 2)), lexicon
    )
    assert scored.count() == 2 * len(rows)
    actual = collect_by_id(scored.distinct())
    assert (actual[1].score, actual[1].terms) == (0.5, ["idiot*", "trash"])
    assert actual[3].score == pytest.approx(1 - 2 ** (-1.5 / 2000))
    assert [
        (actual[doc_id].score, actual[doc_id].terms) for doc_id in (2, 4, 5, None)
    ] == [(0, [])] * 4


def test_learns_stem_but_not_words_from_heavily_duplicated_text(spark):
    suffixes = ["a", "er", "ing", "os", "um"]
    duplicated_text = prose(80, "copied")
    texts = [
        f"{prose(60, n)} grubnak{suffixes[n % 5]} grubnak{suffixes[n % 3]}"
        for n in range(20)
    ]
    texts += [f"{duplicated_text} idiot moron idiot {prose(1, n)}" for n in range(30)]
    texts += [prose(60, n) for n in range(100, 200)]
    labels = create_literal_df(
        spark, [(n, int(n < 50)) for n in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(
        with_conflicting_columns(documents(spark, enumerate(texts))), labels
    )
    unseen = [
        (1, f"{prose(50, 'x')} GRUBNAKISH grubn4ky"),
        (2, duplicated_text[:200] + prose(50, "y")),
    ]
    actual = collect_by_id(score_toxicity(documents(spark, unseen), lexicon))
    assert actual[1].score > 0.5 > actual[2].score


def test_empty_tables_yield_base_lexicon(spark):
    lexicon = learn_lexicon(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert sorted(lexicon.values()) == sorted(BASE_LEXICON.values())
    assert score_toxicity(documents(spark, []), lexicon).count() == 0
    assert score_toxicity(documents(spark, [(1, "idiot")]), {}, ()).first().score == 0


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).where("held_out")
    is_correct = (col("predicted") == col("toxic")).cast("int")
    # Low-quality documents inherit their source text's label, even if no toxic terms remain.
    labelled = scored.join(
        read_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    )
    recall_by_class = dict(labelled.groupBy("toxic").agg(avg(is_correct)).collect())
    assert recall_by_class[0] >= 0.98 and recall_by_class[1] >= 0.95
