"""Detect licenses by the digest of their canonical text.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, copyright
lines, clause numbering, the copyright holder's name and equivalent spellings are ignored, while
any other change of wording prevents a match. Matching is exact rather than by substring, so a
sentence that only mentions a license does not match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from kerbtime.llm.known_licenses import LICENSE_KINDS, known_licenses
from kerbtime.operators.sizes import broadcast_if_small

# Maps variant substrings to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}
_NON_WORD_PATTERN = r"[^\p{L}\p{N}\n]*"
# A copyright line, including an optional "all rights reserved" that ends on the next line.
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n©]*+(?:copyright[ \t:]*(?:\(c\)|[©<\[]|\d{{4}})|©|\(c\) *\d{{4}}).*"
    rf"(?:\n{_NON_WORD_PATTERN}(?:(?:all )?rights )?reserved{_NON_WORD_PATTERN}$)?"
)
# A clause number or letter, anchored to the end of a sentence so line wrapping does not matter.
_CLAUSE_NUMBER_PATTERN = (
    r"([.:;](?<=\p{L}{2}.)\s[^\p{L}\p{N}]{0,80}+)(?:\d\d?|[a-z]|[ivx]{2,4})[.)](?=\s)"
)
# The copyright holder's name in a non-endorsement clause.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?s)(neither\n?the\n?name\n?of).{1,80}?(nor\n?the\n?names)"
)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a license catalogue.

    ``catalogue`` defaults to ``known_licenses`` and must have the same columns. Returns one row
    per ``doc_id`` with:

    - ``digest``: the SHA-256 of the canonical text; a null text is treated as empty;
    - ``license``: the license matching the full text, or null; ties go to the smallest id;
    - ``licenses``: the sorted ids of all licenses matching the full text, a paragraph or a line;
    - ``kind``: the most restrictive kind among those licenses, or ``unknown``.

    Rows with the same id, including null, are aggregated into one document with the minimum digest.
    Other columns are ignored, empty input returns no rows, and an empty catalogue matches nothing.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    license_digests = (
        catalogue.select(
            "license", "kind", _canonicalize_text(col("text")).alias("lines")
        )
        .where(col("license").isNotNull() & col("lines").rlike(r"[^\n]"))
        .select(_digest(col("lines")).alias("digest"), "license", "kind")
    )
    candidate_digests = (
        docs.select("doc_id", _canonicalize_text(col("text")).alias("lines"))
        .select(
            "doc_id",
            posexplode(_split_match_candidates(col("lines"))).alias("place", "part"),
        )
        .select(
            "doc_id",
            (col("place") == 0).alias("whole"),
            _digest("part").alias("digest"),
        )
    )
    is_full_text = col("whole")
    kind_rank = array_position(lit(LICENSE_KINDS), col("kind"))
    return (
        candidate_digests.join(broadcast_if_small(license_digests), "digest", "left")
        .where(is_full_text | col("license").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
            coalesce(F.max(struct(kind_rank, "kind"))["kind"], lit("unknown")).alias(
                "kind"
            ),
        )
    )


def _canonicalize_text(text: Column) -> Column:
    """Return the canonical form of the text, preserving newlines."""
    text = regexp_replace(lower(coalesce(text, lit(""))), _COPYRIGHT_LINE_PATTERN, "")
    text = regexp_replace(text, _CLAUSE_NUMBER_PATTERN, "$1")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    text = regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")
    text = regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, "$1thecopyrightholder$2")
    return regexp_replace(text, r"copyright(\n?)owner", "copyright$1holder")


def _split_match_candidates(text: Column) -> Column:
    return array_distinct(concat(array(text), split(text, "\n\n"), split(text, "\n")))


def _digest(text: Column | str) -> Column:
    return sha2(replace(text, lit("\n")), 256)
