"""Synthetic data builders and naive reference implementations for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from kerbtime.plain_sql import load_statement
from kerbtime.session import create_literal_df
from tests.support.comparison import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "a",
        "b",
        "block",
        "bucket",
        "class_id",
        "count",
        "digest",
        "draw",
        "found",
        "host",
        "key",
    ),
    *(
        "label",
        "last",
        "leaf",
        "passages",
        "row",
        "rule",
        "score",
        "size",
        "start",
        "terms",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(count: int, seed: object) -> list[str]:
    """Generate random words; different seeds produce almost no overlap."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def prose(count: int, seed: object) -> str:
    """Generate a text of space-separated random words."""
    return " ".join(generate_words(count, seed))


def apply_random_edits(words: Sequence[str], n_edits: int, seed: object) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in generate_words(n_edits, f"edit {seed}"):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word], [words[index], new_word], []]
        )
    return words


def words_of(text: str | None) -> list[str]:
    """Tokenize a text into normalized words using a regular expression."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    """Return all n-grams of ``n`` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread over several partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: Path) -> None:
    """Assert that the result has the same columns and rows as the named SQL query in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(load_statement(query_name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
