"""Tests that the operators tolerate invalid UTF-8. The malformed text is synthetic."""

import pytest

from kerbtime.llm import queries

INVALID_UTF8_SQL = (
    "string(concat(binary('http://a.com/'), X'FFC3', binary(repeat(' one two', 40))))"
)
TABLES = {
    "documents": ["id AS doc_id", f"{INVALID_UTF8_SQL} AS text", "'web' AS source"],
    "pages": ["id AS page_id", f"{INVALID_UTF8_SQL} AS url"],
    "benchmark": ["id AS item_id", f"{INVALID_UTF8_SQL} AS text"],
    "labels": ["id AS doc_id", "1 AS quality", "1 AS toxic"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("broken")
    for name, columns in TABLES.items():
        spark.range(3, numPartitions=1).selectExpr(columns).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        *(queries.quality_votes, queries.source_mixture, queries.url_verdicts),
        *(queries.license_findings, queries.near_duplicates, queries.toxicity_scores),
        *(
            queries.token_checksums,
            queries.benchmark_overlap,
            queries.repeated_passages,
        ),
    ],
)
def test_invalid_utf8_preserves_row_count(spark, folder, query):
    assert len(query(spark, folder).collect()) == 3
