"""Check that every query with a plain SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from kerbtime.catalogue import discover_queries
from kerbtime.plain_sql import has_statement
from tests.support.comparison import assert_matches_sql
from tests.support.sessions import tiny_blocks

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}

# These queries read only raw files, which are unchanged in the dirty copy. Their own tests
# cover corrupt files instead.
RAW_FILE_QUERIES = {
    "feed_file_triage",
    "feed_schema_drift",
    "static_bad_lines",
}


def start_parallel_comparisons(request, spark, data_dir):
    """Run a class's selected comparisons in parallel, since a single one leaves most cores idle."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(compare), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, samples):
        yield from start_parallel_comparisons(request, spark, str(samples / "sf0.01"))

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnSpoiledTablesWithHotGroupsSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, spoiled):
        with tiny_blocks():
            yield from start_parallel_comparisons(request, spark, spoiled)

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in RAW_FILE_QUERIES]
    )
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()
