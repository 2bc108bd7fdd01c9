"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbtime.session import start_session
from tests.support.sessions import tiny_blocks
from tests.support.spoiling import write_dirty_copy

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session that retries failed tasks, as a cluster does.

    Its time zone is neither UTC nor the transit operator's, since no result may depend on it.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spoiled(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest sample tables, injecting nulls, duplicates, conflicts and hot keys."""
    return write_dirty_copy(samples / "sf0.001", tmp_path_factory.mktemp("spoiled"))


@pytest.fixture
def small_blocks() -> Iterator[None]:
    """Run a test with a block size small enough to split its ordered groups."""
    with tiny_blocks():
        yield
