import os

import pytest

from reelworks import build_session
from tests.invented import generate_edge_case_tables
from tests.support import as_on_a_cluster, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose expressions that do not treat timestamps as wall-clock times.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the mid-sized sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small synthetic dataset with many ties, missing values and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make(tmp_path_factory):
    """Return a factory that writes rows to a directory of tables, with defaults for omitted columns and tables."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def distributed(spark):
    with as_on_a_cluster(spark):
        yield
