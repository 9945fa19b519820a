import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from junctura.session import build_session
from tests import odd_town
from tests.brute_force.expected import ExpectedResults


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny Spark jobs, which are faster with the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Small memory pages and short plan descriptions reduce the overhead of tiny stages.
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool to run independent jobs concurrently; each uses only a core or two on these small tables."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Write the input tables for a small town with deliberately dirty data and return their directory."""
    return odd_town.write_tables(
        tmp_path_factory.mktemp("town"), odd_town.build(seed=1)
    )


@pytest.fixture(scope="session")
def expected(town):
    return ExpectedResults(town)
