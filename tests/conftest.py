import os

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from courtform.operators.series import SLICE_ROWS_SETTING
from courtform.session import create_session
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run whole jobs on",
    )


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run many short queries, which are faster with only the C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Using an Observation makes the session non-serialisable. Trigger that up front, as jobs must work in any order.
    session.range(1).observe(Observation(), count("*")).collect()
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Return a session that splits every series of more than four rows into slices."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
