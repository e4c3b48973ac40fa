import os
from pathlib import Path

import pytest

from codeloom.operators.relational import MAX_GROUP_ROWS
from codeloom.session import build_session
from tests.support import odd_tables
from tests.support.tables import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of small queries, so minimise the retained query plan history.
        "spark.sql.ui.retainedExecutions": "1",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("codeloom tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _samples(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _samples("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _samples("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(spark):
    """Treat groups of more than three rows as too large for one task, and disable AQE partition coalescing."""
    with settings(
        spark,
        {MAX_GROUP_ROWS: "3", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
