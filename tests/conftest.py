import os
import tempfile

import pytest

from smartfleet.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="smartfleet-test-")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": work, "spark.driver.memory": "8g"})
    yield session
    session.stop()
