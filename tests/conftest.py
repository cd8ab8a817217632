import os
import tempfile

import pytest

from factorlens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", shuffle_partitions=4, app="factorlens-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="factorlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1; required for data tests."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="factorlens-run-")
