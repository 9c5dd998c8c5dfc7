import os
import tempfile

import pytest

from tidemark.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_root(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")
    ) else os.path.join(data_root, "odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="tidemark-out-")
