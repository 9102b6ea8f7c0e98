import os
import tempfile

import pytest

from farebox.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("farebox-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Jobs keep their state under spark.checkpoint.dir; give the tests one when unset.
    if not session.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="farebox-tests-")
        session.sparkContext.setCheckpointDir(d)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="farebox-scratch-")
