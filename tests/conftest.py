import os
import tempfile

import pytest

from seaframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="8g")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seaframe-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="seaframe-case-")
