import os
import tempfile

import pytest

from workpulse.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", shuffle_partitions=8, app_name="workpulse-tests", checkpoint_dir=tempfile.mkdtemp(prefix="workpulse-ckpt-")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="workpulse-test-")
