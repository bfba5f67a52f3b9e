import os
import tempfile

import pytest

from salescope.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]",
        app_name="salescope-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={"salescope.work.dir": os.path.join(scratch, "work")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return tables_dir("odd")
