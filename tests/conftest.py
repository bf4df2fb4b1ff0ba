import os
import tempfile

import pytest

from streamlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, rocksdb_state=False,
                            checkpoint_dir=tempfile.mkdtemp(prefix="streamlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def scratch(spark) -> str:
    from streamlens.session import new_workspace
    return new_workspace(spark, "test")
