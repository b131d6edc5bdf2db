import os

import pytest

from tickwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tickwise-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
