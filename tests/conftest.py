from __future__ import annotations

import os
import tempfile

import pytest

from cropscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
