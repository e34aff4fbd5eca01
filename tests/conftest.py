from __future__ import annotations

import os

import pytest

from lotledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "lotledger-tests", spark__sql__shuffle__partitions="4")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
