"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from deskmetrics.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="deskmetrics-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deskmetrics-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
