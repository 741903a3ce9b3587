"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders is named by the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import pytest

from marketlake.session import local_session

from table_folders import data_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores="4", shuffle_partitions=4, driver_memory="4g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")
