"""Shared fixtures: a local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from smogline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "smogline-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.maxMetadataStringLength": "2000",  # plans show all pushed filters
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="smogline-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dirs():
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
