"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
Scratch output (warehouse tables, checkpoints) goes to a new temporary
folder per run.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillstar.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillstar-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        cores=8,
        shuffle_partitions=8,
        extra={
            "spark.tillstar.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables in the test data")
    return path
