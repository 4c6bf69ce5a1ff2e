"""Shared fixtures: one local Spark session, the input-table folders, and result comparison."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlake.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = os.environ.get("SPARK_CHECKPOINT_DIR") or tempfile.mkdtemp(prefix="marketlake-test-ckpt-")
    session = local_session("marketlake-tests", cores=4, shuffle_partitions=4, checkpoint_dir=checkpoint)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return path
