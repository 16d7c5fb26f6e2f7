"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from hidrored.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hidrored-test-")
    session = build_session(
        "hidrored-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.hidrored.store.dir": f"{scratch}/store",
              "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
