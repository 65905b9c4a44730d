"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (tables with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from keyedlog.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", app_name="keyedlog-tests", shuffle_partitions=8,
                      conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                            "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def folder(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def scratch(spark):
    """A fresh folder below the session's checkpoint root."""
    from keyedlog.session import checkpoint_root
    root = checkpoint_root(spark)
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=root)
