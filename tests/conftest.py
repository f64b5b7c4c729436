"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from headway.session import build_session

    s = build_session(
        "local[4]",
        "headway-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="headway-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="headway-run-")


@pytest.fixture()
def many_shares(spark):
    """Keeps small shuffle partitions apart, so that few rows are dealt as those of a large table are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.fixture()
def small_shares(monkeypatch):
    """Lets a task sort 20 rows at most, so that few rows need more shares than the session's shuffle partitions."""
    monkeypatch.setattr("headway.session.SHARE_ROWS", 20)


@pytest.fixture()
def few_shares(monkeypatch):
    """Lets a task sort 100 rows at most, so that 600 rows need fewer shares than the session's shuffle partitions, which Spark would merge."""
    monkeypatch.setattr("headway.session.SHARE_ROWS", 100)
