"""Shared fixtures: one local Spark session, lake folders and an oracle runner."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from sessionmart.config import build_session

# Python-side datetimes (collected rows) are compared on the UTC clock.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="sessionmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionmart-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lake_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def lake_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def lake_odd() -> str:
    return os.path.join(data_root(), "odd")
