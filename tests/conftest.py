"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from mailroll.plans.report_sql import REPORT_TIME
from mailroll.session import local_session

# The test tables end at this time.
os.environ["MAILROLL_AS_OF"] = str(REPORT_TIME)
# Every test run begins without stored tables.
os.environ["MAILROLL_STATE"] = tempfile.mkdtemp(prefix="mailroll-state-")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="mailroll-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailroll-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="mailroll-scratch-")
