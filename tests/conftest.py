"""Shared fixtures: one local Spark session, the replay run context, and the
folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.context import RunContext, use_context
from strata.plans.params import set_params
from strata.session import build_session

REPLAY = RunContext.of("run-test", "2024-03-31T12:00:00+00:00", "2024-03-31")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="strata-tests-")
    session = build_session(
        "local[4]",
        "strata-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.strata.work.root": work,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    use_context(REPLAY)
    set_params(as_of_date="2024-03-29")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="strata-case-")
