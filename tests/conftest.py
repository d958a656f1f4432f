"""Shared fixtures: one local SparkSession and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from quadsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quadsift-tests-")
    session = build_session(
        "local[*]", app_name="quadsift-tests", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quadsift-out-")
