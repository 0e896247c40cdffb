"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session("local[4]", "ledgerflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{work}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
