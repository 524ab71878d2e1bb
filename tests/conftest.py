"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from bazaarlens.config import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    probe = build_session(master="local[4]", shuffle_partitions=8)
    if not probe.conf.get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="bazaarlens-ckpt-")
    for key, value in extra.items():
        probe.conf.set(key, value)
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="bazaarlens-test-")
