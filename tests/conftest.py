"""Shared fixtures: a local session and the test-table folder."""

from __future__ import annotations

import tempfile

import pytest

from adtide.session import build_session
from helpers import data_dir


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="adtide-test-")
    s = build_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ck, "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")
