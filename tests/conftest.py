"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import tempfile

import pytest

from cinetaste.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="cinetaste-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinetaste-test-ckpt-"))
    yield s
    s.stop()
