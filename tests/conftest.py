"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from pagewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pagewise-test-", dir="/tmp")
    return build_session("local[4]", "pagewise-tests", shuffle_partitions=4,
                         extra={"spark.checkpoint.dir": scratch})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pagewise-case-", dir="/tmp")
