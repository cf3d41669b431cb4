"""Shared fixtures: one local Spark session for the whole run and the test
data folders.  TEST_DATA_DIR names the folder that holds sf0.001, sf0.01,
sf0.1 and odd."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from dockflow.session import build_session  # (after the path insert)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dockflow-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
