"""Shared fixtures: one local Spark session and the test-data folder."""

import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from amplicount.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app_name="amplicount-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
