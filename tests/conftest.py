"""Shared fixtures for Spark sessions, small DataFrames and input directories."""

from __future__ import annotations

from functools import partial

import pytest

from rosterlake.operators.skew import HOT_KEY_ROWS_SETTING
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import PersistentTable
from tests.awkward import generate_edge_case_tables, write_inputs
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """Return a session with a low hot-key threshold, so small inputs exercise skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "6")
    return session


@pytest.fixture(params=["spark", "skewed_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    return partial(inline_rows, spark)


@pytest.fixture
def table(spark, tmp_path):
    return PersistentTable(spark, tmp_path / "table")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
