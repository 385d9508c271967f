"""Shared fixtures: a small local Spark session and the test datasets."""

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def generated_tables():
    return data_dir("sf0.01")


@pytest.fixture(params=["generated", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")
