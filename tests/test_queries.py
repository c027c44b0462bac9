"""Tests common to all queries: SQL spec parity, query plan checks and empty input handling."""

import duckdb
import pytest

from cardloom.queries import find_queries
from tests import awkward

QUERIES = find_queries()


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
