"""Queries against independent DuckDB statements of what they return.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys, when that copy is present.
"""

from __future__ import annotations

import os

import pytest

from saldo.plans import queries as Q
from saldo.plans import sql as oracle
from tests.conftest import assert_same_rows, rows_of_duckdb, rows_of_spark, sf_dir


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle.available())
def test_query_matches_sql(spark, name, folder_name):
    folder = sf_dir(folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder_name} is not present")
    got = rows_of_spark(getattr(Q, name)(spark, folder))
    want = rows_of_duckdb(folder, oracle.statement(name))
    assert_same_rows(got, want)
