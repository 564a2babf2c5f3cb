"""Each query with a DuckDB statement gives the same rows in Spark, on clean and odd data."""

import os

import pytest

from clinicflow.plans import check_sql, check_sql_names
from clinicflow.plans.catalog import QUERIES
from tests.oracle import assert_same_rows, duckdb_connection, rows_of_duckdb, rows_of_spark

NAMES = [n for n in check_sql_names() if n in QUERIES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    con = duckdb_connection(root)
    expected = rows_of_duckdb(con, check_sql(name))
    got = rows_of_spark(QUERIES[name](spark, root))
    assert_same_rows(got, expected)
