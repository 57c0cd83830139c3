"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from bourse.operators.reference_sql import queries_with_sql, reference_sql
from bourse.plans import jobs
from bourse.plans.storage import drop_table
from tests.helpers import diff, rows_of, spark_rows


def _duckdb(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("listings", "stock_prices", "price_lines", "listing_changes"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", queries_with_sql())
def test_matches_reference_sql(spark, data_root, folder_name, query):
    folder = os.path.join(data_root, folder_name)
    if query == "table_materialize":
        # The stage table is kept when it exists; start from none.
        drop_table(spark, jobs.stage_table_name(folder))
    expected = _duckdb(folder).sql(reference_sql(query)).df()
    actual = getattr(jobs, query)(spark, folder).select(*expected.columns)
    a, b = spark_rows(actual), rows_of(expected, expected.columns)
    assert a == b, diff(a, b)
