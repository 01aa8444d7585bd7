"""Every query that has a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from marquee import jobs
from marquee.plans import queries_with_sql, duckdb_sql

from compare import assert_same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", queries_with_sql())
def test_matches_duckdb_statement(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, path, duckdb_sql(name))
