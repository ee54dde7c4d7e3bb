"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from dimhistory.plans.reference_sql import reference_sql
from dimhistory.plans.registry import QUERIES
from tests.compare import assert_same_rows, duckdb_rows

TABLES = ["member_snapshot", "member_history", "member_base", "member_activity", "merge_runs",
          "customer", "events"]
SQL = reference_sql()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, sf):
    folder = data_dir(sf)
    df = QUERIES[name](spark, folder)
    expected = duckdb_rows(SQL[name], folder, TABLES)
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{sf}")
