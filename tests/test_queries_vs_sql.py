"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same, duck
from conftest import data_dir

from wafscope.queries import batch, jobs, reference_sql, sql_names

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    query = getattr(batch, name, None) or getattr(jobs, name)
    df = query(spark, path)
    assert_same(df, duck(path), reference_sql(name))
