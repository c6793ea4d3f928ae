"""Every report with reference SQL returns the same rows on Spark as the SQL on DuckDB."""

from __future__ import annotations

import pytest

from epitrend import jobs
from epitrend.plans import reference_sql
from tests.compare import duck, rows_equal
from tests.conftest import data_root

NAMES = reference_sql.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    tables = data_root() / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, str(tables))
    want = duck(str(tables)).sql(reference_sql.sql_text(name))
    assert got.columns == want.columns
    ok, why = rows_equal([tuple(r) for r in got.collect()], want.fetchall())
    assert ok, why
