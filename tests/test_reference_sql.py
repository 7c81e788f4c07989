"""Every analysis with reference SQL returns the same rows as the SQL,
on the sf0.01 tables and on the odd-rows tables (NULLs, repeats, repeated
keys)."""

from __future__ import annotations

import pytest

from panelcraft import runs
from panelcraft.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    result = getattr(runs, name)(spark, path)
    expected = duck(path).sql(SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected.columns]
    assert_same_rows(result.collect(), expected.fetchall(), result.columns)
