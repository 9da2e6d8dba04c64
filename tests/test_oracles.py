"""Each query with a reference SQL statement must return the same rows as DuckDB."""

import os

import pytest

from oracle_compare import compare, duck
from shelfmark.operators import reference_sql
from shelfmark.plans import reports

NAMES = sorted(reference_sql.all_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    got = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
    want = duck(folder).execute(reference_sql.statement(name)).fetchall()
    assert compare(got, want) == []
