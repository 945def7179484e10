"""Every job that has a DuckDB statement beside its code returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from pkgledger import jobs, statements
from tests.compare import diff, duck, rows_of, sql_rows

SQL = statements.all_sql()
# Writing jobs are compared on what they return, under a fresh folder per run.
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, n)))
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    want = sql_rows(duck(data_dir), SQL[name])
    assert got == want, diff(got, want)
