"""Every query with reference SQL equals that SQL run in DuckDB over the same
tables: at sf0.01, and on the small copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests import compare
from tillwise.plans import jobs

SQL = compare.reference_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        if not os.path.isdir(base):
            continue
        problem = compare.compare(getattr(jobs, name)(spark, base), SQL[name], base)
        assert problem is None, f"{name} on {folder}: {problem}"


def test_every_sql_file_has_a_job():
    assert len(NAMES) == len(SQL), sorted(set(SQL) - set(NAMES))
