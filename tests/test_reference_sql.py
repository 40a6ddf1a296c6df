"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

Runs on sf0.01 and, when present, on the small copy of the tables with nulls,
repeated rows and repeated keys (``odd``).
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows

from logtide import jobs
from logtide.oracle import ORACLE_SQL

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, data_dir)
    cols, want = duckdb_rows(data_dir, ORACLE_SQL[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], want)
    assert not problem, problem
