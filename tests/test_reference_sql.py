"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL.

Runs over the sf0.01 tables and over the small folder of odd rows (nulls, repeated
rows, repeated keys). The daily refresh replay, the slowest job, runs on sf0.001.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duck, duck_rows, spark_rows

from orderlake.plans import changes, governance, loading, maintenance, refresh, reports
from orderlake.plans.reference_sql import REFERENCE_SQL

MODULES = (changes, reports, governance, maintenance, loading, refresh)
JOBS = {
    name: next(getattr(m, name) for m in MODULES if callable(getattr(m, name, None)))
    for name in REFERENCE_SQL
    if any(callable(getattr(m, name, None)) for m in MODULES)
}
SLOW = {"daily_refresh_replay"}


def _check(spark, folder: str, name: str) -> None:
    con = duck(folder)
    expected_cols, expected = duck_rows(con, REFERENCE_SQL[name])
    actual_cols, actual = spark_rows(JOBS[name](spark, folder))
    assert actual_cols == expected_cols
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_matches_reference_at_sf001(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_matches_reference_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder beside the scale folders")
    _check(spark, folder, name)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_jobs_match_reference(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)
