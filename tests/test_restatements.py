"""Every job with a SQL restatement must agree with it, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import compare_job
from topicpulse import jobs, sql_restatements

# Queries whose prior state is prepared outside the library are checked elsewhere.
SQL = {name: sql for name, sql in sql_restatements.all_sql().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_small(spark, sf_small, name):
    assert compare_job(spark, getattr(jobs, name), SQL[name], sf_small) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_odd(spark, odd_dir, name):
    assert compare_job(spark, getattr(jobs, name), SQL[name], odd_dir) == []
