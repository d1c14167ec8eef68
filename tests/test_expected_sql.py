"""Every deterministic job against the SQL stating its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from barcast import expected_sql, jobs
from tests.compare import assert_frames_match, run_duckdb


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_job_matches_expected_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = run_duckdb(expected_sql.BY_QUERY[name], sf001)
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    actual = getattr(jobs, name)(spark, odd).toPandas()
    expected = run_duckdb(expected_sql.BY_QUERY[name], odd)
    assert_frames_match(actual, expected)
