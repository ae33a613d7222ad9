"""Compare each exact job with its reference SQL on sample tables that include edge-case rows."""

import pytest

from tests.compare import assert_rows_equal, run_duckdb
from tests.exact_jobs import REFERENCE_SQL_BY_JOB


@pytest.fixture(scope="module")
def folder(awkward):
    return awkward


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(job, results, folder):
    expected = run_duckdb(REFERENCE_SQL_BY_JOB[job], folder)
    assert len(expected) > 0
    assert_rows_equal(results[job].result(), expected)
