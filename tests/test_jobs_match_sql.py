"""Test that every job expressible in SQL matches its reference query run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fraudsieve.catalog import jobs
from fraudsieve.plain_sql import list_sql_jobs
from tests.comparison import assert_tables_equal, expected_result

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def comparisons(request, spark):
    """Return a completed comparison future per selected job on one dataset. Jobs run concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]

    def assert_matches_sql(job: str) -> None:
        assert_tables_equal(
            jobs()[job](spark, data_dir), expected_result(job, data_dir)
        )

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(assert_matches_sql, job) for job in selected_jobs}


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
