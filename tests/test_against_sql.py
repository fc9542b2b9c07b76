"""Check that each job with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.jobs import JOBS
from tests.support import assert_matches_sql, get_job_sql


@pytest.fixture(scope="module")
def runs(request, spark, odd_data, medium_data, empty_data):
    """Run the selected tests' jobs concurrently for speed; yield their futures and input paths."""
    data_dirs = {"odd": odd_data, "medium": medium_data, "empty": empty_data}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): (
            pool.submit(JOBS[case["name"]], spark, data_dir),
            data_dir,
        )
        for case in cases
        for data_dir in [data_dirs[case["tables"]]]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "medium", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(runs, name, tables):
    future, data_dir = runs[name, tables]
    assert_matches_sql(future.result(), get_job_sql(name), data_dir)
