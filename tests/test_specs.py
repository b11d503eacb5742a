"""Check that each job with reference SQL matches DuckDB's result on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import awkward_tables
from tests.support import (
    JOBS,
    ROUNDING_TOLERANCES,
    assert_same_rows,
    records,
    run_reference_sql,
    write_tables,
)
from tradeshelf.specs import has_spec


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    tables = awkward_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Query planning dominates small jobs, so they run concurrently."""
    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name):
        return records(JOBS[name](spark.newSession(), data_dir))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])
def test_job_matches_its_sql(name, data_dir, results):
    expected = run_reference_sql(name, data_dir)
    assert_same_rows(results[name].result(), expected, ROUNDING_TOLERANCES.get(name))
