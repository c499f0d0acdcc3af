"""Compare each job that has a reference SQL query with that query's result on the sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citygrain.cli import discover_jobs
from citygrain.jobs import sql
from tests.support import assert_same_table, data_dir, connect_duckdb, physical_plan


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected jobs in a thread pool, since one small job cannot saturate the cores."""

    def run_job(name):
        result_df = discover_jobs()[name](spark, data_dir("sf0.01"))
        return physical_plan(result_df), result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if sql.has_statement(name)]
)
def test_job_matches_reference_sql(runs, name):
    expected = (
        connect_duckdb(data_dir("sf0.01")).sql(sql.statement(name)).to_arrow_table()
    )
    plan, actual = runs[name].result()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_same_table(actual, expected)
