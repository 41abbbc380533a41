"""Verify that each job with an exact expected result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import write_tables
from tests.support import (
    JOBS,
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    get_reference_queries,
)

EXPECTED_RESULTS = get_reference_queries()


def check(spark, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    plan = get_executed_plan(result_df)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    assert_tables_equal(result_df, run_sql(EXPECTED_RESULTS[name], data_dir))


@pytest.fixture(scope="module")
def checks(request, spark, large_spark, supplied_dir, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single small job leaves most cores idle."""
    inputs = {
        "supplied": (spark, supplied_dir),
        "awkward": (large_spark, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, *inputs[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_reference_sql(checks, name, tables):
    checks[tables, name].result()
