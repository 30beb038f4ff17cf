"""Compare every job that has an exact expected result with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from almoner.expected import get_expected_sql
from almoner.jobs import all_jobs
from almoner.session import session_settings
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.datasets import LARGE_INPUT_SETTINGS

EXACT_JOBS = {name: job for name, job in all_jobs().items() if get_expected_sql(job)}
SETTINGS = {"sample_dir": {}, "messy_dir": LARGE_INPUT_SETTINGS, "empty_dir": {}}
UNSCALABLE_NODES = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def compare(spark, job, data_dir, settings):
    with session_settings(spark, settings):
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, get_expected_sql(job), data_dir)
    assert not [
        node for node in UNSCALABLE_NODES if node in get_physical_plan(result_df)
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, each in its own session, since small jobs spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        name, dataset = case["name"], case["tables"]
        data_dir = request.getfixturevalue(dataset)
        futures[name, dataset] = pool.submit(
            compare, spark.newSession(), EXACT_JOBS[name], data_dir, SETTINGS[dataset]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_result_matches_expected_sql(comparisons, name, tables):
    comparisons[name, tables].result()
