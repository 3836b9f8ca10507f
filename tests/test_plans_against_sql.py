"""Check that every plan with a reference SQL query exactly matches DuckDB's result on the same files."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from rowtide.plans.index import all_plans
from tests.support import STRESS_SPARK_CONF, assert_matches_sql, settings

PLANS = all_plans()
EXPECTED_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def results(request, spark):
    """Return the capture directory and a future per selected plan. Small plans mostly wait, so run them concurrently."""
    capture_dir = request.getfixturevalue(f"{request.param}_folder")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [case["name"] for case in cases if case["results"] == request.param]

    def run_plan(name):
        return PLANS[name](spark, capture_dir).toArrow()

    with settings(
        spark, STRESS_SPARK_CONF if request.param == "odd" else {}
    ), ThreadPoolExecutor(4) as pool:
        return capture_dir, {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_plan_matches_reference_sql(results, name):
    capture_dir, futures = results
    assert_matches_sql(futures[name].result(), capture_dir, EXPECTED_SQL[name])
