"""Tests that each plan with a reference SQL query matches that query's result in DuckDB."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadwatch.plans.index import all_plans
from loadwatch.session import UNSLICED_ROWS_KEY
from tests.support import assert_same_table, run_sql

PLANS = all_plans()


def get_plan_sql(name):
    return getattr(sys.modules[PLANS[name].__module__], f"{name.upper()}_SQL", None)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_tables, awkward_tables):
    """Yield futures holding the (Spark, DuckDB) results for each selected case.

    Several cases run concurrently because each uses only one or two cores.
    """
    data_dirs = {"sample": sample_tables, "awkward": awkward_tables}

    def run_case(tables, name):
        session = spark.newSession()
        data_dir = data_dirs[tables]
        if tables == "awkward":
            session.conf.set(UNSLICED_ROWS_KEY, "1")
        return PLANS[name](session, data_dir).toArrow(), run_sql(
            data_dir, get_plan_sql(name)
        )

    # Run one stream up front: it starts PySpark's Py4J callback server, and startup is not thread-safe.
    run_case("awkward", "ingest_validated_stream")
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in PLANS if get_plan_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_plan_matches_reference_sql(outcomes, tables, name):
    assert_same_table(*outcomes[tables, name].result())
