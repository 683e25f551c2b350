"""Every job with a reference SQL query must return exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from keepline.catalog import JOBS
from keepline.plain_sql import list_statement_names
from tests.helpers import CLUSTER_PLAN_CONF, assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# The edge-case dataset also runs with large-cluster query plans and a time zone where DST skips midnight.
SESSION_SETTINGS = {
    "medium_shop": {},
    "awkward_shop": {
        **CLUSTER_PLAN_CONF,
        "spark.sql.session.timeZone": "America/Santiago",
    },
}


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every intermediate or published table a job writes for unscalable operators."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            return write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


def compare_with_sql(spark, inputs: str, name: str) -> None:
    result_df = JOBS[name](spark, inputs)
    assert_scalable(result_df)
    assert_matches_sql(result_df, inputs, name)


@pytest.fixture(scope="module")
def comparisons(spark, request, checked_writes):
    """Run the selected comparisons concurrently, since each job uses only one core on data this small."""
    sessions = {shop: spark.newSession() for shop in SESSION_SETTINGS}
    for shop, settings in SESSION_SETTINGS.items():
        for key, value in settings.items():
            sessions[shop].conf.set(key, value)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (shop, name): pool.submit(
                compare_with_sql, sessions[shop], request.getfixturevalue(shop), name
            )
            for shop, name in ((case["shop"], case["name"]) for case in selected_cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("shop", SESSION_SETTINGS)
def test_job_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
