"""Tests that each job with a SQL equivalent matches it on the edge-case, empty and sample datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playatlas.jobs import all_jobs
from playatlas.plans.audience import sql as audience_sql
from playatlas.plans.charts import sql as charts_sql
from playatlas.plans.crawl import sql as crawl_sql
from playatlas.plans.games_map import sql as games_map_sql
from playatlas.plans.loading import sql as loading_sql
from playatlas.plans.market import sql as market_sql
from playatlas.plans.reception import sql as reception_sql
from playatlas.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, physical_plan

JOBS = all_jobs()
BATCH_SQL = (
    audience_sql,
    charts_sql,
    crawl_sql,
    games_map_sql,
    loading_sql,
    market_sql,
    reception_sql,
)
SQL_MODULES = (*BATCH_SQL, streaming_sql)
STATEMENTS = {
    name: vars(sql)[name.upper()]
    for name in JOBS
    for sql in SQL_MODULES
    if name.upper() in vars(sql)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, name, data_dir):
    """Validate a job's physical plan and result. Each case uses its own session because some jobs register views."""
    result_df = JOBS[name](spark.newSession(), data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result_df)
    ]
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since stage scheduling overhead dominates on inputs this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["store"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, store): pool.submit(
                check, spark, name, request.getfixturevalue(store)
            )
            for name, store in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("store", ["awkward_dir", "empty_dir", "sample_dir"])
def test_job_matches_reference_sql(outcomes, name, store):
    outcomes[name, store].result()
