"""Compare each job with its reference SQL on realistic, edge-case and empty datasets.

Jobs that write tables are also rerun against their own output to check idempotency.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from loanloom.concurrency import MAX_CONCURRENT_ACTIONS
from loanloom.jobs import discover_jobs
from loanloom.plain_sql import get_job_sql
from loanloom.sources.warehouse import Warehouse
from tests.support import assert_matches_sql

JOBS = discover_jobs()

# Approximate aggregates, models and jobs that replay history have dedicated tests elsewhere.
JOBS_WITHOUT_SQL = {
    "approx_exposure_quantiles",
    "approx_feed_profile",
    "approx_unique_customers",
    "learn_delivery_anomalies",
    "learn_interest_rate",
    "learn_missing_industry",
    "master_duplicate_customers",
    "replay_dropped_files",
    "scheduled_daily_runs",
}

# These jobs either return only what they changed or are merges that insert null-key rows on every
# run. Their reruns are tested elsewhere.
NON_IDEMPOTENT_JOBS = {
    "backfill_late_deliveries",
    "backfill_late_term_loans",
    "merge_accounts",
    "merge_customers",
    "monthly_sales_incremental_refresh",
    "release_held_deliveries",
    "withdraw_bad_deliveries",
}


def test_only_exempt_jobs_lack_reference_sql():
    assert {
        name for name, job in JOBS.items() if get_job_sql(job) is None
    } == JOBS_WITHOUT_SQL


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir):
    """Yield a comparison future per selected job, submitted up front to keep all cores busy."""

    def compare_with_sql(name: str) -> None:
        job, sql = JOBS[name], get_job_sql(JOBS[name])
        for data_dir in (small_dir, empty_dir):
            assert_matches_sql(job(spark, data_dir), sql, data_dir)

        warehouse = Warehouse(spark)
        # If given a warehouse, the export job would read from it instead of the data directory.
        if (
            "warehouse_dir" in inspect.signature(job).parameters
            and name != "export_layers_csv"
        ):
            job = partial(job, warehouse_dir=warehouse.folder)
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
        if warehouse.tables() and name not in NON_IDEMPOTENT_JOBS:
            assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    yield {name: pool.submit(compare_with_sql, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL - {"scheduled_daily_runs"}))
def test_job_preserves_schema_on_empty_input(spark, awkward_dir, empty_dir, name):
    populated_df, empty_df = (
        JOBS[name](spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    )
    assert populated_df.dtypes == empty_df.dtypes
    assert len(empty_df.collect()) <= 1 < len(populated_df.collect())
