"""Tests that jobs produce the same result when tasks fail mid-write and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loanloom.plain_sql import get_job_sql
from loanloom.plans.curated.accounts import insert_new_accounts, merge_accounts
from loanloom.plans.curated.mastering import borrower_groups
from loanloom.plans.exposure.borrowers import account_running_exposure
from loanloom.plans.history.loans import snapshot_history_append
from loanloom.plans.landing.raw_feeds import land_csv_files
from loanloom.plans.runs.exports import export_layers_csv
from loanloom.streaming.appends import stream_drop_resent_rows
from tests.support import assert_matches_sql


@pytest.fixture
def repeated_tasks(spark, monkeypatch):
    """Fail each write task once, after its last row, and return an accumulator counting retries."""
    retry_count = spark.sparkContext.accumulator(0)
    original_write = type(spark.range(1)).write.fget

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        retry_count.add(1)

    def create_flaky_writer(df: DataFrame):
        return original_write(df.mapInArrow(fail_once, df.schema))

    monkeypatch.setattr(type(spark.range(1)), "write", property(create_flaky_writer))
    return retry_count


@pytest.mark.parametrize(
    "job",
    [
        account_running_exposure,
        borrower_groups,
        export_layers_csv,
        insert_new_accounts,
        land_csv_files,
        merge_accounts,
        snapshot_history_append,
        stream_drop_resent_rows,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, repeated_tasks, job
):
    assert_matches_sql(job(spark, awkward_dir), get_job_sql(job), awkward_dir)
    assert repeated_tasks.value > 0
