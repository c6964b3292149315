"""Test that streaming and incremental results are independent of row order, batching and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.operators import upserts
from loanloom.plain_sql import get_job_sql
from loanloom.plans.feeds import Feeds
from loanloom.plans.history.accounts import (
    OWNER_HISTORY,
    scd2_account_owners,
    update_owner_history,
)
from loanloom.plans.sales.refresh import TOTALS, monthly_sales_incremental_refresh
from loanloom.sources.warehouse import Table
from loanloom.streaming.appends import (
    REJECTED_LINES,
    TERM_LOAN_REPORTS,
    stream_csv_ingest,
    stream_drop_resent_rows,
)
from loanloom.streaming.monitor import WEEKLY_FAILURES, stream_dq_monitor
from loanloom.streaming.upserts import (
    STREAMED_ACCOUNTS,
    STREAMED_FACILITIES,
    stream_account_merge,
    stream_facility_upsert,
    stream_monthly_sales,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    row_multiset,
    day,
    evening,
    facility_row,
    term_loan,
    versions,
    write_tables,
)

# Maps each streaming job to the table where a commit failure is injected.
STREAMS = {
    stream_account_merge: STREAMED_ACCOUNTS,
    stream_csv_ingest: REJECTED_LINES,
    stream_dq_monitor: WEEKLY_FAILURES,
    stream_drop_resent_rows: TERM_LOAN_REPORTS,
    stream_facility_upsert: STREAMED_FACILITIES,
    stream_monthly_sales: TOTALS,
}


def inject_commit_failure(
    patch: pytest.MonkeyPatch, table_name: str, after_commit: bool
) -> None:
    original_commit = Table._commit

    def failing_commit(table: Table, *args) -> None:
        if table.name != table_name or after_commit:
            original_commit(table, *args)
        if table.name == table_name:
            raise OSError("power cut")

    patch.setattr(Table, "_commit", failing_commit)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_out_of_order_rows_and_failures(
    spark, warehouse, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(upserts, "MAX_APPENDED_BATCHES", 3)
    data_dir = str(tmp_path / "data")
    tables = generate_edge_case_tables(seed=4)
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def write_batch(start: float, end: float) -> None:
        for name, rows in tables.items():
            add_parquet_file(
                data_dir, name, rows[int(start * len(rows)) : int(end * len(rows))]
            )

    def run_stream():
        return job(spark, data_dir, warehouse.folder, files_per_batch=1)

    write_batch(0, 0.5)
    assert_matches_sql(run_stream(), get_job_sql(job), data_dir)
    write_batch(0.5, 0.97)
    write_batch(0.97, 1)
    for after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            inject_commit_failure(patch, STREAMS[job], after_commit)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run_stream()
    assert_matches_sql(run_stream(), get_job_sql(job), data_dir)

    version = warehouse.table(STREAMS[job]).version()
    run_stream()
    assert warehouse.table(STREAMS[job]).version() == version


@pytest.mark.parametrize("job", [stream_drop_resent_rows, stream_monthly_sales])
def test_stream_starts_with_empty_source_directory(spark, warehouse, tmp_path, job):
    tables = generate_edge_case_tables(seed=5)
    for name in tables:
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path), warehouse.folder).isEmpty()
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        job(spark, data_dir, warehouse.folder), get_job_sql(job), data_dir
    )


def test_compaction_stores_one_row_per_key(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", facility_feed=[facility_row(1, on=2)])
    add_parquet_file(data_dir, "facility_feed", [facility_row(1, on=1)])
    for compact, expected_row_count in ((False, 2), (True, 1)):
        latest_df = stream_facility_upsert(
            spark, data_dir, warehouse.folder, 1, compact
        )
        assert row_multiset(latest_df.select("batch_date")) == row_multiset([(day(2),)])
        assert warehouse.read(STREAMED_FACILITIES).count() == expected_row_count


def test_late_arriving_row_splits_existing_ownership_interval(
    spark, warehouse, tmp_path
):
    early_dir = write_tables(
        tmp_path / "early", term_loan_feed=[term_loan(1, on=n) for n in (1, 2, 8)]
    )
    transfer = term_loan(1, on=4, customer_id="CUST-002", ingestion_ts=evening(30))
    late_dir = write_tables(tmp_path / "late", term_loan_feed=[transfer])
    for data_dir in (early_dir, late_dir, late_dir):
        update_owner_history(warehouse, Feeds.open(spark, data_dir).loan_rows())
    assert row_multiset(
        warehouse.read(OWNER_HISTORY).drop("account_id")
    ) == row_multiset(
        [
            (day(1), day(4), "CUST-001", False),
            (day(4), day(8), "CUST-002", False),
            (day(8), None, "CUST-001", True),
        ]
    )


def test_owner_history_updates_incrementally(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=[term_loan(1), term_loan(1, on=120)]
    )
    scd2_account_owners(spark, data_dir, warehouse.folder)
    versions_before = versions(warehouse)
    scd2_account_owners(spark, data_dir, warehouse.folder)
    assert versions(warehouse) == versions_before

    add_parquet_file(
        data_dir, "facility_feed", [facility_row(1, on=4, customer_id="CUST-002")]
    )
    assert row_multiset(
        scd2_account_owners(spark, data_dir, warehouse.folder).drop("account_id")
    ) == row_multiset(
        [
            (day(1), day(4), "CUST-001", False),
            (day(4), day(120), "CUST-002", False),
            (day(120), None, "CUST-001", True),
        ]
    )


def test_sales_refresh_processes_late_delivery_exactly_once(spark, warehouse, tmp_path):
    def refresh():
        changes_df = monthly_sales_incremental_refresh(
            spark, data_dir, warehouse.folder
        )
        return row_multiset(
            changes_df.select("old_loans", "new_loans", "old_exposure", "new_exposure")
        )

    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=[term_loan(1), term_loan(2, on=170)]
    )
    assert refresh() == row_multiset([(1, 2, 1000, 2000)])
    add_parquet_file(
        data_dir, "term_loan_feed", [term_loan(3, on=150, ingestion_ts=evening(160))]
    )
    assert refresh() == row_multiset([(2, 3, 2000, 3000)])
    versions_before = versions(warehouse)
    assert (refresh(), versions(warehouse)) == ({}, versions_before)


def test_micro_batch_rewrites_only_affected_dates(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=[term_loan(1, on=n) for n in (1, 2)]
    )
    table = warehouse.table(TERM_LOAN_REPORTS)
    stream_drop_resent_rows(spark, data_dir, warehouse.folder)
    day1_folder, day2_folder = table.folders()
    add_parquet_file(data_dir, "term_loan_feed", [term_loan(n, on=2) for n in (1, 2)])
    assert stream_drop_resent_rows(spark, data_dir, warehouse.folder).count() == 3
    assert [folder in table.folders() for folder in (day1_folder, day2_folder)] == [
        True,
        False,
    ]
    assert len(table.folders()) == 2
