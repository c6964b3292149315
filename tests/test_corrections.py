"""Tests for delivery rollback, parking loans with late-arriving customers, and load reconciliation."""

from functools import partial

import pytest

from loanloom.plain_sql import get_job_sql
from loanloom.plans.audits.controls import (
    control_totals,
    key_gate_results,
    load_control_totals,
    update_control_totals,
)
from loanloom.plans.feeds import LOAN_SYSTEMS, SOURCES, TERM_LOANS, Feeds
from loanloom.plans.history.accounts import scd2_account_owners
from loanloom.plans.history.loans import snapshot_history_append
from loanloom.plans.layout import CURATED, PUBLISHED_SALES, results_table
from loanloom.plans.runs.daily import daily_warehouse_run
from loanloom.plans.runs.log import read_run_log
from loanloom.plans.runs.withdrawal import DeliveryRollback, withdraw_bad_deliveries
from loanloom.plans.sales.lineage import LineageMismatchError, trace_sales_lineage
from loanloom.plans.sales.refresh import monthly_sales_incremental_refresh
from loanloom.plans.structured.loans import load_term_loans
from loanloom.plans.structured.parking import (
    ADMITTED_LOANS,
    park_loans_awaiting_customers,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    row_multiset,
    customer,
    day,
    evening,
    facility_row,
    term_loan,
    versions,
    write_tables,
)


def test_withdrawal_rolls_back_all_layers_and_allows_correction(
    spark, warehouse, tmp_path
):
    bad_rows = [
        term_loan(1, on=2, customer_id="CUST-002", loan_amount=9),
        term_loan(3, on=2),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        term_loan_feed=[term_loan(1), *bad_rows, term_loan(2, on=3)],
        facility_feed=[facility_row(1)],
        customer_feed=[customer(1), customer(2)],
    )
    withdraw = partial(
        withdraw_bad_deliveries, spark, data_dir, warehouse.folder, day(2)
    )
    daily_warehouse_run(spark, data_dir, warehouse.folder, day(3))

    changes_df = withdraw().select(
        "loan_id", "action", "new_owner_id", "new_loan_amount"
    )
    assert row_multiset(changes_df) == row_multiset(
        [
            ("L-A-0001", "restored", "CUST-001", 1000),
            ("L-A-0003", "deleted", None, None),
            ("F-B-0001", "reassigned", "CUST-001", 500),
        ]
    )
    owners_df = warehouse.read(CURATED.account).select("account_id", "customer_id")
    assert row_multiset(owners_df) == row_multiset(
        [("ACC-001", "CUST-001"), ("ACC-002", "CUST-002")]
    )
    assert [warehouse.read(name).count() for name in CURATED[:2]] == [3, 3]
    assert row_multiset(
        warehouse.read(PUBLISHED_SALES).select("total_exposure")
    ) == row_multiset([(2000,), (500,)])
    log_df = read_run_log(warehouse, day(2)).where("stage = 'list_deliveries'")
    assert log_df.first().detail == f"term_loan_feed of {evening(2)}: 2 rows"

    correction = term_loan(1, on=2, loan_amount=7, ingestion_ts=evening(4))
    add_parquet_file(data_dir, "term_loan_feed", [correction])
    loans_df = load_term_loans(spark, data_dir, warehouse.folder).select(
        "loan_id", "loan_amount"
    )
    assert row_multiset(loans_df) == row_multiset([("L-A-0001", 7), ("L-A-0002", 1000)])
    versions_before = versions(warehouse)
    assert (withdraw().count(), versions(warehouse)) == (0, versions_before)


def record_withdrawn_deliveries(warehouse, data_dir: str, on: int) -> None:
    feeds = Feeds.open(warehouse.spark, data_dir, warehouse)
    DeliveryRollback(warehouse, feeds, day(on), systems=LOAN_SYSTEMS).list_deliveries()


@pytest.fixture
def after_withdrawal(spark, warehouse, tmp_path):
    """Return a function that runs a job before and after the day 2 deliveries are withdrawn.

    The term loans are resent with the same row count. A final rerun checks idempotency.
    """
    bad_rows = [
        term_loan(1, on=2, customer_id="CUST-002", loan_amount=9),
        term_loan(3, on=2),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        term_loan_feed=[term_loan(1), *bad_rows],
        facility_feed=[facility_row(1), facility_row(2, on=2)],
        customer_feed=[customer(1), customer(2)],
    )

    def run_job(job):
        job(spark, data_dir, warehouse.folder)
        record_withdrawn_deliveries(warehouse, data_dir, on=2)
        resent_rows = [term_loan(n, on=2, ingestion_ts=evening(3)) for n in (2, 4)]
        add_parquet_file(data_dir, "term_loan_feed", resent_rows)
        result_df = job(spark, data_dir, warehouse.folder)
        folders_before = get_table_folders()
        job(spark, data_dir, warehouse.folder)
        assert get_table_folders() == folders_before
        return result_df

    def get_table_folders() -> dict:
        return {table.name: table.folders() for table in warehouse.tables()}

    return run_job


def test_owner_history_excludes_withdrawn_delivery(after_withdrawal):
    assert row_multiset(after_withdrawal(scd2_account_owners)) == row_multiset(
        (f"ACC-00{n}", day(on), None, f"CUST-00{n}", True)
        for n, on in ((1, 1), (2, 2), (4, 2))
    )


def test_incremental_sales_refresh_excludes_withdrawn_delivery(after_withdrawal):
    changes_df = after_withdrawal(monthly_sales_incremental_refresh)
    measures_df = changes_df.select(
        "old_loans", "new_loans", "old_exposure", "new_exposure"
    )
    assert row_multiset(measures_df) == row_multiset(
        [(1, 2, 9, 2000), (2, 1, 1000, 500)]
    )


def test_snapshot_history_excludes_withdrawn_delivery(after_withdrawal):
    assert row_multiset(
        after_withdrawal(snapshot_history_append).select("batch_date")
    ) == row_multiset([(day(1),)])


def test_parking_excludes_withdrawn_delivery(after_withdrawal, warehouse):
    parked_df = after_withdrawal(park_loans_awaiting_customers)
    assert row_multiset(parked_df.select("loan_id")) == row_multiset([("L-A-0004",)])
    admitted_df = warehouse.read(ADMITTED_LOANS).select("loan_id", "loan_amount")
    assert row_multiset(admitted_df) == row_multiset(
        [("L-A-0001", 1000), ("L-A-0002", 1000), ("F-B-0001", 500)]
    )


def test_key_gate_validates_correction_with_same_row_count(spark, warehouse, tmp_path):
    def count_failures() -> int:
        feeds = Feeds.open(spark, data_dir, warehouse)
        update_control_totals(warehouse, feeds, day(1))
        return sum(result.failures for result in key_gate_results(warehouse, feeds))

    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=[term_loan(1), term_loan(2)]
    )
    assert count_failures() == 0
    record_withdrawn_deliveries(warehouse, data_dir, on=1)
    add_parquet_file(
        data_dir,
        "term_loan_feed",
        [term_loan(1, ingestion_ts=evening(2)) for _ in range(2)],
    )
    assert count_failures() == 1


def test_loan_is_parked_until_customer_arrives(spark, warehouse, tmp_path):
    def run_parking():
        parked_df = park_loans_awaiting_customers(spark, data_dir, warehouse.folder)
        return row_multiset(
            parked_df.select("loan_id", "parked_date", "released_date", "is_current")
        )

    loans = [term_loan(1), term_loan(2), term_loan(3, customer_id=None)]
    data_dir = write_tables(tmp_path / "data", term_loan_feed=loans)
    assert run_parking() == row_multiset(
        (f"L-A-000{n}", day(1), None, False) for n in (1, 2, 3)
    )

    same_day_customer = customer(1, ingestion_ts=evening(1, minute=30))
    add_parquet_file(
        data_dir,
        "customer_feed",
        [same_day_customer, customer(2, on=3, cust_code=" CUST-002")],
    )
    expected = row_multiset(
        [("L-A-0002", day(1), day(3), True), ("L-A-0003", day(1), None, False)]
    )
    assert run_parking() == expected
    versions_before = versions(warehouse)
    assert (run_parking(), versions(warehouse)) == (expected, versions_before)


def test_incremental_parking_matches_full_recompute(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    tables = generate_edge_case_tables(seed=6)
    for start, end in ((-99, 30), (30, 120), (120, 300)):
        for source in SOURCES:
            rows = tables[source.feed]
            batch_rows = [
                row
                for row in rows
                if evening(start) <= row["ingestion_ts"] < evening(end)
            ]
            add_parquet_file(data_dir, source.feed, batch_rows)
        parked_df = park_loans_awaiting_customers(spark, data_dir, warehouse.folder)
    assert_matches_sql(parked_df, get_job_sql(park_loans_awaiting_customers), data_dir)


def test_control_totals_reconcile_all_rows_and_detect_data_loss(
    spark, warehouse, tmp_path
):
    def count_failures() -> int:
        return sum(
            row.failures for row in warehouse.read(results_table("loads")).collect()
        )

    second_batch = [
        term_loan(1, on=2, **overrides)
        for overrides in ({}, {"loan_amount": 7}, {"loan_id": None})
    ]
    loans = [
        term_loan(1),
        term_loan(2),
        *second_batch,
        term_loan(3, ingestion_ts=evening(3)),
    ]
    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=loans, customer_feed=[customer(1)]
    )
    assert row_multiset(
        load_control_totals(spark, data_dir, warehouse.folder).drop("ingestion_ts")
    ) == row_multiset(
        [
            ("term_loan_feed", day(1), 2, 0, 0, 0, 1, 1, 2000, 1000, "passed"),
            ("term_loan_feed", day(2), 3, 0, 1, 1, 0, 1, 2007, 7, "failed"),
            ("term_loan_feed", day(1), 1, 1, 0, 0, 0, 0, 1000, 0, "skipped"),
            ("customer_feed", day(1), 1, 0, 0, 0, 0, 1, None, None, "passed"),
        ]
    )
    assert count_failures() == 0
    table = warehouse.table(TERM_LOANS.table)
    table.replace(table.read().where("loan_id = 'L-A-0001'"))
    load_control_totals(spark, data_dir, warehouse.folder)
    assert count_failures() == 1


def test_control_totals_count_duplicates_and_rows_with_missing_values(spark, tmp_path):
    duplicate_row = term_loan(1)
    undated_rows = [term_loan(2, batch_date=None, ingestion_ts=None) for _ in range(2)]
    edge_case_rows = [
        term_loan(3, loan_id=""),
        term_loan(4),
        term_loan(4, loan_amount=None),
    ]
    data_dir = write_tables(
        tmp_path,
        term_loan_feed=[duplicate_row, duplicate_row, *undated_rows, *edge_case_rows],
        facility_feed=[
            facility_row(1, facility_id="L-A-0001"),
            facility_row(2, record_id=None),
        ],
        customer_feed=[customer(1, cust_code=code) for code in ("C", " C ", " ", None)],
    )
    assert row_multiset(
        control_totals(Feeds.open(spark, data_dir)).drop("ingestion_ts")
    ) == row_multiset(
        [
            ("term_loan_feed", day(1), 5, 0, 0, 2, 0, 3, 4000, 2000, "failed"),
            ("term_loan_feed", None, 2, 0, 0, 1, 0, 1, 2000, 1000, "failed"),
            ("facility_feed", day(1), 2, 0, 0, 0, 0, 2, 1000, 500, "passed"),
            ("customer_feed", day(1), 4, 0, 2, 1, 0, 1, None, None, "failed"),
        ]
    )


def test_lineage_traces_source_records_and_raises_on_mismatch(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        term_loan_feed=[
            term_loan(1, record_id=11),
            term_loan(2, record_id=12, account_id=None),
        ],
        facility_feed=[facility_row(1, on=2, record_id=21, customer_id="CUST-002")],
        customer_feed=[
            customer(2, record_id=31),
            customer(2, on=2, record_id=32, st="BB"),
        ],
    )
    lineage_df = trace_sales_lineage(spark, data_dir, warehouse.folder)
    owner_lineage = ("CUST-002", "B", 21, 32, "BB", "Farming")
    assert row_multiset(
        lineage_df.drop("loan_id", "origination_month", "loan_product")
    ) == row_multiset(
        [
            ("A", 11, 1000, *owner_lineage),
            ("B", 21, 500, *owner_lineage),
            ("A", 12, 1000, *[None] * 6),
        ]
    )
    table = warehouse.table(TERM_LOANS.table)
    table.replace(table.read().limit(1))
    with pytest.raises(LineageMismatchError):
        trace_sales_lineage(spark, data_dir, warehouse.folder)
