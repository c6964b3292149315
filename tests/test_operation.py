"""Tests for the warehouse's scheduled daily runs."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.plans.feeds import SOURCES, TERM_LOANS, Feeds
from loanloom.plans.layout import (
    CURATED,
    PRIOR_TABLES,
    PUBLISHED_SALES,
    SALES_VIEW,
    read_curated,
    results_table,
)
from loanloom.plans.period import get_scheduled_run_time
from loanloom.plans.runs.operation import (
    JOURNAL,
    quarantine_table,
    scheduled_daily_runs,
)
from loanloom.plans.runs.takeover import QUARANTINE_TABLES
from loanloom.plans.sales.links import build_linked_sales
from loanloom.plans.suites import curated_suite, sales_rules
from loanloom.quality.gate import run_suite
from loanloom.sources import scratch
from loanloom.sources.warehouse import Table, Warehouse
from tests.support import (
    row_multiset,
    customer,
    day,
    evening,
    facility_row,
    term_loan,
    write_tables,
)

COMPARED_TABLES = (
    *(name for source in SOURCES for name in (source.table, quarantine_table(source))),
    *CURATED,
    *map(results_table, ("structured", "curated")),
    PUBLISHED_SALES,
    JOURNAL,
)
PRIOR_LOAD_METADATA = {"batch_date": day(0), "ingestion_ts": evening(0)}


@pytest.fixture(scope="module")
def five_days(tmp_path_factory) -> str:
    """Write five days of feeds. A day 2 loan's customer arrives on day 3; day 4 has no facilities."""
    closed_loan = term_loan(9, exposure_amount=700, **PRIOR_LOAD_METADATA)
    customer_fields = {
        "customer_name": "Nine",
        "customer_country_cd": "US",
        "customer_state_cd": "BB",
    }
    return write_tables(
        tmp_path_factory.mktemp("five_days"),
        prior_loan=[closed_loan, closed_loan, {"loan_id": "L-A-0001"}],
        prior_account_loan=[closed_loan, closed_loan | {"account_id": "ACC-404"}],
        prior_account=[closed_loan],
        prior_customer=[closed_loan | customer_fields],
        term_loan_feed=[
            term_loan(1),
            term_loan(2, on=2),
            term_loan(3, on=3, term_months=7),
            *(
                term_loan(4, on=4, customer_id="CUST-001", loan_amount=n)
                for n in (1, 2)
            ),
            term_loan(5, on=2, ingestion_ts=evening(5)),
            term_loan(6, on=5),
        ],
        facility_feed=[facility_row(1, on=n) for n in (1, 2, 3, 5)],
        customer_feed=[customer(1), customer(2, on=3)],
    )


def operate(spark, data_dir: str, last_days: list[int], **options) -> Warehouse:
    warehouse = Warehouse(spark)
    for day_number in last_days:
        scheduled_daily_runs(
            spark, data_dir, warehouse.folder, last_day=day(day_number), **options
        )
    return warehouse


def contents(warehouse: Warehouse) -> dict:
    return {
        name: sorted(map(repr, warehouse.read(name).collect()))
        for name in COMPARED_TABLES
    }


@pytest.fixture(scope="module")
def operated(spark, five_days) -> list[Warehouse]:
    """Run the five days in one call, one call per day, and two calls with `await_customers`."""
    run = partial(operate, spark, five_days)
    run_awaiting_customers = partial(run, [2, 5], await_customers=True)
    return run_concurrently(
        spark,
        [partial(run, [5]), partial(run, [1, 2, 3, 4, 5, 5]), run_awaiting_customers],
    )


def test_feed_check_and_quality_gates_run_per_day(operated):
    journal_df = operated[0].read(JOURNAL).orderBy("run_date")
    assert [tuple(row) for row in journal_df.drop("run_date", "cause").collect()] == [
        ("success", "success", "success", True, 0, 0, 3),
        ("success", "success", "failed", False, 0, 0, 2),
        ("success", "success", "success", True, 0, 1, 2),
        ("failed", "skipped", "skipped", False, 0, 0, 0),
        ("success", "success", "failed", False, 1, 1, 3),
    ]
    causes = [row.cause for row in journal_df.collect()]
    assert "curated/account.customer_id relationships (1)" in causes[1]
    assert causes[3] == "no delivery from facility_feed"


def test_published_sales_reflect_last_successful_run(operated):
    sales_df = operated[0].read(PUBLISHED_SALES)
    assert row_multiset(
        sales_df.select("us_region", "loan_product", "total_exposure", "ingestion_ts")
    ) == row_multiset(
        (*group, get_scheduled_run_time(day(3)))
        for group in [
            ("AA", "TERM_LOAN", 2000),
            ("AA", "REVOLVER", 500),
            ("BB", "TERM_LOAN", 700),
        ]
    )


def test_single_catch_up_run_matches_daily_runs(operated):
    assert contents(operated[0]) == contents(operated[1])


def test_invalid_rows_are_quarantined_with_reason(operated):
    def get_quarantine_reasons(table_name: str):
        return row_multiset(
            operated[0].read(table_name).select("loan_id", F.col("broken_rules")[0])
        )

    assert get_quarantine_reasons(quarantine_table(TERM_LOANS)) == row_multiset(
        [("L-A-0003", "term_months:invalid"), ("L-A-0004", "loan_id:repeated")]
    )
    assert get_quarantine_reasons(QUARANTINE_TABLES.loan) == row_multiset(
        [("L-A-0009", "loan_id:repeated"), ("L-A-0001", "origination_date:missing")]
    )
    assert get_quarantine_reasons(QUARANTINE_TABLES.account_loan) == row_multiset(
        [("L-A-0009", "account_id:unknown")]
    )


def test_loans_awaiting_customer_do_not_block_publishing(operated):
    journal = operated[2].read(JOURNAL).orderBy("run_date").collect()
    assert [row.sales_published for row in journal] == [True, True, True, False, True]
    assert [row.loaded_rows for row in journal] == [3, 1, 3, 0, 2]


def test_run_can_be_retried_after_final_step_fails(
    spark, five_days, operated, warehouse
):
    def failing_append(table: Table, rows, **notes) -> None:
        raise OSError("power cut")

    run = partial(
        scheduled_daily_runs, spark, five_days, warehouse.folder, last_day=day(5)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Table, "append", failing_append)
        run()
    run()
    assert contents(warehouse) == contents(operated[0])


def test_feed_records_are_not_rematerialized_per_step(
    spark, monkeypatch, warehouse, tmp_path
):
    ids, days = range(1, 21), range(1, 21)
    loans = [term_loan(n, on=d) for n in ids for d in days]
    facilities = [facility_row(n, on=d, utilized_amount=d) for n in ids for d in days]
    data_dir = write_tables(
        tmp_path / "data",
        term_loan_feed=loans,
        facility_feed=facilities,
        customer_feed=[*map(customer, ids)],
    )
    monkeypatch.setattr(
        scratch, "_shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    journal_df = scheduled_daily_runs(
        spark, data_dir, warehouse.folder, last_day=day(days[-1])
    )
    assert row_multiset(journal_df.select("sales_published")) == {(True,): len(days)}

    # Expect one row per loan or facility record, per account per day, per customer and per owner.
    scratch_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "scratch").rglob("*.parquet")
    ]
    expected_rows = len(loans) + len(facilities) + len(ids) * (len(days) + 2)
    assert sum(metadata.num_rows for metadata in scratch_metadata) == expected_rows


def test_six_month_run_reconciles_all_days_and_rows(spark, warehouse, small_dir):
    journal = scheduled_daily_runs(spark, small_dir, warehouse.folder).collect()
    assert sorted(row.run_date for row in journal) == [day(n) for n in range(1, 182)]
    last_day = max(row.run_date for row in journal if row.test_curated != "skipped")

    feeds = Feeds.open(spark, small_dir)
    landed_feeds = feeds.where(
        F.expr(f"ingestion_ts < TIMESTAMP_NTZ '{get_scheduled_run_time(last_day)}'")
    )
    assert sum(sum(row[-3:]) for row in journal) == sum(
        landed_feeds.raw(s).count() for s in SOURCES
    )
    for prior_name, curated_name, quarantine_name in zip(
        PRIOR_TABLES, CURATED, QUARANTINE_TABLES, strict=True
    ):
        output_dfs = warehouse.table(curated_name).read_if_exists(
            version=1
        ), warehouse.read(quarantine_name)
        assert sum(df.count() for df in output_dfs) == feeds.table(prior_name).count()

    curated = read_curated(warehouse)
    tables = dict(zip(CURATED, curated)) | {
        SALES_VIEW: build_linked_sales(curated, get_scheduled_run_time(last_day))
    }
    expected = run_suite(tables, {**curated_suite(last_day), SALES_VIEW: sales_rules()})
    results_df = warehouse.table(results_table("curated")).read_partitions(
        "run_date", [last_day]
    )
    assert row_multiset(results_df.drop("gate_passed", "run_date")) == row_multiset(
        expected
    )
