"""End-to-end pipeline tests for quality gates, the run log and warehouse state after failures."""

import datetime as dt
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanloom.plain_sql import get_job_sql
from loanloom.plans.audits.declared import (
    dq_curated_tables,
    dq_structured_customers,
    dq_structured_loans,
)
from loanloom.plans.audits.reconciliation import (
    orphan_references,
    reconcile_account_owners,
    reconcile_accounts,
    reconcile_customers,
    reconcile_link_dates,
    reconcile_link_exposure,
    reconcile_links,
    reconcile_loans,
)
from loanloom.plans.feeds import SOURCES, TERM_LOANS, Feeds
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    CURATED,
    PUBLISHED_SALES,
    register_tables,
    results_table,
)
from loanloom.plans.period import RUN_DATE
from loanloom.plans.runs.daily import LAYER_STAGES, FeedMissing, daily_warehouse_run
from loanloom.plans.runs.exports import (
    EXPORT_REPORT,
    csv_rebuild_and_export,
    export_layers_csv,
)
from loanloom.plans.runs.gated import daily_run_gated
from loanloom.plans.runs.log import read_run_log
from loanloom.plans.runs.quarantine import (
    LOAN_QUARANTINE,
    QuarantiningRun,
    RowReconciliationError,
)
from loanloom.plans.runs.restart import daily_run_restart
from loanloom.plans.runs.withdrawal import withdraw_bad_deliveries
from loanloom.plans.structured.loans import full_refresh_structured_loans
from loanloom.quality.gate import GateBlocked
from loanloom.sources.csv_export import ExportError
from loanloom.sources.warehouse import Warehouse
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    row_multiset,
    customer,
    day,
    evening,
    facility_row,
    with_row_counter,
    term_loan,
    write_tables,
)

STRUCTURED_TABLES = (*(source.table for source in SOURCES), *REFERENCE_TABLES.values())
ALL_TABLES = (*STRUCTURED_TABLES, *CURATED, PUBLISHED_SALES)


def contents(warehouse: Warehouse, table_names=ALL_TABLES) -> dict:
    return {name: row_multiset(warehouse.read(name)) for name in table_names}


def get_written_tables(warehouse: Warehouse) -> tuple[str, ...]:
    return tuple(name for name in ALL_TABLES if warehouse.table(name).version())


def get_account_owners(warehouse: Warehouse) -> dict[str, str]:
    return dict(
        warehouse.read(CURATED.account).select("account_id", "customer_id").collect()
    )


def collect_run_log(warehouse: Warehouse, run_date: dt.date) -> list:
    return read_run_log(warehouse, run_date).orderBy("attempt", "entry").collect()


@pytest.fixture
def clean_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        term_loan_feed=[term_loan(1), term_loan(2)],
        facility_feed=[
            facility_row(1),
            facility_row(3, acct_id="ACC-001", customer_id="CUST-001"),
        ],
        customer_feed=[customer(1), customer(2, sector=None)],
    )


def test_full_rerun_after_per_layer_runs_is_idempotent(spark, warehouse, awkward_dir):
    for layer, stages in LAYER_STAGES.items():
        daily_warehouse_run(spark, awkward_dir, warehouse.folder, layer=layer)
        assert (
            tuple(
                e.stage
                for e in collect_run_log(warehouse, RUN_DATE)[-len(stages) - 1 : -1]
            )
            == stages
        )
    tables = (*ALL_TABLES, results_table("structured"), results_table("curated"))
    before = contents(warehouse, tables)
    rerun_df = daily_warehouse_run(spark, awkward_dir, warehouse.folder)
    assert contents(warehouse, tables) == before
    assert_matches_sql(rerun_df, get_job_sql(daily_warehouse_run), awkward_dir)


def test_blocked_run_preserves_last_published_sales(spark, warehouse, clean_dir):
    add_parquet_file(clean_dir, "term_loan_feed", [term_loan(9, on=2)])
    add_parquet_file(clean_dir, "facility_feed", [facility_row(1, on=2)])
    run = partial(
        daily_warehouse_run, spark, clean_dir, warehouse.folder, blocking=True
    )
    sales_df = run(day(1), skip_later_days=True, basis="utilized")
    assert row_multiset(
        sales_df.select("industry", "loan_product", "loan_count", "total_exposure")
    ) == row_multiset(
        [
            ("Farming", "TERM_LOAN", 1, 1000),
            (None, "TERM_LOAN", 1, 1000),
            ("Farming", "REVOLVER", 2, 400),
        ]
    )
    with pytest.raises(GateBlocked, match="customer_id relationships"):
        run(day(2))
    assert warehouse.table(PUBLISHED_SALES).version() == 1


def test_insert_only_mode_keeps_original_account_owner(spark, warehouse, clean_dir):
    daily_warehouse_run(spark, clean_dir, warehouse.folder, day(1), insert_only=True)
    updated_and_new_loans = [term_loan(n, on=2, customer_id="CUST-001") for n in (2, 5)]
    add_parquet_file(clean_dir, "term_loan_feed", updated_and_new_loans)
    daily_warehouse_run(spark, clean_dir, warehouse.folder, day(2), insert_only=True)
    owners = dict(
        warehouse.read(CURATED.account).select("account_id", "customer_id").collect()
    )
    assert owners == {
        "ACC-001": "CUST-001",
        "ACC-002": "CUST-002",
        "ACC-005": "CUST-001",
    }


def test_full_refresh_loads_late_arriving_rows_and_drops_stale_rows(
    spark, warehouse, clean_dir
):
    run = partial(daily_warehouse_run, spark, clean_dir, warehouse.folder, day(1))
    late_row = term_loan(2, account_id="ACC-007", ingestion_ts=evening(2))
    add_parquet_file(clean_dir, "term_loan_feed", [late_row])
    for full_refresh, expected_account_id in ((False, "ACC-002"), (True, "ACC-007")):
        run(full_refresh=full_refresh)
        accounts_df = warehouse.read(CURATED.account).select("account_id")
        assert row_multiset(accounts_df) == row_multiset(
            [("ACC-001",), (expected_account_id,)]
        )


def test_audits_exports_and_sql_read_tables_written_by_run(spark, warehouse, clean_dir):
    daily_warehouse_run(spark, clean_dir, warehouse.folder, day(1), blocking=True)
    for reconcile in (
        orphan_references,
        reconcile_account_owners,
        reconcile_accounts,
        reconcile_customers,
        reconcile_link_dates,
        reconcile_link_exposure,
        reconcile_links,
        reconcile_loans,
    ):
        assert reconcile(spark, clean_dir, warehouse.folder).isEmpty()
    exports_df = export_layers_csv(spark, clean_dir, warehouse.folder)
    assert row_multiset(exports_df.select("status")) == {("exported",): len(ALL_TABLES)}

    register_tables(warehouse)
    duplicates = {
        name: warehouse.read(name).limit(1)
        for name in (*STRUCTURED_TABLES, CURATED.loan)
    }
    for name, duplicate_df in duplicates.items():
        warehouse.table(name).append(duplicate_df)
    assert spark.sql("SELECT count(*) FROM curated_loan").first()[0] == 5
    for job, error_count in {
        dq_structured_loans: 2,
        dq_structured_customers: 1,
    }.items():
        failed_df = job(spark, clean_dir, warehouse.folder, day(1)).where(
            "status = 'error'"
        )
        assert row_multiset(failed_df.select("test")) == {("unique",): error_count}
    failed_df = dq_curated_tables(spark, clean_dir, warehouse.folder, day(1)).where(
        "status = 'error'"
    )
    assert row_multiset(failed_df.select("model", "test")) == row_multiset(
        [(CURATED.loan, "unique")]
    )


def test_each_gate_blocks_downstream_stages(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        term_loan_feed=[term_loan(1, on=n) for n in (1, 2, 2, 3, 4)],
        facility_feed=[facility_row(1, on=n) for n in (2, 3, 4)],
        customer_feed=[
            *(customer(1, on=n) for n in (1, 2, 4)),
            customer(1, on=3, st=None),
        ],
    )
    daily_run_gated(spark, data_dir, warehouse.folder, [day(n) for n in (1, 2, 3, 4)])
    expected_by_day = {
        1: ((), "check_feeds failed with FeedMissing: no delivery from facility_feed"),
        2: (STRUCTURED_TABLES, "test_structured failed with GateBlocked"),
        3: ((*STRUCTURED_TABLES, *CURATED), "us_region not_null (2)"),
        4: (ALL_TABLES, ""),
    }
    for day_number, (expected_tables, expected_error) in expected_by_day.items():
        run_warehouse = Warehouse(spark, warehouse.path(str(day(day_number))))
        last_entry = collect_run_log(run_warehouse, day(day_number))[-1]
        assert get_written_tables(run_warehouse) == expected_tables
        assert last_entry.status == ("failed" if expected_error else "success")
        assert expected_error in (last_entry.detail or "")


@pytest.mark.parametrize("stage", ["run_structured", "run_curated"])
def test_restart_loads_each_batch_exactly_once(spark, warehouse, awkward_dir, stage):
    accounts_df = daily_run_restart(
        spark, awkward_dir, warehouse.folder, stop_before=stage
    )
    assert_matches_sql(accounts_df, get_job_sql(daily_run_restart), awkward_dir)
    assert warehouse.table(TERM_LOANS.table).version() == 2
    log = collect_run_log(warehouse, RUN_DATE)
    run_statuses = [entry.status for entry in log if entry.stage == "run"]
    assert run_statuses == ["started", "failed", "started", "success"]
    assert [e.status for e in log if e.stage == stage] == ["failed", "success"]


def test_quarantining_run_reconciles_row_counts(spark, warehouse, clean_dir):
    invalid_row = term_loan(1, on=3, loan_amount=Decimal(0), term_months=None)
    add_parquet_file(
        clean_dir, "term_loan_feed", [invalid_row, term_loan(1, on=2), term_loan(7)]
    )
    run = QuarantiningRun(warehouse, Feeds.open(spark, clean_dir), day(3))
    run.run_structured()
    assert dict(
        warehouse.read(LOAN_QUARANTINE).select("loan_id", "broken_rules").collect()
    ) == {
        "L-A-0001": ["loan_amount:invalid", "term_months:missing"],
        "L-A-0007": ["customer_id:no_usable_customer"],
    }
    expected_counts = {
        "delivered": 7,
        "published": 4,
        "quarantined": 2,
        "superseded": 1,
    }
    assert str(expected_counts) in run.account_for_rows()

    loans_table = warehouse.table(TERM_LOANS.table)
    loans_table.replace(loans_table.read().where(F.col("loan_id") != "L-A-0001"))
    with pytest.raises(RowReconciliationError):
        run.account_for_rows()


def test_quarantines_all_duplicates_of_invalid_rows_in_one_scan(
    spark, warehouse, tmp_path
):
    valid_row = term_loan(1, on=2)
    invalid_row = term_loan(1, on=3, loan_amount=None)
    orphan_row = term_loan(2)
    invalid_id_rows = [term_loan(1, loan_id=loan_id) for loan_id in (None, "", "0")]
    rows = [
        term_loan(1),
        *[
            valid_row,
            invalid_row,
            orphan_row,
            *invalid_id_rows,
            term_loan(3, customer_id=None),
        ]
        * 2,
    ]
    data_dir = write_tables(
        tmp_path / "data", term_loan_feed=rows, customer_feed=[customer(1)]
    )
    base_feeds = Feeds.open(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)
    loans_df = with_row_counter(base_feeds.raw(TERM_LOANS), rows_read)
    feeds = Feeds(
        lambda name: loans_df if name == TERM_LOANS.feed else base_feeds.table(name)
    )

    QuarantiningRun(warehouse, feeds, day(3)).run_structured()
    assert [row.record_id for row in warehouse.read(TERM_LOANS.table).collect()] == [
        valid_row["record_id"]
    ]
    reasons_df = warehouse.read(LOAN_QUARANTINE).select(
        "loan_id", F.array_join("broken_rules", " ")
    )
    assert row_multiset(reasons_df) == {
        ("L-A-0001", "loan_amount:missing"): 2,
        ("L-A-0002", "customer_id:no_usable_customer"): 1,
        ("L-A-0003", "customer_id:missing"): 2,
        (None, "loan_id:missing"): 2,
        ("", "loan_id:invalid"): 2,
        ("0", "loan_id:invalid"): 2,
    }
    assert rows_read.value == len(rows)


def test_csv_rebuild_exports_all_ten_tables(spark, warehouse, small_dir):
    csv_rebuild_and_export(spark, small_dir, warehouse.folder)
    report = warehouse.read(EXPORT_REPORT).collect()
    assert {row.table_name: row.row_count for row in report} == {
        Path(name).name: warehouse.read(name).count() for name in ALL_TABLES
    }
    for row in report:
        assert list(
            Path(warehouse.path("export", row.layer, row.table_name)).rglob("*.csv")
        )


def test_export_error_fails_run_instead_of_returning_stale_rows(
    spark, warehouse, empty_dir
):
    csv_rebuild_and_export(spark, empty_dir, warehouse.folder)
    staging_dir = Path(warehouse.path("export", "view_layer", "_drafts"))
    staging_dir.rmdir()
    staging_dir.write_text("a file where the export needs a folder")
    with pytest.raises(ExportError):
        csv_rebuild_and_export(spark, empty_dir, warehouse.folder)
    assert collect_run_log(warehouse, RUN_DATE)[-1].status == "failed"


def test_incremental_run_rewrites_only_affected_accounts(spark, warehouse, clean_dir):
    run = partial(daily_warehouse_run, spark, clean_dir, warehouse.folder)
    add_parquet_file(
        clean_dir, "term_loan_feed", [term_loan(4, on=2, account_id="ACC-001")]
    )
    run(day(2))
    (initial_dir,) = warehouse.table(CURATED.account).folders()
    add_parquet_file(clean_dir, "term_loan_feed", [term_loan(4, on=3)])
    run(day(3))

    existing_dir, new_dir = warehouse.table(CURATED.account).folders()
    assert (existing_dir, spark.read.parquet(new_dir).count()) == (initial_dir, 2)
    assert get_account_owners(warehouse) == {
        f"ACC-00{n}": f"CUST-00{n}" for n in (1, 2, 4)
    }


def test_run_after_full_refresh_resolves_correct_owners(spark, warehouse, clean_dir):
    add_parquet_file(
        clean_dir, "facility_feed", [facility_row(1, on=2, customer_id="CUST-002")]
    )
    full_refresh_structured_loans(spark, clean_dir, warehouse.folder)
    daily_warehouse_run(spark, clean_dir, warehouse.folder)
    assert get_account_owners(warehouse) == {
        "ACC-001": "CUST-002",
        "ACC-002": "CUST-002",
    }


def test_null_and_duplicate_ids_block_run_until_delivery_is_withdrawn(
    spark, warehouse, clean_dir
):
    run = partial(
        daily_warehouse_run, spark, clean_dir, warehouse.folder, day(2), blocking=True
    )
    invalid_batch = [
        term_loan(1, on=2),
        term_loan(1, on=2),
        term_loan(2, on=2, loan_id=None),
    ]
    add_parquet_file(clean_dir, "term_loan_feed", invalid_batch)
    add_parquet_file(clean_dir, "facility_feed", [facility_row(1, on=2)])
    for _ in range(2):
        with pytest.raises(GateBlocked, match=r"term_loans.loan_id key_gate \(2\)"):
            run()
    assert get_written_tables(warehouse) == STRUCTURED_TABLES

    withdraw_bad_deliveries(
        spark, clean_dir, warehouse.folder, day(2), ["term_loan_feed"]
    )
    add_parquet_file(
        clean_dir, "term_loan_feed", [term_loan(1, on=2, ingestion_ts=evening(3))]
    )
    assert run().agg(F.sum("loan_count"), F.max("batch_date")).first() == (4, day(2))


def test_daily_customers_option_requires_customer_feed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, term_loan_feed=[term_loan(1)], facility_feed=[facility_row(1)]
    )
    with pytest.raises(FeedMissing, match="customer_feed"):
        daily_warehouse_run(
            spark, data_dir, None, day(1), blocking=True, daily_customers=True
        )
