"""Tests for the watermark, merge, insert-only and snapshot load strategies."""

import itertools
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from loanloom.operators.latest import latest_per_key
from loanloom.operators.loads import (
    insert_new_keys,
    load_past_watermark,
    load_new_deliveries,
    merge_into,
)
from loanloom.operators.merge import DuplicateKeyError
from loanloom.plans.curated.accounts import insert_new_accounts, merge_accounts
from loanloom.plans.curated.customers import insert_new_customers, merge_customers
from loanloom.plans.curated.loans import build_account_loan_links, merge_listed_columns
from loanloom.plans.feeds import FACILITIES, TERM_LOANS, Feeds
from loanloom.plans.history.loans import FACILITY_SNAPSHOTS, snapshot_history_append
from loanloom.plans.structured.loans import (
    backfill_late_deliveries,
    backfill_late_term_loans,
    full_refresh_structured_loans,
    load_facilities,
    load_term_loans,
)
from loanloom.sources.literal import create_local_dataframe
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    row_multiset,
    day,
    evening,
    facility_row,
    create_input_df,
    term_loan,
    write_tables,
)

KEY_COLUMNS = ["loan_id"]


@pytest.fixture
def table(warehouse):
    return warehouse.table("layer/table")


@pytest.fixture
def feed(spark):
    return lambda *rows: create_input_df(spark, "term_loan_feed", rows)


@pytest.fixture
def keyed(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "key string, listed int, other int"
    )


def reference_load(rows: list[dict]) -> list[dict]:
    stored, by_ingestion_ts = [], itemgetter("ingestion_ts")
    for _, batch in itertools.groupby(
        sorted(rows, key=by_ingestion_ts), by_ingestion_ts
    ):
        watermark = max((row["batch_date"] for row in stored), default=None)
        accepted = [
            row for row in batch if watermark is None or row["batch_date"] > watermark
        ]
        replaced_keys = {row["loan_id"] for row in accepted} - {None}
        stored = [
            row for row in stored if row["loan_id"] not in replaced_keys
        ] + accepted
    return stored


@pytest.mark.parametrize("seed", [2, 3])
def test_catch_up_loads_match_sequential_batch_loads(table, feed, seed):
    rows = generate_edge_case_tables(seed)["term_loan_feed"]
    for cutoff_ts in (evening(20), evening(100), evening(300), evening(300)):
        landed_rows = [row for row in rows if row["ingestion_ts"] < cutoff_ts]
        load_past_watermark(table, feed(*landed_rows), KEY_COLUMNS)
        assert row_multiset(table.read()) == row_multiset(
            feed(*reference_load(landed_rows))
        )


def test_late_and_resent_rows_are_dropped_and_counted(table, feed):
    initial_rows = [term_loan(1, on=2), term_loan(2, on=2)]
    assert load_past_watermark(table, feed(*initial_rows), KEY_COLUMNS) == (None, 2, 0)
    late = term_loan(3, on=1, ingestion_ts=evening(3))
    resent = term_loan(1, on=2, ingestion_ts=evening(4))
    report = load_past_watermark(
        table, feed(*initial_rows, late, resent, term_loan(2, on=5)), KEY_COLUMNS
    )
    assert report == (day(2), 1, 2)
    assert (table.notes()["accepted_rows"], table.notes()["late_rows"]) == (1, 2)
    loans_df = table.read().select("loan_id", "ingestion_ts")
    assert row_multiset(loans_df) == row_multiset(
        [("L-A-0001", evening(2)), ("L-A-0002", evening(5))]
    )


def test_load_with_only_late_rows_counts_them_once(table, feed):
    rows = [term_loan(1, on=2), term_loan(2, on=1, ingestion_ts=evening(3))]
    load_past_watermark(table, feed(rows[0]), KEY_COLUMNS)
    reports = [load_past_watermark(table, feed(*rows), KEY_COLUMNS) for _ in range(2)]
    assert [report.late_rows for report in reports] == [1, 0]
    assert (table.notes()["late_rows"], table.version()) == (1, 2)


def test_incremental_load_does_not_rewrite_existing_files(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", facility_feed=[facility_row(n) for n in range(50)]
    )
    files_before = set(load_facilities(spark, data_dir, warehouse.folder).inputFiles())
    add_parquet_file(
        data_dir, "facility_feed", [facility_row(n, on=2) for n in (49, 50)]
    )
    loans_df = load_facilities(spark, data_dir, warehouse.folder)
    new_files = set(loans_df.inputFiles()) - files_before
    assert files_before < set(loans_df.inputFiles())
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2
    assert row_multiset(loans_df.select("batch_date")) == {(day(1),): 49, (day(2),): 2}


@pytest.mark.parametrize(("load_if_empty", "rows"), [(True, 1), (False, 0)])
def test_empty_table_has_no_watermark(table, feed, load_if_empty, rows):
    table.replace(feed())
    load_past_watermark(
        table, feed(term_loan(1)), KEY_COLUMNS, load_if_empty=load_if_empty
    )
    assert table.read().count() == rows


@pytest.mark.parametrize(
    ("column", "limit"), [("ingestion_ts", evening), ("batch_date", day)]
)
def test_loading_new_deliveries_matches_full_recompute(table, feed, column, limit):
    rows = generate_edge_case_tables(seed=2)["term_loan_feed"]
    for day_number in (20, 90, 160, 300):
        delivered_df = feed(*(row for row in rows if row[column] < limit(day_number)))
        load_new_deliveries(table, delivered_df, KEY_COLUMNS)
        assert row_multiset(table.read()) == row_multiset(
            latest_per_key(delivered_df, KEY_COLUMNS)
        )
    version = table.version()
    load_new_deliveries(table, delivered_df, KEY_COLUMNS)
    assert table.version() == version


def test_incremental_loads_resume_after_full_refresh(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path, term_loan_feed=[term_loan(1), term_loan(2)])
    full_refresh_structured_loans(spark, data_dir, warehouse.folder, day(3), evening(3))
    add_parquet_file(data_dir, "term_loan_feed", [term_loan(2, on=4)])
    loans_df = load_term_loans(spark, data_dir, warehouse.folder).select(
        "loan_id", "batch_date"
    )
    assert row_multiset(loans_df) == row_multiset(
        [("L-A-0001", day(3)), ("L-A-0002", day(4))]
    )


def test_merge_updates_listed_columns_and_inserts_unmatched_rows(table, keyed):
    table.replace(keyed(("a", 1, 1), ("a", 2, 2), ("b", 3, 3), (None, 4, 4)))
    merge_into(
        table, keyed(("a", None, 9), ("c", 7, 9), (None, 8, 9)), ["key"], ["listed"]
    )
    assert row_multiset(table.read()) == row_multiset(
        [
            ("a", None, 1),
            ("a", None, 2),
            ("b", 3, 3),
            (None, 4, 4),
            ("c", 7, None),
            (None, 8, None),
        ]
    )


def test_merge_rejects_duplicate_source_keys(table, keyed):
    merge_into(table, keyed(("a", 1, 1), (None, 2, 2), (None, 2, 2)), ["key"])
    with pytest.raises(DuplicateKeyError, match="'b'"):
        merge_into(table, keyed(("a", 5, 5), ("b", 1, 1), ("b", 2, 2)), ["key"])
    assert row_multiset(table.read()) == row_multiset(
        [("a", 1, 1), (None, 2, 2), (None, 2, 2)]
    )


def test_merge_creates_missing_target_from_source(spark, tmp_path):
    add_parquet_file(tmp_path, "term_loan_feed", [term_loan(1, customer_id="CUST-009")])
    add_parquet_file(tmp_path, "facility_feed", [facility_row(1, on=2)])
    accounts_df = merge_accounts(spark, str(tmp_path))
    assert row_multiset(accounts_df) == row_multiset(
        [("ACC-001", "CUST-001", day(2), evening(2))]
    )


@pytest.mark.parametrize(
    ("stored", "inserted"),
    [
        ([], ["a", "b", "b", None]),
        (["a"], ["b", "b"]),
        (["a", None], []),
    ],
)
def test_insert_only_follows_sql_not_in_semantics(table, keyed, stored, inserted):
    table.replace(keyed(*((key, 0, 0) for key in stored)))
    insert_new_keys(
        table, keyed(*((key, 1, 1) for key in ["a", "b", "b", None])), ["key"]
    )
    assert row_multiset(table.read()) == row_multiset(
        [(k, 0, 0) for k in stored] + [(k, 1, 1) for k in inserted]
    )
    assert table.notes()["null_key"] == (None in stored)


@pytest.mark.parametrize(
    "job", [insert_new_accounts, insert_new_customers, merge_listed_columns]
)
def test_load_is_idempotent(spark, warehouse, small_dir, job):
    first_run = row_multiset(job(spark, small_dir, warehouse.folder))
    assert row_multiset(job(spark, small_dir, warehouse.folder)) == first_run


@pytest.mark.parametrize("job", [merge_accounts, merge_customers])
def test_merge_rerun_inserts_only_null_key_rows(spark, warehouse, awkward_dir, job):
    first_run, second_run = (
        row_multiset(job(spark, awkward_dir, warehouse.folder)) for _ in range(2)
    )
    assert first_run < second_run
    assert {key for key, *_ in second_run - first_run} == {None}


def test_resent_snapshot_overwrites_only_its_partition(spark, warehouse, tmp_path):
    def load_and_list_files() -> set[str]:
        snapshot_history_append(spark, data_dir, warehouse.folder)
        return set(warehouse.read(FACILITY_SNAPSHOTS).inputFiles())

    data_dir = write_tables(
        tmp_path, facility_feed=[facility_row(n, on=n) for n in (1, 3, 3)]
    )
    files_before = load_and_list_files()
    late_and_resent = [facility_row(9, on=n, ingestion_ts=evening(5)) for n in (2, 3)]
    add_parquet_file(data_dir, "facility_feed", late_and_resent)
    files_after = load_and_list_files()
    assert (
        files_before & files_after
        == {path for path in files_before if f"batch_date={day(1)}" in path}
        != set()
    )
    assert load_and_list_files() == files_after
    assert row_multiset(
        warehouse.read(FACILITY_SNAPSHOTS).select("batch_date", "loan_id")
    ) == row_multiset(
        [(day(1), "F-B-0001"), (day(2), "F-B-0009"), (day(3), "F-B-0009")]
    )


@pytest.mark.parametrize(
    ("backfill", "system"),
    [(backfill_late_deliveries, FACILITIES), (backfill_late_term_loans, TERM_LOANS)],
)
def test_backfill_repairs_table_and_rerun_is_noop(
    spark, warehouse, awkward_dir, backfill, system
):
    assert backfill(spark, awkward_dir, warehouse.folder).count() > 0
    latest_df = Feeds.open(spark, awkward_dir).current(system)
    assert row_multiset(warehouse.read(system.table)) == row_multiset(latest_df)
    version = warehouse.table(system.table).version()
    assert backfill(spark, awkward_dir, warehouse.folder).isEmpty()
    assert warehouse.table(system.table).version() == version


def test_account_loan_links_are_sorted_across_files(spark, configure, medium_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    files = sorted(build_account_loan_links(spark, medium_dir).inputFiles())
    rows = [
        row
        for file in files
        for row in pq.read_table(file, partitioning=None).to_pylist()
    ]
    sort_keys = [(row["account_id"], row["origination_date"]) for row in rows]
    sort_keys = [pair for pair in sort_keys if None not in pair]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
