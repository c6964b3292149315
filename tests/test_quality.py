"""Tests for data quality rules, gates and validated loads. The malformed IDs are synthetic."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from loanloom.jobs import discover_jobs
from loanloom.operators.timelines import FOREVER, as_of
from loanloom.plans.audits.declared import dq_structured_customers, dq_structured_loans
from loanloom.plans.audits.governance import dq_governance_rules
from loanloom.plans.feeds import FACILITIES, Feeds
from loanloom.plans.layout import results_table
from loanloom.plans.structured.screened import (
    CLEAN_LOANS,
    HELD_FACILITIES,
    QUARANTINED_LOANS,
    gated_facility_load,
    quarantine_loan_rows,
    release_held_deliveries,
)
from loanloom.plans.suites import curated_suite, sales_rules, structured_suite
from loanloom.quality.evaluate import count_daily_failures, count_failures, failing_rows
from loanloom.quality.gate import GateBlocked, run_suite
from loanloom.quality.rules import (
    AcceptedValues,
    Expression,
    Format,
    NotNull,
    Relationship,
    Unique,
)
from loanloom.sources.literal import create_local_dataframe
from tests.support import (
    add_parquet_file,
    row_multiset,
    customer,
    day,
    evening,
    facility_row,
    create_input_df,
    with_row_counter,
    term_loan,
    write_tables,
)

# Expected (failure count, failing row count) for each rule on the child table below.
EXPECTED_CHECK_COUNTS = {
    NotNull("code"): (2, 2),
    Unique("code"): (2, 5),
    Unique("code,number"): (1, 2),
    Unique("code", where="number < 3"): (1, 3),
    AcceptedValues("code", ("A1", "xA1", "A1\n")): (1, 2),
    AcceptedValues("number", (1, 2, 3)): (1, 3),
    Expression("number", "number < 4"): (3, 3),
    Format("code", "[AB][0-9]"): (2, 2),
    Relationship("code", "parent", "id"): (4, 4),
    Relationship("code,number", "parent", "id,number", where="code = 'A1'"): (1, 1),
}


@pytest.fixture(scope="module")
def tables(spark):
    codes = ["A1", "A1", "A1", "B2", "B2", "xA1", "A1\n", None, None]
    numbers = [1, 1, 2, 3, None, 4, 4, 4, None]
    return {
        "child": create_local_dataframe(
            spark, zip(codes, numbers), "code string, number int"
        ),
        "parent": create_local_dataframe(
            spark, [("A1", 1), ("A1", 1), (None, 3)], "id string, number int"
        ),
    }


def test_counts_failures_for_each_rule_type(tables):
    results = run_suite(tables, {"child": list(EXPECTED_CHECK_COUNTS)})
    assert [result.failures for result in results] == [
        count for count, _ in EXPECTED_CHECK_COUNTS.values()
    ]


@pytest.mark.parametrize(
    "rule", EXPECTED_CHECK_COUNTS, ids=lambda rule: f"{rule.test}-{rule.column}"
)
def test_returns_failing_rows_for_each_rule(tables, rule):
    failing_df = failing_rows(tables, "child", rule)
    assert (failing_df.columns, failing_df.count()) == (
        ["code", "number"],
        EXPECTED_CHECK_COUNTS[rule][1],
    )


def test_suite_scans_each_table_once(spark, tables):
    rows_read = {name: spark.sparkContext.accumulator(0) for name in tables}
    # Check for index collisions: rule indexes overlap across tables, and "1" is a prefix of "10".
    range_rules = [Expression("number", f"number > {n - 9}") for n in range(1, 13)]
    suite = {
        "child": list(EXPECTED_CHECK_COUNTS),
        "parent": [NotNull("id"), *range_rules, NotNull("id")],
    }
    results = run_suite(
        {name: with_row_counter(tables[name], rows_read[name]) for name in tables},
        suite,
    )
    child_failures = [count for count, _ in EXPECTED_CHECK_COUNTS.values()]
    parent_failures = [1, *[0] * 9, 2, 2, 3, 1]
    assert [result.failures for result in results] == child_failures + parent_failures
    assert {name: counter.value for name, counter in rows_read.items()} == {
        "child": 9,
        "parent": 3,
    }


def test_no_rule_fails_on_empty_tables(tables):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    results = run_suite(empty_tables, {"child": list(EXPECTED_CHECK_COUNTS)})
    assert [result.failures for result in results] == [0] * len(EXPECTED_CHECK_COUNTS)


def test_single_failing_row_in_large_table_is_an_error(spark):
    results = run_suite({"t": spark.range(10**6)}, {"t": [Expression("id", "id > 0")]})
    assert [(result.failures, result.status) for result in results] == [(1, "error")]


def test_daily_failure_counts_match_per_day_snapshots(spark):
    rng = random.Random(0)
    days = [day(n) for n in range(1, 6)]

    def create_random_timeline(key_column: str):
        codes = ["A1", "B2", "xA1", None]
        numbers = [1, 2, 3, 4, 5, None]
        intervals = (sorted(rng.sample([*days, FOREVER], 2)) for _ in range(14))
        rows = [
            (rng.choice(codes), rng.choice(numbers), *interval)
            for interval in intervals
        ]
        return create_local_dataframe(
            spark, rows, f"{key_column} string, number int, since date, until date"
        )

    timelines = {
        "child": create_random_timeline("code"),
        "parent": create_random_timeline("id"),
    }
    suite = {"child": [*EXPECTED_CHECK_COUNTS]}
    daily_failures = count_daily_failures(timelines, suite, days)
    for as_of_date in days:
        snapshots = {name: as_of(df, as_of_date) for name, df in timelines.items()}
        assert daily_failures[as_of_date] == count_failures(snapshots, suite)


def test_exact_ids_option_enforces_id_length(spark, tmp_path):
    data_dir = write_tables(tmp_path, term_loan_feed=[term_loan(1), term_loan(12345)])
    for exact_ids, columns in (
        (False, []),
        (True, ["loan_id", "account_id", "customer_id"]),
    ):
        failed_df = dq_structured_loans(spark, data_dir, exact_ids=exact_ids).where(
            "failures > 0"
        )
        assert row_multiset(
            failed_df.select("column_name", "failures")
        ) == row_multiset((name, 1) for name in columns)


def test_governance_failure_counts_match_detail_jobs(spark, medium_dir):
    summary_by_rule = {
        row.rule: row for row in dq_governance_rules(spark, medium_dir).collect()
    }
    filters_by_rule = {
        "utilization_given": "true",
        "borrower_is_listed": "true",
        "all_loans_present": "problem = 'missing'",
        "account_has_a_loan": "problem = 'no_loan'",
        "link_has_its_loans_exposure": "true",
    }
    jobs = discover_jobs()
    assert {row.listed_by for row in summary_by_rule.values()} <= set(jobs)
    for rule, condition in filters_by_rule.items():
        detail_df = jobs[summary_by_rule[rule].listed_by](spark, medium_dir).where(
            condition
        )
        assert summary_by_rule[rule].failures == detail_df.count() > 0


def test_warehouse_suites_define_91_rules():
    suite = {**structured_suite(day(1)), **curated_suite(day(1)), "view": sales_rules()}
    rules = [rule for rules in suite.values() for rule in rules]
    assert Counter(rule.severity for rule in rules) == {"error": 84, "warn": 7}
    assert Counter(rule.test for rule in rules) == {
        "not_null": 57,
        "expression": 21,
        "unique": 6,
        "accepted_values": 4,
        "relationships": 3,
    }


def test_warnings_never_block(spark, tmp_path):
    data_dir = write_tables(tmp_path, customer_feed=[customer(1, sector=None)])
    results_df = dq_structured_customers(spark, data_dir, blocking=True)
    assert row_multiset(results_df.select("status", "gate_passed")) == {
        ("pass", True): 6,
        ("warn", True): 1,
    }


def test_blocked_gate_raises_after_writing_results(spark, warehouse, tmp_path, caplog):
    data_dir = write_tables(tmp_path, customer_feed=[customer(1), customer(1)])
    dq_structured_customers(spark, data_dir, warehouse.folder, day(1))
    assert "gate blocked" in caplog.text
    for _ in range(2):
        with pytest.raises(GateBlocked, match="customer_id unique"):
            dq_structured_customers(
                spark, data_dir, warehouse.folder, day(2), blocking=True
            )
    results_df = warehouse.read(results_table("structured_customers"))
    assert row_multiset(results_df.select("run_date", "gate_passed")) == {
        (day(n), False): 7 for n in (1, 2)
    }


def test_each_record_is_either_clean_or_quarantined(spark, warehouse, awkward_dir):
    quarantine_loan_rows(spark, awkward_dir, warehouse.folder)
    clean = row_multiset(warehouse.read(CLEAN_LOANS))
    quarantined = row_multiset(warehouse.read(QUARANTINED_LOANS).drop("broken_rules"))
    assert clean and quarantined
    assert clean + quarantined == row_multiset(
        Feeds.open(spark, awkward_dir).loan_rows().distinct()
    )


def test_release_is_idempotent_and_never_overwrites_newer_rows(
    spark, warehouse, tmp_path
):
    published_rows = [facility_row(1, on=1), facility_row(2, on=5)]
    valid_rows = [
        facility_row(1, on=3),
        facility_row(2, on=3),
        *[facility_row(3, on=3)] * 2,
    ]
    invalid_rows = [
        facility_row(4, on=3),
        facility_row(4, on=3),
        facility_row(5, on=3, credit_limit=None),
    ]
    data_dir = write_tables(
        tmp_path, facility_feed=published_rows + valid_rows + invalid_rows
    )
    for expected_applied in (2, 0):
        result_df = release_held_deliveries(spark, data_dir, warehouse.folder)
        assert row_multiset(result_df) == row_multiset(
            [(day(3), evening(3), False, 4, 3, expected_applied)]
        )
    facilities_df = warehouse.read(FACILITIES.table).select("loan_id", "batch_date")
    assert row_multiset(facilities_df) == row_multiset(
        [("F-B-0001", day(3)), ("F-B-0002", day(5)), ("F-B-0003", day(3))]
    )


def test_released_rows_persist_until_batch_is_corrected(spark, warehouse, tmp_path):
    def get_stored_loan_ids() -> set[str]:
        return {row.loan_id for row in warehouse.read(FACILITIES.table).collect()}

    invalid_batch = [
        facility_row(1),
        facility_row(2),
        facility_row(3, credit_limit=None),
    ]
    data_dir = write_tables(tmp_path / "data", facility_feed=invalid_batch)
    for job in (gated_facility_load, release_held_deliveries, gated_facility_load):
        job(spark, data_dir, warehouse.folder)
    assert get_stored_loan_ids() == {"F-B-0001", "F-B-0002"}

    add_parquet_file(
        data_dir,
        "facility_feed",
        [facility_row(n, ingestion_ts=evening(2)) for n in (1, 3)],
    )
    result_df = release_held_deliveries(spark, data_dir, warehouse.folder)
    assert row_multiset(result_df) == row_multiset(
        [(day(1), evening(1), True, 0, 3, 0)]
    )
    assert get_stored_loan_ids() == {"F-B-0001", "F-B-0003"}


def test_single_invalid_row_holds_entire_delivery(spark, warehouse, tmp_path):
    published_rows = [
        facility_row(1, on=2),
        facility_row(1, ingestion_ts=evening(9)),
        facility_row(2, on=5),
    ]
    held_rows = [facility_row(1, on=3), facility_row(3, on=3, credit_limit=Decimal(0))]
    held_rows += [facility_row(4, on=4), facility_row(4, on=4)]
    data_dir = write_tables(tmp_path, facility_feed=published_rows + held_rows)
    gated_facility_load(spark, data_dir, warehouse.folder)
    facilities_df = warehouse.read(FACILITIES.table).select("loan_id", "batch_date")
    assert row_multiset(facilities_df) == row_multiset(
        [("F-B-0001", day(2)), ("F-B-0002", day(5))]
    )
    assert row_multiset(warehouse.read(HELD_FACILITIES)) == row_multiset(
        create_input_df(spark, "facility_feed", held_rows)
    )
