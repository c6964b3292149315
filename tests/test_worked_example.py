"""Test jobs on a small synthetic portfolio against hand-calculated results.

Customer 1 moves from state AA to BB on day 31. Customer 2 appears only in the first customer file,
and customer 9 in none. In the final state, account 1 holds term loans 1 and 2 and facility 1, and
belongs to customer 1.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from loanloom.concurrency import MAX_CONCURRENT_ACTIONS
from loanloom.jobs import discover_jobs
from tests.support import (
    row_multiset,
    customer,
    day,
    evening,
    facility_row,
    term_loan,
    write_tables,
)

MARCH_2024 = dt.date(2024, 3, 1)
JANUARY = day(1)
FEBRUARY = day(32)
PRIOR_LOAD_METADATA = {"batch_date": day(0), "ingestion_ts": evening(0)}
PRIOR_LOANS = [
    term_loan(n, exposure_amount=100 * n, **PRIOR_LOAD_METADATA) for n in (1, 5)
]


def line(line_no: int, feed: str, text: str) -> dict:
    file_metadata = {"feed": feed, "file_name": "a.csv", "batch_date": day(1)}
    return file_metadata | {"line_id": line_no, "line_no": line_no, "line_text": text}


INPUT_TABLES = {
    "term_loan_feed": [
        term_loan(1, loan_amount=900),
        term_loan(1, on=2, interest_rate=Decimal("0.12"), term_months=12),
        term_loan(
            2, on=35, account_id="ACC-001", origination_date=day(35), term_months=7
        ),
        term_loan(
            3, on=30, customer_id="CUST-009", loan_amount=None, ingestion_ts=evening(36)
        ),
    ],
    "facility_feed": [
        facility_row(1, open_date=day(1)),
        *[facility_row(1, on=22, open_date=day(1), utilized_amount=600)] * 2,
        facility_row(1, on=42, open_date=day(40), utilized_amount=300),
        facility_row(2, on=172, utilized_amount=550),
        facility_row(
            3,
            on=173,
            facility_id="L-A-0003",
            customer_id="CUST-009",
            utilized_amount=None,
        ),
    ],
    "customer_feed": [
        customer(1),
        customer(2, sector="Software"),
        customer(1, on=31, st=" BB"),
    ],
    "lease_feed": [
        {
            "contract_no": "C-1",
            "acct_ref": "ACC-002",
            "lessee_ref": "CUST-001",
            "financed": " 70 ",
        }
        | {"start_dt": "20240301", "record_id": 1}
        | {"batch_date": day(180), "ingestion_ts": evening(180)}
    ],
    "landed_lines": [
        line(2, "customers", 'CUST-001,"One, Inc", ,US,AA'),
        line(3, "customers", "CUST-002,Two"),
        line(
            4, "facilities", "F-B-0001,ACC-001,CUST-001,2025-01-01,REVOLVER,500,-0.005"
        ),
        line(5, "facilities", "F-B-0002,ACC-001,CUST-001,2025-02-30,REVOLVER,500,0"),
    ],
    "country_ref": [{"country_cd": "US", "country_name": "Homeland"}],
    "country_state_ref": [
        {
            "country_cd": "US",
            "country_name": "Homeland",
            "state_cd": "AA",
            "state_name": "Alpha",
        }
    ],
    "prior_loan": PRIOR_LOANS,
    "prior_account_loan": [PRIOR_LOANS[0]] * 2,
    "prior_link_exposure": [PRIOR_LOANS[0], PRIOR_LOANS[0] | {"exposure_amount": 50}],
    "prior_account": PRIOR_LOANS[:1],
    "prior_customer": [
        {
            "customer_id": f"CUST-00{n}",
            "customer_name": "Old",
            "customer_industry": industry,
        }
        | {
            "customer_state_cd": "AA",
            "customer_state_name": "Alpha",
            **PRIOR_LOAD_METADATA,
        }
        | {"customer_country_cd": "US", "customer_country_name": "Homeland"}
        for n, industry in ((1, "Farming"), (7, None))
    ],
}

# Maps each job name to (select expressions with an optional WHERE filter, expected rows).
EXPECTED_RESULTS = {
    "account_owner_conflicts": ("*", [("ACC-001", "CUST-001", 2, 3, 1, 1000)]),
    # A principal of 1,000 at 1% per month over 12 months gives a monthly payment of 88.85.
    "amortization_runoff": (
        "payment_month; maturing_loans; round(interest, 2); round(principal, 2)"
        "; round(closing_balance, 2) WHERE month(payment_month) IN (3, 4)",
        [
            (dt.date(2024, 4, 1), 0, 10, 78.85, 921.15),
            (dt.date(2025, 3, 1), 1, 0.88, 87.97, 0),
        ],
    ),
    # January has 21 days at 200 and 10 at 600; February has 10 days at 600 and 18 at 300.
    "average_daily_utilization": (
        "covered_days; round(avg_drawn, 2); peak_drawn WHERE month(report_month) < 3",
        [(31, 329.03, 600), (28, 407.14, 600)],
    ),
    "check_cross_system_loan_ids": (
        "*",
        [("L-A-0003", "ACC-003", "ACC-003", None, 500, True)],
    ),
    "check_customer_geography": ("*", [("CUST-001", "US", "BB", "unknown_state")]),
    "check_field_lengths": (
        "* WHERE too_long > 0",
        [("customer_feed", "st", 2, 3, 1, 0)],
    ),
    "check_link_fanout": ("*", [("L-A-0001", 2, 1, 1, 100)]),
    "check_loan_customers_exist": (
        "*",
        [("CUST-002", 2, 1500, day(1)), ("CUST-009", 2, 500, None)],
    ),
    "check_one_term_loan_per_account": (
        "loan_id; loan_seq; loans_on_account",
        [("L-A-0001", 1, 2), ("L-A-0002", 2, 2)],
    ),
    "check_utilization_bounds": (
        "facility_id; problem; excess",
        [("F-B-0002", "over_limit", 50)],
    ),
    "check_utilization_present": ("*", [("L-A-0003", "ACC-003", 500, day(173))]),
    "customer_exposure": (
        "customer_id; industry; accounts; term_loans; facilities; committed; drawn",
        [
            ("CUST-001", "Farming", 1, 1, 1, 1500, 1300),
            ("CUST-002", "Software", 2, 1, 1, 1500, 1550),
            ("CUST-009", None, 1, 1, 1, 500, 0),
        ],
    ),
    "customer_file_changes": (
        "batch_date; cust_code; change_type; st; changed_columns",
        [
            (day(1), "CUST-001", "insert", "AA", None),
            (day(1), "CUST-002", "insert", "AA", None),
            (day(31), "CUST-001", "update", "BB", "st"),
            (day(31), "CUST-002", "delete", "AA", None),
        ],
    ),
    "daily_run_with_quarantine": (
        "*",
        [
            (MARCH_2024, "BB", "Farming", "TERM_LOAN", 1, 1000, 1000, 1),
            (FEBRUARY, "BB", "Farming", "REVOLVER", 1, 500, 500, 1),
            (MARCH_2024, "AA", "Software", "REVOLVER", 1, 500, 500, 1),
        ],
    ),
    "dq_delivery_failures": (
        "batch_date; test; column_name; failing_rows",
        [
            (day(30), "not_null", "loan_amount", 1),
            (day(35), "accepted_values", "term_months", 1),
            (day(173), "expression", "loan_id", 1),
        ],
    ),
    "dq_failing_rows": (
        "*",
        [("curated/customer", "not_null", "customer_industry", "warn", "CUST-007", 1)],
    ),
    "dq_governance_rules": (
        "rule; failures WHERE status = 'error'",
        [
            ("values_fit_their_fields", 1),
            ("one_term_loan_per_account", 2),
            ("utilization_given", 1),
            ("utilization_within_limit", 1),
            ("valid_state_in_us", 1),
            ("id_in_one_system", 1),
            ("borrower_is_listed", 2),
            ("all_loans_present", 4),
            ("latest_customer_record", 1),
            ("link_is_unique", 1),
            ("link_has_its_loans_exposure", 1),
            ("all_links_present", 4),
        ],
    ),
    "dq_monthly_sales": (
        "column_name; failures; status WHERE failures > 0",
        [
            ("us_region", 1, "error"),
            ("industry", 1, "warn"),
            ("unique_customers", 1, "error"),
        ],
    ),
    "duplicate_keys_in_deliveries": (
        "*",
        [("facility_feed", day(22), evening(22), "F-B-0001", 2, 1, 1)],
    ),
    "exposure_roll_forward": (
        "*",
        [
            (JANUARY, 0, 200, 400, 0, 600),
            (FEBRUARY, 600, 0, 0, 300, 300),
            (day(152), 300, 550, 0, 0, 850),
        ],
    ),
    "feed_arrival_check": (
        "feed; dayofyear(batch_date); status WHERE dayofyear(batch_date) IN (1, 30)",
        [
            ("term_loan_feed", 1, "on_time"),
            ("facility_feed", 1, "on_time"),
            ("customer_feed", 1, "unexpected"),
            ("term_loan_feed", 30, "late"),
            ("facility_feed", 30, "missing"),
        ],
    ),
    "fixed_terms_changes": (
        "batch_date; old_loan_amount; new_loan_amount; old_term_months; new_term_months",
        [(day(2), 900, 1000, 24, 12)],
    ),
    "late_delivery_report": (
        "*",
        [("term_loan_feed", day(30), evening(36), day(35), 5, 1, 1)],
    ),
    "latest_customer_records": (
        "customer_id; customer_state_cd; customer_state_name; ingestion_ts; in_newest_file",
        [
            ("CUST-001", "BB", None, evening(31), True),
            ("CUST-002", "AA", "Alpha", evening(1), False),
        ],
    ),
    "load_facilities": (
        "loan_id; loan_amount; utilized_amount; term_months",
        [
            ("F-B-0001", 500, 300, None),
            ("F-B-0002", 500, 550, None),
            ("L-A-0003", 500, None, None),
        ],
    ),
    "load_reference_tables": (
        "*",
        [
            ("country_ref", "US", "Homeland", None, None),
            ("country_state_ref", "US", "Homeland", "AA", "Alpha"),
        ],
    ),
    "merge_customers": (
        "customer_id; customer_name; customer_state_cd; customer_state_name; date(ingestion_ts)",
        [
            ("CUST-001", "Company 1", "BB", None, day(182)),
            ("CUST-007", "Old", "AA", "Alpha", day(0)),
        ],
    ),
    "month_end_exposure": (
        "source_system; basis; loans; committed; drawn WHERE month(month_end) = 1",
        [
            ("A", "as_known", 1, 1000, 1000),
            ("A", "restated", 2, 1000, 1000),
            ("B", "as_known", 1, 500, 600),
            ("B", "restated", 1, 500, 600),
        ],
    ),
    "monthly_loan_sales": (
        "us_region; loan_count; total_exposure; avg_exposure; unique_customers",
        [("AA", 1, 200, 100, 1), (None, 1, 500, 500, 0)],
    ),
    "monthly_loan_sales_utilized": (
        "us_region; loan_count; total_exposure WHERE loan_product = 'REVOLVER'",
        [("BB", 1, 300), ("AA", 1, 550), (None, 1, None)],
    ),
    "monthly_sales_incremental_refresh": (
        "us_region; loan_product; change_type; old_loans; new_loans; new_exposure; new_customers",
        [
            ("AA", "REVOLVER", "insert", None, 1, 500, 1),
            (None, "REVOLVER", "insert", None, 1, 500, 0),
        ],
    ),
    "monthly_sales_point_in_time": (
        "origination_month; us_region; loan_product; total_exposure WHERE industry = 'Farming'",
        [(MARCH_2024, "AA", "TERM_LOAN", 1000), (FEBRUARY, "BB", "REVOLVER", 500)],
    ),
    "monthly_sales_trend": (
        "* WHERE source_system = 'B'",
        [
            ("B", MARCH_2024, 2, 1000, 1000, None, None),
            ("B", FEBRUARY, 1, 500, 500, None, None),
        ],
    ),
    # The lease reassigns account 2, and therefore facility 2, to customer 1.
    "monthly_sales_with_leases": (
        "loan_product; total_exposure WHERE us_region = 'BB' AND year(origination_month) = 2024",
        [("TERM_LOAN", 1000), ("REVOLVER", 500), ("LEASE", 70)],
    ),
    "over_limit_episodes": (
        "*",
        [
            ("F-B-0001", day(22), day(22), day(42), 1, 100),
            ("F-B-0002", day(172), day(172), None, 1, 50),
        ],
    ),
    "read_customer_csv": (
        "status; customer_name; customer_industry; raw_line",
        [("ok", "One, Inc", None, None), ("malformed", None, None, "CUST-002,Two")],
    ),
    "read_facility_csv": (
        "status; facility_id; open_date; utilized_amount",
        [("ok", "F-B-0001", day(1), Decimal("-0.01")), ("bad_value", None, None, None)],
    ),
    "reconcile_link_exposure": ("*", [("ACC-001", "L-A-0001", 50, 100, 1)]),
    "sales_subtotals": (
        "depth; origination_month; loan_count; total_exposure; unique_customers WHERE depth < 2",
        [(0, None, 5, 3500, 2), (1, MARCH_2024, 3, 2000, 2), (1, FEBRUARY, 2, 1500, 2)],
    ),
    "scd2_customers": (
        "cust_code; version; st; valid_from; valid_to; is_current",
        [
            ("CUST-001", 1, "AA", day(1), day(31), False),
            ("CUST-001", 2, "BB", day(31), None, True),
            ("CUST-002", 1, "AA", day(1), None, True),
        ],
    ),
    "unexpected_values": (
        "*",
        [("term_loan_feed", "term_months", "7", 1, 1, day(35), day(35))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job, run concurrently because a single job leaves cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)
    jobs = discover_jobs()

    def run_job(name: str):
        select_exprs, _, condition = EXPECTED_RESULTS[name][0].partition(" WHERE ")
        result_df = jobs[name](spark, data_dir).where(condition or "true")
        return row_multiset(result_df.selectExpr(select_exprs.split(";")))

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_calculated_results(results, name):
    assert results[name].result() == row_multiset(EXPECTED_RESULTS[name][1])
