"""Check approximate aggregates against exact results and evaluate models on held-out data."""

import bisect
import random
from collections import Counter
from decimal import Decimal
from statistics import fmean

import pytest

from loanloom.plain_sql import with_shared_ctes
from loanloom.plans.feeds import SOURCES
from loanloom.plans.landing.profiles import approx_feed_profile
from loanloom.plans.learning.deliveries import learn_delivery_anomalies
from loanloom.plans.learning.industry import learn_missing_industry
from loanloom.plans.learning.rates import learn_interest_rate
from loanloom.plans.sales.dashboards import (
    approx_exposure_quantiles,
    approx_unique_customers,
)
from tests.support import row_multiset, customer, day, run_sql, term_loan, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(sql), data_dir).to_pylist()
    ]


def assert_last_column_close(approx_df, exact_rows: list[tuple]) -> None:
    estimates = {row[:-1]: row[-1] for row in approx_df.collect()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


def test_feed_profile_approximates_exact_counts(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT '{source.feed}', date_trunc('month', batch_date)::DATE, '{name}', count(*),
                   count(*) - count({name}), count(DISTINCT {name})
            FROM {source.feed} GROUP BY ALL"""
        for source in SOURCES
        for name in source.fields.names
    )
    assert_last_column_close(
        approx_feed_profile(spark, data_dir), get_exact_rows(sql, data_dir)
    )


def test_merged_sketches_approximate_exact_distinct_counts(spark, data_dir):
    sql = """
        SELECT grain, date_trunc(grain, origination_date)::DATE, count(*),
               count(DISTINCT customer_id)
        FROM current_loans, unnest(['month', 'quarter', 'year']) grains (grain)
        WHERE origination_date IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'all', NULL, count(*), count(DISTINCT customer_id)
        FROM current_loans WHERE origination_date IS NOT NULL"""
    assert_last_column_close(
        approx_unique_customers(spark, data_dir), get_exact_rows(sql, data_dir)
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """SELECT source_system, year(origination_date), list(loan_amount ORDER BY loan_amount)
             FROM current_loans WHERE loan_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in get_exact_rows(sql, data_dir)}
    rows = approx_exposure_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:2]]
        assert row.loans == len(amounts)
        assert (row.min_amount, row.max_amount) == (amounts[0], amounts[-1])
        for quantile, amount in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert amount in amounts
            assert (
                bisect.bisect_left(amounts, amount)
                <= (quantile + 0.002) * row.loans + 1
            )
            assert (
                bisect.bisect_right(amounts, amount)
                >= (quantile - 0.002) * row.loans - 1
            )


def test_rate_model_beats_mean_baseline_on_test_split(spark, medium_dir):
    loans = learn_interest_rate(spark, medium_dir).collect()
    mean_rate = fmean(loan.interest_rate for loan in loans if loan.split == "train")
    held_out = [loan for loan in loans if loan.split == "test"]
    assert {loan.loan_id[-1] for loan in held_out} == {"0", "5"}
    assert all(0.05 <= loan.predicted_rate <= 0.25 for loan in loans)
    rmse = fmean(loan.residual**2 for loan in held_out) ** 0.5
    assert (
        rmse
        <= 0.8
        * fmean((float(loan.interest_rate) - mean_rate) ** 2 for loan in held_out)
        ** 0.5
    )


@pytest.mark.parametrize(
    ("training", "predicted"), [([], None), ([1], pytest.approx(0.1))]
)
def test_rate_model_excludes_test_split_from_training(
    spark, tmp_path, training, predicted
):
    loans = [*map(term_loan, training), term_loan(5, interest_rate=Decimal("0.2"))]
    predictions = learn_interest_rate(
        spark, write_tables(tmp_path, term_loan_feed=loans)
    ).collect()
    assert [loan.predicted_rate for loan in predictions] == [predicted] * len(loans)


def test_industry_model_beats_majority_class_baseline_on_test_split(spark, medium_dir):
    customers = learn_missing_industry(spark, medium_dir).collect()
    sector_counts = Counter(row.sector for row in customers if row.split == "train")
    held_out = [row for row in customers if row.split == "test"]
    assert {row.predicted_sector for row in customers} <= set(sector_counts)
    accuracy = fmean(row.predicted_sector == row.sector for row in held_out)
    assert accuracy >= 0.15 + fmean(
        row.sector == max(sector_counts, key=sector_counts.get) for row in held_out
    )


def test_industry_model_excludes_test_split_from_training(spark, tmp_path):
    customers = {
        1: ("Oak Dairy", "Farming", "Farming"),
        2: ("Elm Dairy", "Farming", "Farming"),
        3: ("Ash Apps", "Software", "Software"),
        4: ("Yew APPS", None, "Software"),
        5: ("Yew APPS", "Mining", "Software"),
        10: (None, "Mining", "Farming"),
    }
    feed_rows = [
        customer(number, company_name=name, sector=sector)
        for number, (name, sector, _) in customers.items()
    ]
    predictions_df = learn_missing_industry(
        spark, write_tables(tmp_path, customer_feed=feed_rows)
    )
    assert row_multiset(predictions_df.drop("split")) == row_multiset(
        (f"CUST-{n:03d}", *c[1:]) for n, c in customers.items()
    )


def test_alerts_on_anomalous_deliveries_that_pass_quality_checks(spark, tmp_path):
    rng, loans = random.Random(0), []
    row_counts = {1: 900, 20: 30, 30: 30}
    for day_number in range(1, 41):
        scale = 100 if day_number == 25 else 1
        for number in range(row_counts.get(day_number, rng.randint(95, 105))):
            loans.append(
                term_loan(
                    number,
                    day_number,
                    loan_amount=Decimal(scale * rng.randint(500, 1500)),
                )
            )
    loans.append(term_loan(999, on=30, term_months=7))
    loans.append(term_loan(999, on=35, loan_amount=Decimal(1_000_000)))

    deliveries_df = learn_delivery_anomalies(
        spark, write_tables(tmp_path, term_loan_feed=loans)
    )
    anomalies_df = deliveries_df.where("unusual").select(
        "batch_date", "metric", "alert"
    )
    assert row_multiset(anomalies_df) == row_multiset(
        [
            (day(20), "log_rows", True),
            (day(25), "log_amount", True),
            (day(30), "log_rows", False),
            (day(35), "log_largest", True),
        ]
    )


def test_later_deliveries_do_not_change_earlier_anomaly_scores(spark, tmp_path):
    def compute_scores(last_day: int):
        row_counts = {
            d: 40 + d * d % 17 * (1 + d // 15) for d in range(1, last_day + 1)
        }
        loans = [
            term_loan(n, on=d)
            for d, row_count in row_counts.items()
            for n in range(row_count)
        ]
        data_dir = write_tables(tmp_path / str(last_day), term_loan_feed=loans)
        return row_multiset(
            learn_delivery_anomalies(spark, data_dir).where(
                f"batch_date <= '{day(14)}'"
            )
        )

    assert compute_scores(14) == compute_scores(60)
