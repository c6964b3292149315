"""Portfolio-level month-end exposure and projected amortization."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start, month_starts_between
from loanloom.functions.money import outstanding_principal_fraction, total_or_zero
from loanloom.operators.latest import RECORD_ORDER, latest_per_period
from loanloom.plans.feeds import LOAN_KEY, LOAN_SYSTEMS, TERM_LOANS, Feeds, drawn_amount
from loanloom.plans.period import FIRST_DAY, RUN_DATE
from loanloom.plans.suites import FIXED_TERMS, loan_rules
from loanloom.quality.screening import violates_any_rule

_BASES = ("restated", "as_known")


def month_end_exposure(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = RUN_DATE,
) -> DataFrame:
    """Compute month-end exposure per system, `as_known` at the time and `restated` for late data.

    A record is valid from the month it becomes visible until a newer record supersedes it. Records
    are aggregated by validity interval before the intervals are exploded into months, so the feeds
    are scanned once regardless of how many months are requested.
    """
    first_month = month_start(F.lit(first_day))
    last_month = month_start(F.lit(last_day))
    restated = F.greatest(month_start("batch_date"), first_month)
    as_known = F.greatest(restated, month_start(F.col("ingestion_ts").cast("date")))
    rows = Feeds.open(spark, data_dir).loan_rows()
    with_months = rows.withColumns(
        {"restated": restated, "as_known": as_known, "drawn": drawn_amount()}
    )
    records = latest_per_period(with_months, LOAN_KEY, _BASES)

    newer_records_window = (
        Window.partitionBy(*LOAN_KEY)
        .orderBy(*map(F.desc, RECORD_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_interval(basis: str) -> Column:
        end_month = F.least(
            F.add_months(F.min(basis).over(newer_records_window), -1), last_month
        ).alias("last")
        return F.struct(
            F.lit(basis).alias("basis"), F.col(basis).alias("first"), end_month
        )

    monthly_totals = (
        records.withColumn("spans", F.array(*map(build_interval, _BASES)))
        .select("source_system", "loan_amount", "drawn", F.inline("spans"))
        .where(F.col("first") <= F.col("last"))
        .groupBy("source_system", "basis", "first", "last")
        .agg(
            F.count("*").alias("loans"),
            F.sum("loan_amount").alias("committed"),
            F.sum("drawn").alias("drawn"),
        )
        .withColumn("month", F.explode(month_starts_between("first", "last")))
    )
    month_spine = (
        spark.range(1, numPartitions=1)
        .select(F.explode(month_starts_between(first_month, last_month)).alias("month"))
        .withColumn(
            "source_system", F.explode(F.lit([system.code for system in LOAN_SYSTEMS]))
        )
        .withColumn("basis", F.explode(F.lit(list(_BASES))))
        .withColumn("loans", F.lit(0))
    )
    return (
        monthly_totals.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(F.last_day("month").alias("month_end"), "source_system", "basis")
        .agg(
            F.sum("loans").alias("loans"),
            total_or_zero("committed").alias("committed"),
            total_or_zero("drawn").alias("drawn"),
        )
    )


def get_valid_term_loans(feeds: Feeds, as_of: dt.date) -> DataFrame:
    """Return the current term loans with a valid origination date, amount, rate and term."""
    rules = [
        rule for rule in loan_rules(TERM_LOANS, as_of) if rule.column in FIXED_TERMS
    ]
    return feeds.current(TERM_LOANS).where(~violates_any_rule(rules))


def amortization_runoff(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Project the monthly interest, principal, maturities and closing balance of term loans.

    Each loan is an annuity whose payments start the month after origination. Schedules scale
    linearly with the amount, so one is computed per cohort (start month, rate and term) rather
    than per loan.
    """
    cohorts = (
        get_valid_term_loans(Feeds.open(spark, data_dir), run_date)
        .groupBy(
            month_start("origination_date").alias("start"),
            "interest_rate",
            "term_months",
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum("loan_amount").cast("double").alias("amount"),
        )
    )
    rate = F.col("interest_rate").cast("double") / 12
    term = F.col("term_months")
    payment_no = F.col("payment")
    opening_balance = F.col("amount") * outstanding_principal_fraction(
        rate, term, payment_no - 1
    )
    closing_balance = F.col("amount") * outstanding_principal_fraction(
        rate, term, payment_no
    )
    return (
        cohorts.withColumn("payment", F.explode(F.sequence(F.lit(1), term)))
        .groupBy(F.add_months("start", payment_no).alias("payment_month"))
        .agg(
            F.sum("loans").alias("paying_loans"),
            F.sum(F.when(payment_no == term, F.col("loans")).otherwise(0)).alias(
                "maturing_loans"
            ),
            F.sum(opening_balance * rate).alias("interest"),
            F.sum(opening_balance - closing_balance).alias("principal"),
            F.sum(closing_balance).alias("closing_balance"),
        )
    )
