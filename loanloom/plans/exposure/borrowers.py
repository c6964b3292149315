"""Exposure by customer and by account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.functions.money import TOTAL, coalesce_to_zero, safe_divide, total
from loanloom.operators.latest import top_n_per_key
from loanloom.operators.sequences import with_running_totals_and_lags
from loanloom.plans.feeds import CUSTOMERS, FACILITIES, TERM_LOANS, Feeds, drawn_amount
from loanloom.sources.scratch import materialize


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's accounts, loans and exposure across both loan systems.

    Customers without loans get zeros. Borrowers missing from the customer feed have a null name.
    """
    feeds = Feeds.open(spark, data_dir)
    borrowers = (
        feeds.current_loans()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.count_if(F.col("source_system") == TERM_LOANS.code).alias("term_loans"),
            F.count_if(F.col("source_system") == FACILITIES.code).alias("facilities"),
            F.sum("loan_amount").alias("committed"),
            F.sum(drawn_amount()).alias("drawn"),
            F.min("origination_date").alias("first_origination"),
        )
    )
    count_columns = ("accounts", "term_loans", "facilities")
    return borrowers.join(feeds.current(CUSTOMERS), "customer_id", "full").select(
        "customer_id",
        "customer_name",
        F.col("customer_industry").alias("industry"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
        *(coalesce_to_zero(name).alias(name) for name in ("committed", "drawn")),
        "first_origination",
    )


def get_borrower_exposures(feeds: Feeds) -> DataFrame:
    """Sum positive loan amounts into `exposure` per borrower, and add `industry` if known."""
    exposures = (
        feeds.current_loans()
        .where(F.col("customer_id").isNotNull() & (F.col("loan_amount") > 0))
        .groupBy("customer_id")
        .agg(total("loan_amount").alias("exposure"))
    )
    return exposures.join(feeds.current(CUSTOMERS), "customer_id", "left").select(
        F.col("customer_industry").alias("industry"), "customer_id", "exposure"
    )


def top_borrowers_by_industry(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top borrowers in each industry, with their share of its total exposure."""
    borrowers = get_borrower_exposures(Feeds.open(spark, data_dir))
    rank_order = [F.desc("exposure"), F.asc("customer_id")]
    top_borrowers = top_n_per_key(
        borrowers, ["industry"], rank_order, count, "borrower_rank"
    )
    industry_totals = borrowers.groupBy(F.col("industry").alias("sector")).agg(
        total("exposure").alias("sector_exposure")
    )
    return top_borrowers.join(
        industry_totals, F.col("industry").eqNullSafe(F.col("sector"))
    ).select(
        "industry",
        "borrower_rank",
        "customer_id",
        "exposure",
        safe_divide(F.col("exposure"), F.col("sector_exposure")).alias("share"),
    )


def account_running_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running exposure over each account's loans, in order of origination."""
    loan_columns = ["source_system", "loan_id", "origination_date", "loan_amount"]
    loans = Feeds.open(spark, data_dir).current_loans()
    valid_loans = loans.where(all_not_null("account_id", "origination_date")).select(
        "account_id", *loan_columns
    )
    with_totals = with_running_totals_and_lags(
        materialize(valid_loans),
        keys=["account_id"],
        order=["origination_date", "loan_id", "source_system"],
        totals={
            "loan_seq": F.lit(1),
            "running_exposure": coalesce_to_zero("loan_amount"),
        },
        previous=["origination_date"],
    )
    return with_totals.select(
        "account_id",
        "loan_seq",
        *loan_columns,
        F.col("running_exposure").cast(TOTAL),
        F.datediff("origination_date", "previous.origination_date").alias(
            "days_since_previous"
        ),
    )
