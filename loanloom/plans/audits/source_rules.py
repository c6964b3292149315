"""Checks that list the rows violating the source systems' business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.money import TOTAL, total, total_or_zero
from loanloom.operators.deliveries import flag_delivery_rows, get_latest_delivery
from loanloom.operators.joins import lookup
from loanloom.operators.sequences import with_running_totals_and_lags
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.curated.customers import with_place_names
from loanloom.plans.feeds import CUSTOMERS, FACILITIES, TERM_LOANS, Feeds
from loanloom.plans.layout import REFERENCE_TABLES
from loanloom.plans.suites import HOME_COUNTRY
from loanloom.sources.scratch import materialize


def check_utilization_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose latest utilization is negative or over the limit, and by how much."""
    utilized = F.col("utilized_amount")
    limit = F.col("loan_amount")
    return (
        Feeds.open(spark, data_dir)
        .current(FACILITIES)
        .where((utilized < 0) | (utilized > limit))
        .select(
            F.col("loan_id").alias("facility_id"),
            F.col("account_id").alias("acct_id"),
            "customer_id",
            limit.alias("credit_limit"),
            utilized,
            F.when(utilized < 0, "negative").otherwise("over_limit").alias("problem"),
            F.when(utilized < 0, -utilized)
            .otherwise(utilized - limit)
            .cast(TOTAL)
            .alias("excess"),
            "batch_date",
        )
    )


def check_utilization_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose latest record has a null utilized amount."""
    facilities = Feeds.open(spark, data_dir).current(FACILITIES)
    return facilities.where(F.isnull("utilized_amount")).select(
        F.col("loan_id").alias("facility_id"),
        F.col("account_id").alias("acct_id"),
        F.col("loan_amount").alias("credit_limit"),
        "batch_date",
    )


def check_customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose country code, or US state code, is null or not in the reference data."""
    feeds = Feeds.open(spark, data_dir)
    is_domestic = F.col("customer_country_cd") == HOME_COUNTRY
    problem = (
        F.when(F.isnull("customer_country_cd"), "missing_country")
        .when(F.isnull("customer_country_name"), "unknown_country")
        .when(is_domestic & F.isnull("customer_state_cd"), "missing_state")
        .when(is_domestic & F.isnull("customer_state_name"), "unknown_state")
    )
    return (
        with_place_names(feeds.current(CUSTOMERS), *map(feeds.table, REFERENCE_TABLES))
        .where(problem.isNotNull())
        .select(
            F.col("customer_id").alias("cust_code"),
            F.col("customer_country_cd").alias("nation"),
            F.col("customer_state_cd").alias("st"),
            problem.alias("problem"),
        )
    )


def check_cross_system_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan ids used by both systems, which would collide in the loan table."""
    feeds = Feeds.open(spark, data_dir)
    term_loans = feeds.current(TERM_LOANS)
    facilities = feeds.current(FACILITIES)
    collisions = term_loans.alias("a").join(facilities.alias("b"), "loan_id")
    return collisions.select(
        "loan_id",
        F.col("a.account_id").alias("a_account_id"),
        F.col("b.account_id").alias("b_account_id"),
        F.col("a.loan_amount").alias("a_amount"),
        F.col("b.loan_amount").alias("b_amount"),
        (F.col("a.customer_id") == F.col("b.customer_id"))
        .eqNullSafe(True)
        .alias("same_customer"),
    )


def check_loan_customers_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers missing from the latest customer file, with the date they last appeared."""
    feeds = Feeds.open(spark, data_dir)
    borrowers = (
        feeds.current_loans()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("loans"), total("loan_amount").alias("exposure"))
    )
    records = feeds.rows(CUSTOMERS)
    last_seen = (
        flag_delivery_rows(records, get_latest_delivery(records), "is_newest")
        .groupBy("customer_id")
        .agg(
            F.max("batch_date").alias("last_listed"),
            F.bool_or("is_newest").alias("is_listed"),
        )
    )
    joined = borrowers.join(last_seen, "customer_id", "left")
    return joined.where(~F.col("is_listed").eqNullSafe(True)).drop("is_listed")


def check_one_term_loan_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the term loans of accounts that have more than one, numbered by origination date."""
    columns = ["account_id", "loan_id", "origination_date", "loan_amount"]
    loans = materialize(Feeds.open(spark, data_dir).current(TERM_LOANS).select(columns))
    counts = loans.groupBy("account_id").agg(F.count("*").alias("loans_on_account"))
    violations = lookup(
        loans, counts.where(F.col("loans_on_account") > 1), ["account_id"], "inner"
    )
    numbered = with_running_totals_and_lags(
        materialize(violations.withColumn("undated", F.isnull("origination_date"))),
        keys=["account_id"],
        order=["undated", "origination_date", "loan_id"],
        totals={"loan_seq": F.lit(1)},
    )
    return numbered.select(*columns, "loan_seq", "loans_on_account")


def account_owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose loans reference multiple customers, with the non-owners' exposure.

    The monthly view attributes all of an account's loans to its latest owner, so that exposure is
    reported under another customer's state and industry.
    """
    columns = ["account_id", "customer_id", "loan_amount", "batch_date", "ingestion_ts"]
    current_loans = Feeds.open(spark, data_dir).current_loans()
    loans = materialize(
        current_loans.where(F.col("account_id").isNotNull()).select(columns)
    )
    customer_id = F.col("customer_id")
    conflict_flags = loans.groupBy("account_id").agg(
        (F.min(customer_id) != F.max(customer_id)).alias("contested")
    )
    conflicting_loans = lookup(
        loans, conflict_flags.where("contested"), ["account_id"], "inner"
    )
    owners = account_owners(conflicting_loans).select(
        "account_id", customer_id.alias("owner_id")
    )
    is_non_owner = customer_id.isNotNull() & ~customer_id.eqNullSafe(F.col("owner_id"))
    return (
        lookup(loans, owners, ["account_id"], "inner")
        .groupBy("account_id", "owner_id")
        .agg(
            F.count_distinct(customer_id).alias("customers"),
            F.count("*").alias("loans"),
            F.count_if(is_non_owner).alias("other_loans"),
            total_or_zero(F.when(is_non_owner, F.col("loan_amount"))).alias(
                "other_exposure"
            ),
        )
    )
