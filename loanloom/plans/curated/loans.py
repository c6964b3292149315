"""Curated loan table and account-loan link table."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.loads import merge_into
from loanloom.plans.feeds import FACILITIES, Feeds, drawn_amount
from loanloom.plans.layout import CURATED, open_warehouse_with_prior_tables
from loanloom.sources.warehouse import Warehouse

# Whether a facility's exposure is measured by its credit limit or its drawn amount.
ExposureBasis = Literal["limit", "utilized"]


def exposure(basis: ExposureBasis) -> Column:
    """Return the exposure amount of a structured loan on the given basis."""
    if basis not in get_args(ExposureBasis):
        raise ValueError(
            f"the exposure basis must be one of {get_args(ExposureBasis)}: {basis}"
        )
    return F.col("loan_amount") if basis == "limit" else drawn_amount()


def build_curated_loans(loans: DataFrame, basis: ExposureBasis = "limit") -> DataFrame:
    """Project structured loans onto the curated loan schema.

    `account_id` is retained because the link table cannot distinguish loans from different source
    systems that share a loan ID.
    """
    return loans.select(
        "loan_id",
        "origination_date",
        "loan_product",
        exposure(basis).alias("exposure_amount"),
        "utilized_amount",
        "interest_rate",
        "term_months",
        "batch_date",
        "ingestion_ts",
        "account_id",
    )


def build_account_links(loans: DataFrame) -> DataFrame:
    """Project structured loans onto the account-loan link schema."""
    return loans.select(
        "account_id", "loan_id", "origination_date", "batch_date", "ingestion_ts"
    )


def sort_by_account(links: DataFrame) -> DataFrame:
    """Sort links by account so that single-account lookups can skip most files.

    Using `loan_id` as the last sort key lets range partitioning split rows that share an account
    and origination date.
    """
    return links.orderBy("account_id", "origination_date", "loan_id")


def build_loan_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    basis: ExposureBasis = "limit",
) -> DataFrame:
    """Rebuild the loan table from term loans and facilities, using a common exposure measure."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CURATED.loan)
    table.replace(build_curated_loans(feeds.current_loans(), basis))
    return table.read().drop("account_id")


def build_account_loan_links(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table that links each loan to its latest account, sorted by account."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CURATED.account_loan)
    table.replace(sort_by_account(build_account_links(feeds.current_loans())))
    return table.read()


def merge_listed_columns(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    columns: Sequence[str] = ("utilized_amount", "batch_date", "ingestion_ts"),
) -> DataFrame:
    """Upsert selected facility columns, by default the drawn amount, into the loan table.

    All other columns are unchanged in matched rows and null in inserted rows.
    """
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CURATED.loan)
    source = build_curated_loans(feeds.current(FACILITIES))
    merge_into(table, source.select("loan_id", *columns), ["loan_id"], columns)
    return table.read()
