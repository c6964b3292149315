"""Record-level lineage from the published monthly sales back to raw records."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.money import total
from loanloom.operators.compare import compare_by_key
from loanloom.operators.joins import lookup
from loanloom.operators.latest import (
    restore_source_timestamps,
    first_per_key,
    latest_per_key,
)
from loanloom.plans.curated.accounts import owner_priority_order
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.layout import PUBLISHED_SALES
from loanloom.plans.period import RUN_DATE
from loanloom.plans.runs.daily import DailyRun, structured_loans
from loanloom.plans.sales.facts import GROUP, SEGMENT_COLUMNS, get_customer_segments
from loanloom.sources.warehouse import Warehouse

SALES_LINEAGE = "lineage/monthly_loan_sales"


class LineageMismatchError(RuntimeError):
    """Raised when the lineage does not reconcile with the published sales."""


def build_loan_lineage(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each structured loan to the records that determine its owner and the owner's segment."""
    order = [*owner_priority_order(), F.asc("source_system"), F.desc("record_id")]
    owner_records = first_per_key(
        restore_source_timestamps(loans), ["account_id"], order
    ).select(
        "account_id",
        "customer_id",
        F.col("source_system").alias("owner_system"),
        F.col("record_id").alias("owner_record_id"),
    )
    latest_customers = latest_per_key(customers, ["customer_id"])
    latest_customers = latest_customers.withColumnRenamed(
        "record_id", "customer_record_id"
    )
    owners = lookup(
        owner_records,
        get_customer_segments(latest_customers, "customer_record_id"),
        ["customer_id"],
    )
    owners = owners.withColumnRenamed("customer_id", "owner_id")
    return lookup(loans, owners, ["account_id"]).select(
        "source_system",
        "loan_id",
        "record_id",
        month_start("origination_date").alias("origination_month"),
        "loan_product",
        "loan_amount",
        "owner_id",
        "owner_system",
        "owner_record_id",
        "customer_record_id",
        *SEGMENT_COLUMNS,
    )


def require_same_exposure(sales: DataFrame, lineage: DataFrame) -> None:
    """Raise `LineageMismatchError` unless both inputs have the same groups and group exposures."""
    published = sales.withColumnRenamed("total_exposure", "loan_amount")
    comparison = compare_by_key(
        {"published": published, "traced": lineage}, GROUP, {"loan_amount": total}
    )
    mismatches = comparison.where(
        "published_rows = 0 OR traced_rows = 0 OR NOT published_loan_amount <=> traced_loan_amount"
    )
    if example := mismatches.first():
        raise LineageMismatchError(f"for example in {example.asDict()}")


def trace_sales_lineage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Store the lineage of each loan's amount, owner and owner segment back to raw records.

    Executes a daily run first if the warehouse has no published sales. The lineage is stored only
    if it reconciles with those sales, which fails after a blocked run or if the sales use drawn
    amounts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(PUBLISHED_SALES).version():
        DailyRun(
            warehouse, Feeds.open(spark, data_dir, warehouse), run_date, False
        ).execute()
    lineage = build_loan_lineage(
        structured_loans(warehouse), warehouse.read(CUSTOMERS.table)
    )
    table = warehouse.table(SALES_LINEAGE)
    table.replace(
        lineage, audit=partial(require_same_exposure, warehouse.read(PUBLISHED_SALES))
    )
    return table.read()
