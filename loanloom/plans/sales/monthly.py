"""Aggregate loans, exposure and customers by origination month, state, industry and product.

Every variant first builds facts (loans enriched with the state and industry of their attributed
customer) and then aggregates them in the same way.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.money import safe_divide, total
from loanloom.operators.history import build_scd2_history
from loanloom.operators.joins import lookup_where
from loanloom.operators.mapping import with_audit_columns
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.curated.loans import ExposureBasis, exposure
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.layout import (
    CURATED,
    PUBLISHED_SALES,
    SALES_VIEW,
    CuratedTables,
    open_warehouse_with_prior_tables,
)
from loanloom.plans.period import RUN_TIME
from loanloom.plans.sales.facts import (
    GROUP,
    SEGMENT_COLUMNS,
    build_owner_facts,
    get_customer_segments,
    with_sales_columns,
)
from loanloom.plans.sales.links import build_sales_sql
from loanloom.plans.structured.leases import LEASE_FEED, map_latest_loans, read_mapping
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

_REPORT_ORDER = ("origination_month", "total_exposure")
_ORDER_CLAUSE = ", ".join(f"{name} DESC" for name in _REPORT_ORDER)


def aggregate_sales(facts: DataFrame) -> DataFrame:
    """Aggregate facts by group, keeping loans without a customer under null grouping keys."""
    return facts.groupBy(*GROUP).agg(
        F.count_distinct("loan_id").alias("loan_count"),
        total("exposure").alias("exposure"),
        F.sum("amounts").alias("amounts"),
        F.count_distinct("customer").alias("unique_customers"),
        F.max("batch_date").alias("batch_date"),
    )


def format_sales_report(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Project group totals onto the report schema."""
    return totals.select(
        *GROUP,
        "loan_count",
        F.when(F.col("amounts") > 0, F.col("exposure")).alias("total_exposure"),
        safe_divide(F.col("exposure"), F.col("amounts")).alias("avg_exposure"),
        "unique_customers",
        *extra_columns,
    )


def build_sales_view(facts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Build the monthly view's rows, with each group's latest batch date and the run timestamp."""
    return with_audit_columns(
        format_sales_report(aggregate_sales(facts), "batch_date"), run_time
    )


def sort_for_report(sales: DataFrame) -> DataFrame:
    """Sort by origination month and then by total exposure, both descending."""
    return sales.orderBy(*map(F.desc, _REPORT_ORDER))


def publish_sales_view(warehouse: Warehouse, run_time: dt.datetime) -> DataFrame:
    """Register the monthly view over a warehouse's curated tables, and return its rows."""
    table_names = CuratedTables(*(warehouse.table(name).publish() for name in CURATED))
    query = build_sales_sql(run_time).format(**table_names._asdict())
    return warehouse.publish_view(SALES_VIEW, f"{query} ORDER BY {_ORDER_CLAUSE}")


def publish_stored_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Store validated monthly sales and point the view at them instead of unvalidated tables."""
    table = warehouse.table(PUBLISHED_SALES)
    table.replace(sales)
    warehouse.publish_view(
        SALES_VIEW, f"SELECT * FROM {table.publish()} ORDER BY {_ORDER_CLAUSE}"
    )


def monthly_loan_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Publish and return the view of loans, exposure and customers over the curated tables.

    The view has one row per origination month, state, industry and product, and is recomputed on
    every read. A loan that is linked twice is counted once, but its exposure is summed twice.
    """
    return publish_sales_view(
        open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir), run_time
    )


def build_owner_sales_report(
    loans: DataFrame, customers: DataFrame, basis: ExposureBasis
) -> DataFrame:
    """Build the monthly report, attributing each structured loan to its account owner."""
    loans = materialize(loans.drop("interest_rate", "term_months", "record_id"))
    loans_with_exposure = loans.withColumn("exposure_amount", exposure(basis))
    return format_sales_report(
        aggregate_sales(
            build_owner_facts(loans_with_exposure, account_owners(loans), customers)
        )
    )


def monthly_loan_sales_utilized(
    spark: SparkSession, data_dir: str, basis: ExposureBasis = "utilized"
) -> DataFrame:
    """Compute monthly loan sales from the feeds, valuing facilities at drawn amounts by default.

    Each loan is attributed to its account owner.
    """
    feeds = Feeds.open(spark, data_dir)
    return build_owner_sales_report(
        feeds.current_loans(), feeds.current(CUSTOMERS), basis
    )


def monthly_sales_with_leases(
    spark: SparkSession,
    data_dir: str,
    basis: ExposureBasis = "limit",
    mapping_file: str | None = None,
) -> DataFrame:
    """Preview monthly sales with the lease feed onboarded alongside both loan systems.

    Leases appear as a separate product. They can also change an account's owner, which may move
    its other loans to a different state or industry.
    """
    feeds = Feeds.open(spark, data_dir)
    leases = map_latest_loans(feeds.table(LEASE_FEED), read_mapping(mapping_file))
    loans = feeds.current_loans().unionByName(leases.drop("failed_fields"))
    return build_owner_sales_report(loans, feeds.current(CUSTOMERS), basis)


def monthly_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly loan sales by the customer's state and industry as of the origination date.

    A loan that has no origination date, or predates its customer's first record, uses that first
    record. Each loan is compared only with the few SCD Type 2 versions of its customer's segment.
    """
    feeds = Feeds.open(spark, data_dir)
    daily_segments = get_customer_segments(feeds.daily(CUSTOMERS), "batch_date")
    segment_history = build_scd2_history(
        daily_segments, ["customer_id"], ["customer", *SEGMENT_COLUMNS]
    )
    origination_date = F.col("origination_date")
    has_started = (F.col("version") == 1) | (F.col("valid_from") <= origination_date)
    has_ended = (F.col("valid_to") <= origination_date).eqNullSafe(True)
    loans = with_sales_columns(feeds.current_loans(), "loan_amount")
    facts = lookup_where(
        loans, segment_history, "customer_id", has_started & ~has_ended
    )
    return format_sales_report(aggregate_sales(facts))
