"""Reconciliation of the curated tables with each other, the source systems and the monthly view.

The jobs read the curated tables in `warehouse_dir`, or the prior tables if it is not given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.functions.money import TOTAL, total, total_or_zero
from loanloom.operators.compare import compare_by_key
from loanloom.operators.joins import lookup, union_all, semi_join, anti_join
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.curated.customers import CUSTOMER_COLUMNS, with_place_names
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    CURATED,
    open_warehouse_with_prior_tables,
    read_curated,
    get_curated_display_names,
)
from loanloom.plans.period import OPENING_DATE
from loanloom.plans.sales.links import build_linked_facts
from loanloom.plans.suites import curated_suite
from loanloom.quality.evaluate import failing_rows
from loanloom.quality.rules import Relationship
from loanloom.sources.raw import read_table


def orphan_references(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the orphaned foreign keys that fail the curated tables' relationship tests."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    names = get_curated_display_names(warehouse)
    tables = dict(zip(names, read_curated(warehouse), strict=True))
    orphans = union_all(
        failing_rows(tables, child_table, rule).select(
            F.lit(child_table).alias("child_table"),
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).alias("missing_key"),
            "batch_date",
        )
        for child_table, rules in curated_suite(OPENING_DATE, names).items()
        for rule in rules
        if isinstance(rule, Relationship)
    )
    return orphans.groupBy("child_table", "column_name", "missing_key").agg(
        F.count("*").alias("child_rows"), F.max("batch_date").alias("last_batch_date")
    )


def check_link_fanout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find loans with multiple links, and the exposure that the join fan-out overstates."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    pair_counts = (
        warehouse.read(CURATED.account_loan).groupBy("loan_id", "account_id").count()
    )
    multi_link_loans = (
        pair_counts.groupBy("loan_id")
        .agg(
            F.sum("count").alias("link_rows"),
            F.count("account_id").alias("accounts"),
            F.count(F.when(F.col("count") > 1, F.col("account_id"))).alias(
                "repeated_pairs"
            ),
        )
        .where(F.col("loan_id").isNotNull() & (F.col("link_rows") > 1))
    )
    loans_by_id = warehouse.read(CURATED.loan).groupBy("loan_id")
    exposures = loans_by_id.agg(total("exposure_amount").alias("exposure"))
    overstated = (F.col("exposure") * (F.col("link_rows") - 1)).cast(TOTAL)
    return multi_link_loans.join(exposures, "loan_id", "left").select(
        *multi_link_loans.columns, overstated.alias("overstated_exposure")
    )


def reconcile_loans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List loans that are missing, extra, or mismatched in row count or exposure vs. the source."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    source_loans = Feeds.open(spark, data_dir, warehouse).current_loans()
    stored_loans = warehouse.read(CURATED.loan)
    datasets = {
        "source": source_loans.withColumnRenamed("loan_amount", "exposure"),
        "stored": stored_loans.withColumnRenamed("exposure_amount", "exposure"),
    }
    comparison = compare_by_key(datasets, ["loan_id"], {"exposure": total})
    problem = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(F.col("source_rows") != F.col("stored_rows"), "row_count")
        .when(
            ~F.col("source_exposure").eqNullSafe(F.col("stored_exposure")), "exposure"
        )
    )
    mismatches = comparison.where(F.col("loan_id").isNotNull() & problem.isNotNull())
    return mismatches.select(
        "loan_id", problem.alias("problem"), *comparison.columns[1:]
    )


def reconcile_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List accounts with loans but no master row, a master row but no loans, or dangling links."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    links = warehouse.read(CURATED.account_loan).select("account_id", "loan_id")
    datasets = {
        "master": warehouse.read(CURATED.account),
        "link": links,
        "loan": semi_join(links, warehouse.read(CURATED.loan), ["loan_id"]).distinct(),
    }
    in_master = F.col("master_rows") > 0
    has_loans = F.col("loan_rows") > 0
    problem = (
        F.when(has_loans, "not_in_master")
        .when(in_master, "no_loan")
        .otherwise("dangling")
    )
    return (
        compare_by_key(datasets, ["account_id"])
        .where(F.col("account_id").isNotNull() & ~(in_master & has_loans))
        .select(
            "account_id",
            problem.alias("problem"),
            "master_rows",
            "link_rows",
            F.col("loan_rows").alias("loans"),
        )
    )


def reconcile_links(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List account-loan pairs whose row counts differ between the link table and the sources."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    datasets = {
        "source": Feeds.open(spark, data_dir, warehouse).current_loans(),
        "stored": warehouse.read(CURATED.account_loan),
    }
    row_count_diff = F.col("source_rows") - F.col("stored_rows")
    return (
        compare_by_key(datasets, ["account_id", "loan_id"])
        .where(row_count_diff != 0)
        .withColumn("problem", F.when(row_count_diff > 0, "missing").otherwise("extra"))
    )


def find_mismatched_links(
    links: DataFrame, loans: DataFrame, column: str, suffix: str
) -> DataFrame:
    """Return links whose denormalized `column` value matches no row of their loan.

    `link_<suffix>` is the link's value and `loan_<suffix>` is the loan's minimum value in the loan
    table. Links to missing loans are excluded, as the relationship tests cover them.
    """
    link_col = f"link_{suffix}"
    loan_col = f"loan_{suffix}"
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = {"compared": F.struct("loan_id", column)}
    mismatches = (
        anti_join(
            links.withColumns(join_key), loans.withColumns(join_key), ["compared"]
        )
        .groupBy("account_id", "loan_id", F.col(column).alias(link_col))
        .agg(F.count("*").alias("link_rows"))
    )
    loan_values = loans.groupBy("loan_id").agg(F.min(column).alias(loan_col))
    return lookup(mismatches, loan_values, ["loan_id"], "inner").select(
        "account_id", "loan_id", link_col, loan_col, "link_rows"
    )


def reconcile_link_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List stored links whose origination date differs from the loan table."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    links = warehouse.read(CURATED.account_loan)
    loans = warehouse.read(CURATED.loan)
    return find_mismatched_links(links, loans, "origination_date", "date")


def reconcile_link_exposure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List stored links whose denormalized exposure differs from the loan table.

    These values were migrated in `prior_link_exposure`; links written by loads have no exposure.
    """
    links = read_table(spark, data_dir, "prior_link_exposure")
    loans = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir).read(
        CURATED.loan
    )
    return find_mismatched_links(links, loans, "exposure_amount", "exposure")


def find_master_differences(
    source: DataFrame, master: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return keys that are missing, extra, duplicated or stale in a master table vs. its source.

    The source must have one row per key. `stale_columns` lists the compared columns that differ.
    """
    comparison = compare_by_key(
        {"source": source, "stored": master}, [key], dict.fromkeys(compare_cols, F.max)
    )
    is_equal = {
        name: F.col(f"source_{name}").eqNullSafe(F.col(f"stored_{name}"))
        for name in compare_cols
    }
    stale_cols = F.concat_ws(
        ",", *(F.when(~is_equal[name], name) for name in compare_cols)
    )
    problem = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(stale_cols != "", "stale")
    )
    return comparison.where(F.col(key).isNotNull() & problem.isNotNull()).select(
        key,
        problem.alias("problem"),
        "stored_rows",
        F.when(problem == "stale", stale_cols).alias("stale_columns"),
    )


def reconcile_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List customers that are missing, extra, duplicated or stale in the customer master.

    The master is compared with each customer's latest record. `stale_columns` lists the columns
    that differ, including place names whose lookup failed because of padded codes.
    """
    feeds = Feeds.open(spark, data_dir)
    latest = with_place_names(
        feeds.current(CUSTOMERS), *map(feeds.table, REFERENCE_TABLES)
    )
    master = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir).read(
        CURATED.customer
    )
    compare_cols = [
        name for name in CUSTOMER_COLUMNS if name not in ("customer_id", "ingestion_ts")
    ]
    return find_master_differences(latest, master, "customer_id", compare_cols)


def reconcile_account_owners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List accounts that are missing, extra, duplicated or have a `stale` owner in the master.

    Insert-only loads never update existing accounts, so they leave every transferred account stale.
    """
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    owners = account_owners(Feeds.open(spark, data_dir, warehouse).current_loans())
    master = warehouse.read(CURATED.account)
    return find_master_differences(owners, master, "account_id", ["customer_id"]).drop(
        "stale_columns"
    )


def reconcile_view_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile view exposure with the loan table, showing overstated and unassigned amounts."""
    tables = read_curated(
        open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    )
    loans = tables.loan.select(
        month_start("origination_date").alias("origination_month"),
        "loan_product",
        F.col("exposure_amount").alias("exposure"),
        F.lit(None).alias("unassigned"),
    )
    group_cols = ["origination_month", "loan_product"]
    measures = {"exposure": total_or_zero, "unassigned": total_or_zero}
    return compare_by_key(
        {"loan": loans, "view": build_linked_facts(tables)}, group_cols, measures
    ).select(
        *group_cols,
        "loan_rows",
        "loan_exposure",
        "view_exposure",
        (F.col("view_exposure") - F.col("loan_exposure"))
        .cast(TOTAL)
        .alias("overstated"),
        F.col("view_unassigned").alias("unassigned_exposure"),
    )
