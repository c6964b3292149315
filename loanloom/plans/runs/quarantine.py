"""A daily run that quarantines rows that would fail a quality gate and publishes the rest."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.compare import compare_by_key
from loanloom.operators.joins import lookup, union_all
from loanloom.operators.latest import latest_per_key
from loanloom.plans.feeds import CUSTOMERS, LOAN_SYSTEMS, Feeds
from loanloom.plans.layout import CURATED
from loanloom.plans.period import RUN_DATE
from loanloom.plans.runs.daily import DailyRun, read_published_sales, structured_loans
from loanloom.plans.sales.facts import build_borrower_facts
from loanloom.plans.structured.customers import load_code_lists
from loanloom.plans.structured.screened import split_loan_rows
from loanloom.plans.suites import loan_rules, reportable_customer_rules
from loanloom.quality.screening import violates_any_rule, mark_invalid, split_by_rules
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

LOAN_QUARANTINE = "quarantine/loan_rows"
CUSTOMER_QUARANTINE = "quarantine/customer_rows"

NO_USABLE_CUSTOMER = "customer_id:no_usable_customer"


class RowReconciliationError(RuntimeError):
    """Raised when the stored row counts do not reconcile with the delivered row counts."""


def reconcile_row_counts(
    delivered: DataFrame, published: DataFrame, quarantined: DataFrame, key: str
) -> dict[str, int]:
    """Count the delivered rows by outcome, and raise if the counts for any key do not reconcile.

    For each key, exactly one of the rows flagged `eligible` must be stored, either published or
    quarantined, and it supersedes the others. All ineligible rows must be quarantined.
    """
    flagged_published = published.withColumn("eligible", F.lit(True))
    datasets = {
        "delivered": delivered,
        "published": flagged_published,
        "quarantined": quarantined,
    }
    stored_count = F.col("published_rows") + F.col("quarantined_rows")
    expected_count = F.when(F.col("eligible"), F.sign("delivered_rows")).otherwise(
        F.col("delivered_rows")
    )
    totals = compare_by_key(datasets, [key, "eligible"]).agg(
        *(F.sum(f"{name}_rows").alias(name) for name in datasets),
        F.sum(F.col("delivered_rows") - stored_count).alias("superseded"),
        F.count_if(stored_count != expected_count).alias("unbalanced_keys"),
    )
    counts = totals.fillna(0).first().asDict()
    if mismatch_count := counts.pop("unbalanced_keys"):
        raise RowReconciliationError(
            f"the rows of {mismatch_count} values of {key} don't add up: {counts}"
        )
    return counts


def _store_latest_and_invalid_rows(usable: DataFrame, judged: DataFrame) -> DataFrame:
    """Materialize a system's invalid rows and each loan's latest valid row in one pass over its feed.

    After deduplication, a loan whose customer is not in `usable` is also marked invalid.
    """
    is_invalid = F.col("_fails")
    loan_id = F.col("loan_id")
    # Give each invalid row a surrogate id so that it neither supersedes a row nor is superseded.
    dedup_key = F.when(
        is_invalid, F.monotonically_increasing_id().cast("string")
    ).otherwise(loan_id)
    rekeyed_df = judged.withColumns(
        {"loan_id": dedup_key, "_sent_id": F.when(is_invalid, loan_id)}
    )
    latest_df = lookup(
        latest_per_key(rekeyed_df, ["loan_id", "_fails"]), usable, ["customer_id"]
    )
    original_id = F.when(is_invalid, F.col("_sent_id")).otherwise(loan_id)
    latest_df = latest_df.withColumns(
        {"loan_id": original_id, "_fails": is_invalid | F.isnull("usable")}
    )
    return materialize(latest_df.select(judged.columns))


class QuarantiningRun(DailyRun):
    """A run that rebuilds the structured layer from only the rows that will pass the quality gates."""

    STAGES = (
        "run_structured",
        "account_for_rows",
        "test_structured",
        "run_curated",
        "test_curated",
        "run_views",
    )
    GATES_RAW_KEYS = False

    def run_structured(self) -> None:
        """Store each loan's latest valid record if its customer is valid, and quarantine failing rows.

        The sales view requires a state, so a customer without one is invalid.
        """
        null_id_customers = self.feeds.rows(CUSTOMERS).where(F.isnull("customer_id"))
        valid_customers, invalid_customers = split_by_rules(
            materialize(self.feeds.current(CUSTOMERS).unionByName(null_id_customers)),
            reportable_customer_rules(),
        )
        valid_customer_ids = valid_customers.select(
            "customer_id", F.lit(True).alias("usable")
        )
        deduplicate_loans = partial(_store_latest_and_invalid_rows, valid_customer_ids)
        valid_loans, invalid_loans = split_loan_rows(
            self.feeds, self.run_date, deduplicate_loans
        )
        tables = {
            s.table: valid_loans.where(F.col("source_system") == s.code)
            for s in LOAN_SYSTEMS
        }
        tables[LOAN_QUARANTINE] = mark_invalid(
            invalid_loans, F.lit(True), NO_USABLE_CUSTOMER
        )
        tables |= {
            CUSTOMERS.table: valid_customers,
            CUSTOMER_QUARANTINE: invalid_customers,
        }
        self.together(
            partial(self.warehouse.replace_all, tables),
            partial(load_code_lists, self.warehouse, self.feeds),
        )

    def account_for_rows(self) -> str:
        """Verify against the stored tables that each row is published, superseded or quarantined."""
        loan_counts, customer_counts = self.together(
            self._balance_loans, self._balance_customers
        )
        return f"loan rows: {loan_counts}; customer rows: {customer_counts}"

    def _balance_loans(self) -> dict[str, int]:
        delivered = union_all(
            self.feeds.rows(s).withColumn(
                "eligible", ~violates_any_rule(loan_rules(s, self.run_date))
            )
            for s in LOAN_SYSTEMS
        )
        is_orphan = F.array_contains("broken_rules", NO_USABLE_CUSTOMER)
        quarantined = self.warehouse.read(LOAN_QUARANTINE).withColumn(
            "eligible", is_orphan
        )
        return reconcile_row_counts(
            delivered, structured_loans(self.warehouse), quarantined, "loan_id"
        )

    def _balance_customers(self) -> dict[str, int]:
        has_customer_id = F.col("customer_id").isNotNull()
        return reconcile_row_counts(
            self.feeds.rows(CUSTOMERS).withColumn("eligible", has_customer_id),
            self.warehouse.read(CUSTOMERS.table),
            self.warehouse.read(CUSTOMER_QUARANTINE).withColumn(
                "eligible", has_customer_id
            ),
            "customer_id",
        )

    def sales_facts(self) -> DataFrame:
        """Build the sales facts, attributing each loan to the customer on its own record."""
        loans = structured_loans(self.warehouse)
        return build_borrower_facts(loans, self.warehouse.read(CURATED.customer))


def daily_run_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Quarantine rows that would fail a quality gate, and publish monthly loan sales from the rest.

    A loan whose latest record is invalid falls back to its latest valid one. Each loan is
    attributed to the customer on its own record, since that is the customer that was validated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    QuarantiningRun(
        warehouse, Feeds.open(spark, data_dir, warehouse), run_date
    ).execute()
    return read_published_sales(warehouse).drop("batch_date", "ingestion_ts")
