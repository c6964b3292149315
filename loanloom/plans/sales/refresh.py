"""Incremental refresh of the stored monthly aggregate.

Three tables are maintained: loan records, customer records and group totals. New rows are appended
to the record tables and affect only a few loans and customers. Their previous contributions are
subtracted from the totals and their current contributions are added. The stored records are only
scanned for the affected keys; they are neither shuffled nor rewritten.

Each record's `refresh` column holds the id of the refresh that loaded it, and the totals are
committed last. Records with an id above the totals' version are therefore still pending, even after
a partial failure, and rerunning a completed refresh is idempotent.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.conditions import any_of
from loanloom.functions.dates import month_start
from loanloom.functions.money import TOTAL, coalesce_to_zero
from loanloom.operators.compare import compare_by_key
from loanloom.operators.joins import union_all, semi_join
from loanloom.operators.latest import RECORD_ORDER, latest_per_key
from loanloom.operators.merge import get_newer_records
from loanloom.operators.upserts import UpsertTable
from loanloom.plans.feeds import CUSTOMERS, LOAN_KEY, SOURCES, Feeds
from loanloom.plans.progress import get_backlog
from loanloom.plans.sales.facts import GROUP, build_borrower_facts
from loanloom.plans.sales.monthly import aggregate_sales
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

TOTALS = "sales/monthly_totals"

_MEASURES = ("loan_count", "exposure", "amounts", "unique_customers")


class _RecordTable(NamedTuple):
    """A record table, with its key columns and the columns that the totals depend on."""

    name: str
    keys: Sequence[str]
    columns: Sequence[str]

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each key."""
        return latest_per_key(df, self.keys)

    def open(self, warehouse: Warehouse) -> UpsertTable:
        """Open the stored records as an `UpsertTable`."""
        return UpsertTable(warehouse.table(self.name), self.latest)

    def add(
        self, warehouse: Warehouse, df: DataFrame, refresh_id: int, full_refresh: bool
    ) -> None:
        """Append structured rows tagged with `refresh_id`, or overwrite on `full_refresh`."""
        projected = df.select(*self.keys, *self.columns, *RECORD_ORDER)
        self.open(warehouse).append(
            projected.withColumn("refresh", F.lit(refresh_id)), full_refresh
        )

    def changes(self, warehouse: Warehouse, refresh_id: int) -> DataFrame:
        """Return a refresh's records that affect the totals, with prior versions in `replaced`."""
        stored = warehouse.read(self.name)
        is_new = F.col("refresh") == refresh_id
        newer_records = get_newer_records(
            stored.where(~is_new), stored.where(is_new), self.keys
        )
        replaced = F.col("replaced")
        compared_columns = (*self.keys, *self.columns)
        has_changed = any_of(
            ~F.col(name).eqNullSafe(replaced[name]) for name in compared_columns
        )
        return materialize(newer_records.where(has_changed))


_LOANS = _RecordTable(
    "sales/loan_records",
    LOAN_KEY,
    ("customer_id", "origination_date", "loan_product", "loan_amount"),
)
_CUSTOMERS = _RecordTable(
    "sales/customer_records",
    ("customer_id",),
    ("customer_state_cd", "customer_industry"),
)

# The columns of structured loans and customers that a refresh reads.
INPUT_COLUMNS = (*_LOANS.keys, *_LOANS.columns, *_CUSTOMERS.columns, *RECORD_ORDER)


def _find_affected_loans(warehouse: Warehouse, refresh_id: int) -> DataFrame:
    """Return all records of the loan ids that must be reaggregated to keep distinct counts exact.

    These are the changed loans, the loans of changed customers, and the loans that share a
    customer and month with a changed loan, since they determine whether that customer is still
    counted. A superseded record may pull in an unchanged id, whose deltas then cancel out.
    """
    changed_loans, changed_customers = run_concurrently(
        warehouse.spark,
        [
            partial(table.changes, warehouse, refresh_id)
            for table in (_LOANS, _CUSTOMERS)
        ],
    )
    loans = warehouse.read(_LOANS.name)
    old_and_new = changed_loans.drop("replaced").unionByName(
        changed_loans.select("replaced.*")
    )
    # Wrap the month in a struct so that the join is null-safe for loans without a date.
    month_key = {"month": F.struct(month_start("origination_date").alias("start"))}
    same_month_loans = semi_join(
        loans.withColumns(month_key),
        old_and_new.withColumns(month_key),
        ["customer_id", "month"],
    )
    changed_customer_loans = semi_join(loans, changed_customers, ["customer_id"])
    loan_ids = union_all(
        df.select("loan_id")
        for df in (changed_loans, changed_customer_loans, same_month_loans)
    )
    return materialize(semi_join(loans, materialize(loan_ids), ["loan_id"]))


def _compute_signed_totals(
    loans: DataFrame, customers: DataFrame, sign: int = 1
) -> DataFrame:
    totals = aggregate_sales(build_borrower_facts(loans, customers))
    return totals.select(
        *GROUP, *((F.col(name) * sign).alias(name) for name in _MEASURES)
    )


def _compute_deltas(warehouse: Warehouse, refresh_id: int) -> DataFrame:
    """Return the retractions and additions that a refresh applies to each group's totals."""
    loans = _find_affected_loans(warehouse, refresh_id)
    customers = semi_join(warehouse.read(_CUSTOMERS.name), loans, ["customer_id"])

    def compute_totals_as_of(max_refresh_id: int, sign: int) -> DataFrame:
        is_loaded = F.col("refresh") <= max_refresh_id
        snapshots = _LOANS.latest(loans.where(is_loaded)), _CUSTOMERS.latest(
            customers.where(is_loaded)
        )
        return _compute_signed_totals(*snapshots, sign)

    return compute_totals_as_of(refresh_id - 1, sign=-1).unionByName(
        compute_totals_as_of(refresh_id, sign=1)
    )


def refresh_sales(
    warehouse: Warehouse,
    loan_rows: DataFrame,
    customer_rows: DataFrame,
    full_refresh: bool = False,
    **notes,
) -> DataFrame:
    """Apply structured rows, which may be late or out of order, and return the stored totals.

    With `full_refresh`, they replace all previously applied rows.
    """
    totals = warehouse.table(TOTALS)
    refresh_id = totals.version() + 1
    appends = (_LOANS.add, loan_rows), (_CUSTOMERS.add, customer_rows)
    tasks = [
        partial(append, warehouse, df, refresh_id, full_refresh)
        for append, df in appends
    ]
    run_concurrently(warehouse.spark, tasks)

    loans = _LOANS.open(warehouse)
    customers = _CUSTOMERS.open(warehouse)
    if refresh_id == 1 or full_refresh:
        groups = _compute_signed_totals(loans.read(), customers.read())
    else:
        totals_and_deltas = totals.read().unionByName(
            _compute_deltas(warehouse, refresh_id)
        )
        groups = totals_and_deltas.groupBy(*GROUP).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
    non_empty_groups = groups.where(F.col("loan_count") > 0)
    totals.replace(
        non_empty_groups.withColumn("exposure", F.col("exposure").cast(TOTAL)), **notes
    )

    # Compact last: superseded records can only be dropped once their retraction is committed.
    run_concurrently(warehouse.spark, [loans.compact_if_due, customers.compact_if_due])
    return totals.read()


def find_changed_groups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups whose totals differ, with the old and new value of each measure."""
    measures = {
        "loans": F.col("loan_count"),
        "exposure": coalesce_to_zero("exposure"),
        "customers": F.col("unique_customers"),
    }
    sides = {"old": old.withColumns(measures), "new": new.withColumns(measures)}
    comparison = compare_by_key(sides, GROUP, dict.fromkeys(measures, F.max))
    change_type = (
        F.when(F.col("old_rows") == 0, "insert")
        .when(F.col("new_rows") == 0, "delete")
        .when(
            any_of(F.col(f"old_{name}") != F.col(f"new_{name}") for name in measures),
            "update",
        )
    )
    return comparison.select(
        *GROUP,
        change_type.alias("change_type"),
        *(f"{side}_{name}" for name in measures for side in sides),
    ).where(F.col("change_type").isNotNull())


def monthly_sales_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    loaded_through: dt.date = dt.date(2025, 5, 31),
) -> DataFrame:
    """Refresh the stored monthly aggregate with new deliveries, and return the changed groups.

    Every unprocessed delivery is new, regardless of its batch date. If the aggregate does not
    exist, it is first bootstrapped from the batches up to and including `loaded_through`. If a
    processed delivery has since been withdrawn, the aggregate is rebuilt from the remaining ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    totals = warehouse.table(TOTALS)

    def process_backlog(available_feeds: Feeds) -> DataFrame:
        backlog = get_backlog(totals, available_feeds, SOURCES)
        if backlog or not totals.version():
            pending_feeds = backlog.of(available_feeds)
            inputs = pending_feeds.loan_rows(), pending_feeds.rows(CUSTOMERS)
            refresh_sales(warehouse, *inputs, backlog.anew, **backlog.notes)
        return totals.read()

    old_totals = totals.read_if_exists()
    if old_totals is None:
        old_totals = process_backlog(feeds.where(F.col("batch_date") <= loaded_through))
    return find_changed_groups(old_totals, process_backlog(feeds))
