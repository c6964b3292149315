"""Roll back bad deliveries from the warehouse.

The raw feeds are not modified. The warehouse records the withdrawn deliveries, and every load
excludes them (see `Feeds.open`).
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.deliveries import DELIVERY_KEY
from loanloom.operators.joins import lookup, union_all, semi_join, anti_join
from loanloom.operators.latest import restore_source_timestamps, latest_per_key
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.curated.loans import ExposureBasis
from loanloom.plans.feeds import (
    LOAN_KEY,
    LOAN_SYSTEMS,
    WITHDRAWN_DELIVERIES,
    Feeds,
    LoanSystem,
)
from loanloom.plans.layout import CURATED, PUBLISHED_SALES
from loanloom.plans.period import RUN_DATE
from loanloom.plans.runs.daily import DailyRun
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

_COMPARED_COLUMNS = ("record_id", "account_id", "owner_id", "loan_amount")


@dataclass(kw_only=True)
class DeliveryRollback(DailyRun):
    """Rolls back the systems' deliveries for the run date, up to the `landed_by` cutoff if given.

    The structured tables identify the rows to correct, so they are updated last. An interrupted
    rollback can be completed by rerunning it.
    """

    systems: Sequence[LoanSystem]
    landed_by: dt.datetime | None = None

    STAGES = (
        "list_deliveries",
        "correct_curated",
        "correct_views",
        "correct_structured",
    )

    def list_deliveries(self) -> str:
        """Record the deliveries as withdrawn. Withdrawing a later correction requires `landed_by`."""

        def select_rows_to_withdraw(system: LoanSystem) -> DataFrame:
            should_withdraw = F.lit(
                self.run_date not in self.feeds.withdrawn_days(system)
            )
            if self.landed_by:
                should_withdraw = F.col("ingestion_ts") <= timestamp_ntz_literal(
                    self.landed_by
                )
            batch_df = self.feeds.raw(system).where(
                F.col("batch_date") == self.run_date
            )
            return batch_df.where(should_withdraw).select(
                F.lit(system.feed).alias("feed"), *DELIVERY_KEY
            )

        withdrawn_df = union_all(map(select_rows_to_withdraw, self.systems))
        deliveries = materialize(
            withdrawn_df.groupBy(withdrawn_df.columns).agg(
                F.count("*").alias("row_count")
            )
        )
        if delivery_rows := deliveries.collect():
            self.warehouse.table(WITHDRAWN_DELIVERIES).append(deliveries)
            self.feeds = self.feeds.without_withdrawn(self.warehouse)
        return "; ".join(
            f"{d.feed} of {d.ingestion_ts}: {d.row_count} rows" for d in delivery_rows
        )

    def correct_curated(self) -> None:
        """Rebuild the loan and link tables, and restore the affected accounts' previous owners."""
        if self._has_effect:
            self.together(self.rebuild_loans, self._correct_accounts)

    def correct_views(self) -> None:
        """Republish the sales if they include the run date; sales from an earlier date are kept."""
        published_sales = self.warehouse.table(PUBLISHED_SALES).read_if_exists()
        if self._has_effect and published_sales is not None:
            if not published_sales.where(
                F.col("batch_date") >= self.run_date
            ).isEmpty():
                self.run_views()

    def correct_structured(self) -> None:
        """Replace the withdrawn loan records with the restored ones."""
        if self._has_effect:
            loans = self.loans()
            source_system = F.col("source_system")
            self.warehouse.replace_all(
                {s.table: loans.where(source_system == s.code) for s in LOAN_SYSTEMS}
            )

    def loans(self) -> DataFrame:
        """Return the structured loans as they will be after the rollback."""
        return union_all([self._split[0], self._restored], pad=True)

    def changes(self) -> DataFrame:
        """Return each `deleted`, `restored` or `reassigned` loan with its old and new values."""
        retained_loans, withdrawn_loans = self._split

        def build_snapshot(prefix: str, changed_loans: DataFrame) -> DataFrame:
            same_account_loans = semi_join(
                retained_loans, self._accounts, ["account_id"]
            )
            loans = union_all([same_account_loans, changed_loans], pad=True).where(
                all_not_null("loan_id")
            )
            owners = account_owners(restore_source_timestamps(loans))
            owners = owners.select("account_id", F.col("customer_id").alias("owner_id"))
            prefixed_columns = (
                F.col(name).alias(f"{prefix}_{name}") for name in _COMPARED_COLUMNS
            )
            return lookup(loans, owners, ["account_id"]).select(
                *LOAN_KEY, *prefixed_columns
            )

        action = (
            F.when(F.isnull("new_record_id"), "deleted")
            .when(F.col("new_record_id") != F.col("old_record_id"), "restored")
            .when(
                ~F.col("new_owner_id").eqNullSafe(F.col("old_owner_id")), "reassigned"
            )
        )
        comparison_df = build_snapshot("old", withdrawn_loans).join(
            build_snapshot("new", self._restored), list(LOAN_KEY), "left"
        )
        return comparison_df.where(action.isNotNull()).select(
            "source_system",
            "loan_id",
            action.alias("action"),
            *(
                f"{prefix}_{name}"
                for name in _COMPARED_COLUMNS
                for prefix in ("old", "new")
            ),
        )

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame]:
        """The stored loans, split into retained rows and rows from a withdrawn delivery."""

        def read_with_withdrawn_flag(system: LoanSystem) -> DataFrame:
            stored_df = self.warehouse.read(system.table)
            delivered_df = restore_source_timestamps(
                stored_df.withColumn("stored", F.struct("*"))
            )
            return delivered_df.select(
                "stored.*", self.feeds.is_withdrawn(system).alias("goes")
            )

        loans = union_all(map(read_with_withdrawn_flag, LOAN_SYSTEMS), pad=True)
        return loans.where("NOT goes").drop("goes"), materialize(
            loans.where("goes").drop("goes")
        )

    @cached_property
    def _has_effect(self) -> bool:
        return not self._accounts.isEmpty()

    @cached_property
    def _restored(self) -> DataFrame:
        remaining_records = semi_join(self.feeds.loan_rows(), self._split[1], LOAN_KEY)
        return materialize(latest_per_key(remaining_records, LOAN_KEY))

    @cached_property
    def _accounts(self) -> DataFrame:
        account_ids = union_all(
            df.select("account_id") for df in (self._split[1], self._restored)
        )
        return materialize(account_ids.distinct())

    def _correct_accounts(self) -> None:
        """Recompute the owners of the affected accounts, and delete those with no loans left."""
        table = self.warehouse.table(CURATED.account)
        join_keys = ["account_id"]
        owners = account_owners(
            restore_source_timestamps(
                semi_join(self.loans(), self._accounts, join_keys)
            )
        )
        table.replace(
            anti_join(table.read(), self._accounts, join_keys).unionByName(owners)
        )


def _bootstrap_loan_tables(run: DailyRun) -> None:
    """Create any missing loan tables from the latest records across all deliveries."""
    warehouse = run.warehouse
    missing_systems = [
        system for system in LOAN_SYSTEMS if not warehouse.table(system.table).version()
    ]
    warehouse.replace_all(
        {system.table: run.feeds.current(system) for system in missing_systems}
    )
    if missing_systems or not warehouse.table(CURATED.account).version():
        run.together(run.rebuild_loans, run.update_accounts)


def withdraw_bad_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_date: dt.date = RUN_DATE,
    feeds: Sequence[str] = tuple(system.feed for system in LOAN_SYSTEMS),
    landed_by: dt.datetime | None = None,
    basis: ExposureBasis = "limit",
) -> DataFrame:
    """Roll back a day's loan deliveries from all layers, and return the affected loans.

    Loans revert to their latest remaining record, and account owners are recomputed from those.
    Later loads exclude the withdrawn deliveries but accept a corrected one for the same day. The
    job is idempotent: a rerun leaves even such a correction in place unless `landed_by` covers it.
    """
    systems = [system for system in LOAN_SYSTEMS if system.feed in feeds]
    if not systems or len(systems) < len(set(feeds)):
        raise ValueError(f"only loan feeds can be withdrawn, not {feeds}")
    warehouse = Warehouse(spark, warehouse_dir)
    source_feeds = Feeds.open(spark, data_dir, warehouse)
    _bootstrap_loan_tables(DailyRun(warehouse, source_feeds, batch_date, basis=basis))
    rollback = DeliveryRollback(
        warehouse,
        source_feeds,
        batch_date,
        basis=basis,
        systems=systems,
        landed_by=landed_by,
    )
    rollback.execute()
    return rollback.changes()
