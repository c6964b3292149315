"""The daily pipeline run. Scheduling and retries are left to an external scheduler."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, compress
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.functions.conditions import all_not_null
from loanloom.operators.joins import union_all, semi_join
from loanloom.operators.latest import restore_source_timestamps, latest_per_key
from loanloom.operators.loads import insert_new_keys, load_new_deliveries, merge_into
from loanloom.plans.audits.controls import (
    CONTROL_TOTALS,
    FeedProfile,
    key_gate_results,
    mark_key_checks_passed,
    profile_feeds,
    update_control_totals,
)
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.curated.customers import build_curated_customers
from loanloom.plans.curated.loans import (
    ExposureBasis,
    build_account_links,
    build_curated_loans,
    sort_by_account,
)
from loanloom.plans.feeds import CUSTOMERS, LOAN_SYSTEMS, SOURCES, Feeds, Source
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    CURATED,
    PUBLISHED_SALES,
    SALES_VIEW,
    read_curated,
    results_table,
)
from loanloom.plans.period import RUN_DATE, get_scheduled_run_time
from loanloom.plans.runs.log import (
    FAILED,
    SKIPPED,
    STARTED,
    SUCCESS,
    RUN_LEVEL_STAGE,
    RunLog,
    read_run_log,
)
from loanloom.plans.sales.facts import build_owner_facts
from loanloom.plans.sales.monthly import (
    sort_for_report,
    publish_stored_sales,
    build_sales_view,
)
from loanloom.plans.structured.customers import load_code_lists
from loanloom.plans.structured.loans import load_system_incrementally
from loanloom.plans.suites import curated_suite, sales_rules, structured_suite
from loanloom.quality.gate import Result, enforce_gate, run_suite
from loanloom.quality.rules import Suite
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

LAYER_STAGES = {
    "structured": ("check_feeds", "run_structured", "test_structured"),
    "curated": ("run_curated", "test_curated"),
    "views": ("run_views",),
}


class FeedMissing(RuntimeError):
    """Raised when a required feed has not been delivered."""


class RunStoppedError(RuntimeError):
    """Raised when a run reaches its `stop_before` stage."""


def structured_loans(warehouse: Warehouse) -> DataFrame:
    """Return the union of the structured loan tables of all source systems."""
    return union_all(
        (warehouse.read(system.table) for system in LOAN_SYSTEMS), pad=True
    )


def read_published_sales(warehouse: Warehouse) -> DataFrame:
    """Read the monthly sales published by the last complete run."""
    return sort_for_report(warehouse.read(PUBLISHED_SALES))


@dataclass
class DailyRun:
    """The pipeline for one business day, from the feeds to the monthly view.

    Each stage is an idempotent method that reads only what earlier stages have persisted, so a
    run can be limited to some stages or resumed where it stopped. A stage may return a message
    for the run log. Unless the run is `blocking`, missing feeds and failed tests are only
    reported.
    """

    warehouse: Warehouse
    feeds: Feeds
    run_date: dt.date
    blocking: bool = True
    basis: ExposureBasis = "limit"
    insert_only: bool = False
    daily_customers: bool = False
    exact_ids: bool = False
    _census: FeedProfile | None = field(
        default=None, init=False, repr=False, compare=False
    )

    STAGES: ClassVar[Sequence[str]] = tuple(chain(*LAYER_STAGES.values()))
    # Whether to test keys on the raw rows, because loading silently drops null and duplicate ids.
    GATES_RAW_KEYS: ClassVar[bool] = True

    def execute(
        self,
        stages: Sequence[str] | None = None,
        resume: bool = False,
        stop_before: str | None = None,
    ) -> None:
        """Run the stages in order and log each outcome. On failure, skip the rest and re-raise.

        With `resume`, stages completed by an interrupted attempt are not rerun.
        `stop_before` aborts the attempt at the given stage as if that stage had failed.
        """
        pending = list(stages or self.STAGES)
        log = RunLog(self.warehouse, self.run_date)
        log.record(RUN_LEVEL_STAGE, STARTED)
        completed = log.stages_of_stopped_attempt() if resume else set()
        while pending:
            stage = pending.pop(0)
            if stage in completed:
                log.record(stage, SUCCESS, "kept from the attempt before")
                continue
            try:
                if stage == stop_before:
                    raise RunStoppedError(f"stopped before {stage}")
                message = getattr(self, stage)()
            except Exception as error:
                cause = f"{type(error).__name__}: {error}"
                log.record(stage, FAILED, cause)
                for skipped in pending:
                    log.record(skipped, SKIPPED, f"{stage} failed")
                log.record(RUN_LEVEL_STAGE, FAILED, f"{stage} failed with {cause}")
                raise
            log.record(stage, SUCCESS, message)
        log.record(RUN_LEVEL_STAGE, SUCCESS)

    # Stages

    def check_feeds(self) -> str | None:
        """Check that every source due on the run date has delivered."""
        delivered = self.feeds.where(F.col("batch_date") == self.run_date)
        due = self.due_sources()
        empty_flags = self.together(*(delivered.raw(source).isEmpty for source in due))
        missing = [source.feed for source in compress(due, empty_flags)]
        message = f"no delivery from {', '.join(missing)}" if missing else None
        if missing and self.blocking:
            raise FeedMissing(message)
        return message

    def run_structured(self) -> None:
        """Load the loan, customer and reference tables, and update the control totals.

        On the first run, the loads and the totals all need counts of the full feeds, so these are
        computed once and shared. On later runs, each counts only the deliveries new to its table.
        """
        steps = [partial(self.load, source) for source in SOURCES]
        if self.GATES_RAW_KEYS:
            is_first_run = not self.warehouse.table(CONTROL_TOTALS).notes()
            self._census = profile_feeds(self.feeds) if is_first_run else None
            steps.append(self._update_control_totals)
        self.together(*steps, partial(load_code_lists, self.warehouse, self.feeds))

    def test_structured(self) -> str | None:
        """Test the structured tables and the keys of newly loaded deliveries."""
        test_tables = partial(
            self._test_stored, structured_suite(self.run_date, self.exact_ids)
        )
        if not self.GATES_RAW_KEYS:
            return self._gate("structured", test_tables())
        test_keys = partial(key_gate_results, self.warehouse, self.feeds)
        table_results, key_results = self.together(test_tables, test_keys)
        message = self._gate("structured", table_results + key_results)
        mark_key_checks_passed(self.warehouse, self.run_date)
        return message

    def run_curated(self) -> None:
        """Rebuild the loan and account-loan tables, and update accounts and customers."""
        self.together(self.rebuild_loans, self.update_accounts, self.update_customers)

    def test_curated(self) -> str | None:
        """Test the curated tables, and the monthly sales before they are published."""
        test_tables = partial(self._test_stored, curated_suite(self.run_date))
        table_results, sales_results = self.together(test_tables, self._test_sales)
        return self._gate("curated", table_results + sales_results)

    def run_views(self) -> None:
        """Publish the monthly sales as a stored table, so a blocked run keeps the last version."""
        publish_stored_sales(self.warehouse, self._sales)

    # Steps that subclasses can override

    def due_sources(self) -> Sequence[Source]:
        """Return the sources that must deliver for the run date."""
        return [
            source
            for source in SOURCES
            if source.is_due(self.run_date, self.daily_customers)
        ]

    def load(self, source: Source) -> None:
        """Incrementally load loans past the watermark, or customers from unprocessed files."""
        if source in LOAN_SYSTEMS:
            deliveries = self._census.deliveries_of(source) if self._census else None
            load_system_incrementally(
                self.warehouse, self.feeds, source, latest_per_key, deliveries
            )
        else:
            table = self.warehouse.table(source.table)
            load_new_deliveries(table, self.feeds.rows(source), [source.key])

    def loans(self) -> DataFrame:
        """Return the structured loans that the curated tables are built from."""
        return structured_loans(self.warehouse)

    def rebuild_loans(self) -> None:
        """Rebuild the loan and account-loan tables from the structured layer."""
        loans = self.loans()
        self.warehouse.replace_all(
            {
                CURATED.loan: build_curated_loans(loans, self.basis),
                CURATED.account_loan: sort_by_account(build_account_links(loans)),
            }
        )

    def update_accounts(self) -> None:
        """Set each account's owner to the customer on its most recently reported loan.

        If the loan tables have only had upserts since the last update, only the accounts that the
        changed loans belong or belonged to are recomputed and written.
        """
        master = self.warehouse.table(CURATED.account)
        key_cols = ["account_id"]
        tables = [self.warehouse.table(system.table) for system in LOAN_SYSTEMS]
        versions = [table.version() for table in tables]
        applied_versions = master.last_notes().get("loan_versions", [0] * len(tables))
        changes = [
            table.touched_since(n)
            for table, n in zip(tables, applied_versions, strict=True)
        ]

        loans = restore_source_timestamps(self.loans()).where(all_not_null(*key_cols))
        if self.insert_only or any(df is None for df in changes):
            self.update_master(CURATED.account, account_owners(loans), *key_cols)
            if not self.insert_only:
                master.annotate(loan_versions=versions)
        elif applied_versions != versions:
            affected_accounts = materialize(
                union_all(df.select(key_cols) for df in changes).distinct()
            )
            owners = account_owners(semi_join(loans, affected_accounts, key_cols))
            master.replace_keys(owners, key_cols, loan_versions=versions)

    def update_customers(self) -> None:
        """Apply each customer's latest record, enriched with state and country names."""
        customers = latest_per_key(
            self.warehouse.read(CUSTOMERS.table), ["customer_id"]
        )
        reference_dfs = map(self.warehouse.read, REFERENCE_TABLES.values())
        source = build_curated_customers(
            customers, *reference_dfs, get_scheduled_run_time(self.run_date)
        )
        self.update_master(CURATED.customer, source, "customer_id")

    def update_master(self, name: str, source: DataFrame, key: str) -> None:
        """Upsert `source` (one row per key) into a master table; only insert if `insert_only`."""
        if self.insert_only:
            insert_new_keys(self.warehouse.table(name), source, [key])
        else:
            merge_into(self.warehouse.table(name), source, [key], check_keys=False)

    def sales_facts(self) -> DataFrame:
        """Return the loans, each attributed to the customer that owns its account."""
        tables = read_curated(self.warehouse)
        return build_owner_facts(tables.loan, tables.account, tables.customer)

    def together(self, *actions: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results."""
        return run_concurrently(self.warehouse.spark, actions)

    def _update_control_totals(self) -> None:
        update_control_totals(self.warehouse, self.feeds, self.run_date, self._census)

    @cached_property
    def _sales(self) -> DataFrame:
        return materialize(
            build_sales_view(self.sales_facts(), get_scheduled_run_time(self.run_date))
        )

    def _test_stored(self, suite: Suite) -> list[Result]:
        return run_suite({name: self.warehouse.read(name) for name in suite}, suite)

    def _test_sales(self) -> list[Result]:
        return run_suite({SALES_VIEW: self._sales}, {SALES_VIEW: sales_rules()})

    def _gate(self, layer: str, results: Sequence[Result]) -> str | None:
        table = self.warehouse.table(results_table(layer))
        passed = enforce_gate(results, table, self.run_date, self.blocking)
        return None if passed else f"error-level tests failed; see {table.name}"


class FullRefreshRun(DailyRun):
    """A run that rebuilds every table from scratch."""

    def load(self, source: Source) -> None:
        """Load the latest record per key from all deliveries, including late-arriving ones."""
        self.warehouse.table(source.table).replace(self.feeds.current(source))

    def update_master(self, name: str, source: DataFrame, key: str) -> None:
        """Overwrite the master table with `source`."""
        self.warehouse.table(name).replace(source)


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    layer: Literal["structured", "curated", "views"] | None = None,
    blocking: bool = False,
    resume: bool = False,
    skip_later_days: bool = False,
    basis: ExposureBasis = "limit",
    insert_only: bool = False,
    full_refresh: bool = False,
    daily_customers: bool = False,
    exact_ids: bool = False,
) -> DataFrame:
    """Process all pending deliveries through one or all layers, and publish monthly loan sales.

    Loans are loaded past the watermark; accounts and customers are upserted, or with `insert_only`
    never updated once inserted. `full_refresh` rebuilds all of them instead. `skip_later_days`
    excludes deliveries for days after the run date, for backfills. Rerunning changes no data.
    Returns the published sales, or the run log if the selected layer does not publish them.

    `daily_customers` expects the customer file daily instead of at month end, and `exact_ids`
    requires ids to have exactly their minimum number of digits.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    if skip_later_days:
        feeds = feeds.where(F.col("batch_date") <= run_date)
    run_cls = FullRefreshRun if full_refresh else DailyRun
    stages = LAYER_STAGES[layer] if layer else run_cls.STAGES
    run = run_cls(
        warehouse,
        feeds,
        run_date,
        blocking,
        basis,
        insert_only,
        daily_customers,
        exact_ids,
    )
    run.execute(stages, resume)
    if "run_views" not in stages:
        return read_run_log(warehouse, run_date)
    return read_published_sales(warehouse).drop("ingestion_ts")
