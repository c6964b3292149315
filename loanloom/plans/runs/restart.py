"""Stop a run between layers and resume it later."""

import datetime as dt
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.money import coalesce_to_zero
from loanloom.operators.loads import upsert_latest
from loanloom.plans.feeds import LOAN_SYSTEMS, Feeds, Source
from loanloom.plans.layout import CURATED
from loanloom.plans.period import RUN_DATE
from loanloom.plans.runs.daily import DailyRun, RunStoppedError, structured_loans
from loanloom.sources.warehouse import Warehouse


class LoanBookRun(DailyRun):
    """A run of only the loan feeds that keeps each loan's latest record, even if it arrived late."""

    STAGES = ("run_structured", "run_curated")

    def run_structured(self) -> None:
        """Upsert the run's rows into the two loan tables."""
        self.together(*(partial(self.load, system) for system in LOAN_SYSTEMS))

    def run_curated(self) -> None:
        """Rebuild the loan and link tables, and update the accounts."""
        self.together(self.rebuild_loans, self.update_accounts)

    def load(self, source: Source) -> None:
        """Upsert the source's rows, keeping the latest record for each loan."""
        upsert_latest(
            self.warehouse.table(source.table), self.feeds.rows(source), [source.key]
        )


def compute_account_positions(warehouse: Warehouse) -> DataFrame:
    """Return each account in the account master with its current loan count and total exposure."""
    loan_totals = (
        structured_loans(warehouse)
        .groupBy("account_id")
        .agg(F.count("*").alias("loans"), F.sum("loan_amount").alias("exposure"))
    )
    accounts = warehouse.read(CURATED.account).join(loan_totals, "account_id", "left")
    return accounts.select(
        "account_id",
        "customer_id",
        "batch_date",
        F.coalesce("loans", F.lit(0)).alias("loans"),
        coalesce_to_zero("exposure").alias("exposure"),
    )


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run_date: dt.date = dt.date(2025, 3, 31),
    run_date: dt.date = RUN_DATE,
    stop_before: str = "run_curated",
) -> DataFrame:
    """Simulate a restart: load in two runs, stop the second between layers, then resume it.

    The resumed run recovers its state from the run log and the stored tables. Returns the account
    positions, which are the same regardless of where the run was stopped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    is_after_first_run = F.col("batch_date") > first_run_date
    LoanBookRun(warehouse, feeds.where(~is_after_first_run), first_run_date).execute()
    with suppress(RunStoppedError):
        LoanBookRun(warehouse, feeds.where(is_after_first_run), run_date).execute(
            stop_before=stop_before
        )
    LoanBookRun(warehouse, feeds.where(is_after_first_run), run_date).execute(
        resume=True
    )
    return compute_account_positions(warehouse)
