"""SCD Type 2 history of account ownership.

A late-arriving row can split a stored validity period in two, and only the account's daily reports
show when the previous owner resumed. The owner on each reported day is therefore stored as well,
and the periods are derived from that table.
"""

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.operators.deliveries import DELIVERY_KEY
from loanloom.operators.history import build_scd2_history
from loanloom.operators.skew import folded_by_key, estimate_partitions
from loanloom.operators.upserts import UpsertTable
from loanloom.plans.curated.accounts import account_owners
from loanloom.plans.feeds import LOAN_SYSTEMS, Feeds
from loanloom.plans.progress import get_backlog
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

DAILY_OWNERS = "history/account_daily_owners"
OWNER_HISTORY = "history/account_owners"

_KEY = ["account_id"]


def _build_ownership_periods(daily_owners: DataFrame) -> DataFrame:
    history = build_scd2_history(daily_owners, _KEY, ["customer_id"])
    return history.select(
        "account_id", "valid_from", "valid_to", "customer_id", "is_current"
    )


def update_owner_history(
    warehouse: Warehouse, loan_rows: DataFrame, full_refresh: bool = False, **notes
) -> None:
    """Merge loan rows of any batch date into the history, rebuilding only the affected accounts.

    The update is idempotent, so it is safe to retry after a failure. With `full_refresh`, the
    history is rebuilt from these rows alone.
    """
    reports = loan_rows.select(*_KEY, "customer_id", *DELIVERY_KEY)
    reports = reports.where(all_not_null("account_id", "customer_id"))
    daily_table = UpsertTable(
        warehouse.table(DAILY_OWNERS), partial(account_owners, per_day=True)
    )
    replace(
        daily_table, fold=partial(folded_by_key, keys=_KEY, fold=daily_table.fold)
    ).upsert(reports, full_refresh)

    # Each account now has few rows per day, so one shuffle by account covers all later steps.
    num_partitions = estimate_partitions(reports, daily_table.table.read().count())

    def repartition_by_account(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *_KEY)

    history = warehouse.table(OWNER_HISTORY)
    existing = history.read_if_exists()
    if existing is None or full_refresh:
        history.replace(
            _build_ownership_periods(daily_table.read(repartition_by_account)), **notes
        )
    else:
        # Unless the accounts are small enough to broadcast, the joins use their partition count.
        accounts = folded_by_key(reports.select(*_KEY), _KEY, DataFrame.distinct)
        affected = repartition_by_account(materialize(accounts))
        daily_owners = daily_table.read(
            lambda df: repartition_by_account(df.join(affected, _KEY, "left_semi"))
        )
        history.replace(
            existing.join(affected, _KEY, "left_anti").unionByName(
                _build_ownership_periods(daily_owners)
            ),
            **notes
        )


def scd2_account_owners(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    ingested_since: dt.datetime = dt.datetime(2025, 4, 1),
) -> DataFrame:
    """Incrementally update the SCD Type 2 history of account owners with unprocessed deliveries.

    A missing history table is first bootstrapped from the rows ingested before `ingested_since`.
    Late-arriving rows and withdrawals may change past periods; the result matches a full rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    history = warehouse.table(OWNER_HISTORY)

    def process_backlog(input_feeds: Feeds) -> None:
        backlog = get_backlog(history, input_feeds, LOAN_SYSTEMS)
        if backlog or not history.version():
            rows = backlog.of(input_feeds).loan_rows()
            update_owner_history(warehouse, rows, backlog.anew, **backlog.notes)

    if not history.version():
        process_backlog(
            feeds.where(F.col("ingestion_ts") < timestamp_ntz_literal(ingested_since))
        )
    process_backlog(feeds)
    return history.read()
