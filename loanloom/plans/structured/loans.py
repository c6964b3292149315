"""Incremental loads, full refreshes and late-data backfills for the loan systems."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.operators.deliveries import (
    get_deliveries_past_watermark,
    flag_delivery_rows,
)
from loanloom.operators.joins import union_all
from loanloom.operators.latest import SOURCE_AUDIT_COLUMNS, latest_per_key
from loanloom.operators.loads import upsert_newer_records, load_past_watermark
from loanloom.operators.mapping import with_audit_columns
from loanloom.operators.merge import last_load_per_key
from loanloom.plans.feeds import FACILITIES, LOAN_SYSTEMS, TERM_LOANS, Feeds, LoanSystem
from loanloom.plans.period import RUN_DATE, RUN_TIME
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse


def load_system_incrementally(
    warehouse: Warehouse,
    feeds: Feeds,
    system: LoanSystem,
    merge_strategy: Callable[[DataFrame, Sequence[str]], DataFrame] = last_load_per_key,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load a loan system's table from its watermark, and return the table.

    By default, duplicate ids within a delivery are kept for the data quality tests to detect.
    Corrections for withdrawn batch dates are applied even if the watermark has passed them.
    Pass `deliveries` to reuse the feed's delivery counts if they have already been computed.
    """
    table = warehouse.table(system.table)
    feed = feeds.rows(system)
    report = load_past_watermark(
        table, feed, [system.key], merge_strategy, deliveries=deliveries
    )
    if report.watermark and (withdrawn_dates := feeds.withdrawn_days(system)):
        upsert_newer_records(
            table, feed.where(F.col("batch_date").isin(withdrawn_dates)), [system.key]
        )
    return table.read()


def load_term_loans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the term loan deliveries past the watermark by loan id.

    Late and resent deliveries are dropped; their row count is logged and stored in the table's
    `late_rows` note. Returns the table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loans = load_system_incrementally(
        warehouse, Feeds.open(spark, data_dir, warehouse), TERM_LOANS
    )
    return loans.drop("source_system", "utilized_amount", "record_id")


def load_facilities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the facility deliveries past the watermark by id, using canonical column names.

    Late and resent deliveries are dropped; their row count is logged and stored in the table's
    `late_rows` note. Returns the table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loans = load_system_incrementally(
        warehouse, Feeds.open(spark, data_dir, warehouse), FACILITIES
    )
    return loans.drop("source_system", "record_id")


def full_refresh_structured_loans(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild both loan tables from all deliveries, including late ones, and add audit columns.

    `source_batch_date` preserves the date on which each loan was last reported. The tables also
    keep `source_ingestion_ts`, so later runs can still tell which loan determines an account's
    owner.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)

    def rebuild_table(system: LoanSystem) -> DataFrame:
        loans = feeds.current(system).withColumnsRenamed(SOURCE_AUDIT_COLUMNS)
        warehouse.table(system.table).replace(
            with_audit_columns(loans, run_time, run_date)
        )
        return warehouse.read(system.table)

    tables = run_concurrently(
        spark, [partial(rebuild_table, system) for system in LOAN_SYSTEMS]
    )
    return union_all(tables).drop("record_id", "source_ingestion_ts")


def backfill_system(
    warehouse: Warehouse, feeds: Feeds, system: LoanSystem
) -> DataFrame:
    """Run a system's incremental load, then upsert the deliveries dropped by the watermark.

    An older record never overwrites a newer one, so the backfill is idempotent. Returns the
    applied records, each with its `action` and the prior version in `replaced`.
    """
    table = warehouse.table(system.table)
    feed = feeds.rows(system)
    load_system_incrementally(warehouse, feeds, system, latest_per_key)
    flagged_rows = flag_delivery_rows(
        feed, get_deliveries_past_watermark(feed), "accepted"
    )
    late_rows = materialize(flagged_rows.where("NOT accepted").drop("accepted"))
    action = F.when(F.isnull("replaced"), "insert").otherwise("update")
    return upsert_newer_records(table, late_rows, [system.key]).withColumn(
        "action", action
    )


def backfill_late_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill facilities left stale or missing by dropped deliveries, and return the changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    return backfill_system(warehouse, feeds, FACILITIES).select(
        F.col("loan_id").alias("facility_id"),
        "action",
        F.col("replaced.record_id").alias("old_record_id"),
        F.col("replaced.utilized_amount").alias("old_utilized_amount"),
        "record_id",
        "batch_date",
        F.col("loan_amount").alias("credit_limit"),
        "utilized_amount",
    )


def backfill_late_term_loans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill term loans left stale or missing by dropped deliveries, and return the changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    return backfill_system(warehouse, feeds, TERM_LOANS).select(
        "loan_id",
        "action",
        F.col("replaced.record_id").alias("old_record_id"),
        F.col("replaced.loan_amount").alias("old_loan_amount"),
        "record_id",
        "batch_date",
        "loan_amount",
    )
