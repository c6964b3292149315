"""Streaming upsert jobs. Late and duplicate rows never overwrite newer ones.

Batches are appended, and each job finishes by compacting its table to one row per key. A job that
runs every few minutes can skip this with `compact=False`; its table must then be read through
`UpsertTable`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import union_all
from loanloom.operators.latest import first_per_key, latest_per_key
from loanloom.operators.upserts import UpsertTable
from loanloom.plans.curated.accounts import owner_priority_order
from loanloom.plans.feeds import CUSTOMERS, FACILITIES, LOAN_SYSTEMS
from loanloom.plans.sales.monthly import format_sales_report
from loanloom.plans.sales.refresh import INPUT_COLUMNS, TOTALS, refresh_sales
from loanloom.sources.raw import MAX_FILES_PER_BATCH
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.runner import process_available_batches, stream_feeds

STREAMED_FACILITIES = "structured/streamed_facilities"
STREAMED_ACCOUNTS = "curated/streamed_account"

# Maps each flag column to its source system. A flag is true if the account ever appeared there.
_SYSTEM_FLAGS = {
    f"in_system_{system.code.lower()}": system.code for system in LOAN_SYSTEMS
}


def facility_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table holding the latest record for each streamed facility."""
    deduplicate = partial(latest_per_key, keys=[FACILITIES.key])
    return UpsertTable(warehouse.table(STREAMED_FACILITIES), deduplicate)


def account_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table holding each streamed account's latest owner and system flags."""

    def merge_account_records(df: DataFrame) -> DataFrame:
        # Keep one row per account and flag combination so the window stays small for skewed keys.
        deduped_df = first_per_key(
            df, ["account_id", *_SYSTEM_FLAGS], owner_priority_order()
        )
        account_window = Window.partitionBy("account_id")
        flags = {flag: F.bool_or(flag).over(account_window) for flag in _SYSTEM_FLAGS}
        return first_per_key(
            deduped_df.withColumns(flags), ["account_id"], owner_priority_order()
        )

    return UpsertTable(warehouse.table(STREAMED_ACCOUNTS), merge_account_records)


def _upsert_stream(
    stream_df: DataFrame, target: UpsertTable, compact: bool
) -> DataFrame:
    process_available_batches(
        stream_df, target.table, lambda batch_df, _: target.upsert(batch_df)
    )
    if compact:
        target.compact()
    return target.read()


def stream_facility_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    compact: bool = True,
) -> DataFrame:
    """Upsert the facility stream into a structured table, keeping each facility's latest record."""
    target = facility_table(Warehouse(spark, warehouse_dir))
    stream_df = stream_feeds(spark, data_dir, files_per_batch).rows(FACILITIES)
    latest_df = _upsert_stream(stream_df, target, compact)
    return latest_df.drop("source_system", "interest_rate", "term_months", "record_id")


def stream_account_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    compact: bool = True,
) -> DataFrame:
    """Upsert each account's latest owner and source system flags from both loan streams."""
    target = account_table(Warehouse(spark, warehouse_dir))
    flags = {
        flag: F.col("source_system") == code for flag, code in _SYSTEM_FLAGS.items()
    }
    stream_df = (
        stream_feeds(spark, data_dir, files_per_batch)
        .loan_rows()
        .where(F.col("account_id").isNotNull())
        .withColumns(flags)
        .select("account_id", "customer_id", "batch_date", "ingestion_ts", *flags)
    )
    return _upsert_stream(stream_df, target, compact)


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly loan sales from the loan and customer streams.

    Each batch retracts the previous contributions of corrected loans and relocated customers.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = stream_feeds(spark, data_dir, files_per_batch)
    is_loan = F.col("source_system").isNotNull()
    process_available_batches(
        union_all([feeds.loan_rows(), feeds.rows(CUSTOMERS)], pad=True).select(
            *INPUT_COLUMNS
        ),
        warehouse.table(TOTALS),
        lambda batch_df, _: refresh_sales(
            warehouse, batch_df.where(is_loan), batch_df.where(~is_loan)
        ),
    )
    return format_sales_report(warehouse.read(TOTALS))
