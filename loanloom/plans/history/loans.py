"""Loan history: daily facility snapshots and changes to fixed loan terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.money import total
from loanloom.operators.latest import RECORD_ORDER
from loanloom.operators.loads import load_snapshots
from loanloom.operators.sequences import with_running_totals_and_lags
from loanloom.plans.feeds import FACILITIES, TERM_LOANS, Feeds
from loanloom.plans.suites import FIXED_TERMS
from loanloom.sources.warehouse import Warehouse

FACILITY_SNAPSHOTS = "history/facility_snapshots"


def snapshot_history_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each day's facility delivery as a snapshot, and summarize the stored snapshots.

    A redelivery overwrites its batch date, a late delivery backfills its own, and a withdrawn one
    is replaced by that date's latest remaining delivery, if any. The table is partitioned by batch
    date, so files for other dates are not rewritten.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(FACILITY_SNAPSHOTS)
    if table.version() and feeds.withdrawn_days(FACILITIES):
        withdrawn = (
            table.read()
            .where(feeds.is_withdrawn(FACILITIES))
            .select("batch_date")
            .distinct()
        )
        if dates_to_drop := [row.batch_date for row in withdrawn.collect()]:
            table.drop_partitions("batch_date", dates_to_drop)
    load_snapshots(table, feeds.rows(FACILITIES))
    by_batch_date = table.read().groupBy("batch_date")
    return by_batch_date.agg(
        F.max("ingestion_ts").alias("ingestion_ts"),
        F.count("*").alias("row_count"),
        F.count_distinct("loan_id").alias("facilities"),
        total("loan_amount").alias("total_limit"),
        total("utilized_amount").alias("total_utilized"),
    )


def fixed_terms_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each term loan record that changes the origination date, amount, rate or term.

    These are fixed at origination, so each row is an amendment or an error. Changes to or from null
    are included. A duplicate of a record changes nothing, so it is never listed.
    """
    records = (
        Feeds.open(spark, data_dir)
        .rows(TERM_LOANS)
        .where(F.col("loan_id").isNotNull())
        .select("loan_id", *RECORD_ORDER, *FIXED_TERMS)
    )
    lagged = with_running_totals_and_lags(
        records, ["loan_id"], RECORD_ORDER, previous=FIXED_TERMS
    )
    terms = {"old": F.col("previous"), "new": F.struct(*FIXED_TERMS)}
    return lagged.where(terms["old"] != terms["new"]).select(
        "record_id",
        "loan_id",
        "batch_date",
        *(
            terms[prefix][name].alias(f"{prefix}_{name}")
            for name in FIXED_TERMS
            for prefix in terms
        ),
    )
