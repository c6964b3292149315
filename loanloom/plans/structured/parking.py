"""Park loans with late-arriving customers, so that they neither block the load nor get dropped.

Each run processes the batch dates with new deliveries and retries the parked records. The parked
table is committed last, together with the checkpoint, and every earlier step is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.operators.joins import lookup, anti_join
from loanloom.operators.latest import latest_per_key
from loanloom.operators.loads import upsert_newer_records
from loanloom.operators.upserts import UpsertTable
from loanloom.plans.feeds import CUSTOMERS, LOAN_KEY, SOURCES, Feeds
from loanloom.plans.progress import get_backlog
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

KNOWN_CUSTOMERS = "parking/known_customers"
PARKED_RECORDS = "parking/loan_records"
ADMITTED_LOANS = "structured/admitted_loans"

_RECORD_KEY = ["source_system", "record_id"]


class UnknownCustomerError(RuntimeError):
    """Raised when a published loan references a customer missing from every customer file."""


def _get_first_seen_dates(listings: DataFrame) -> DataFrame:
    return listings.groupBy("customer_id").agg(
        F.min("known_since").alias("known_since")
    )


def _update_known_customers(
    warehouse: Warehouse, customer_rows: DataFrame
) -> DataFrame:
    """Upsert customers from new files, and return all with their first-seen date, `known_since`."""
    known_customers = UpsertTable(
        warehouse.table(KNOWN_CUSTOMERS), _get_first_seen_dates
    )
    rows_with_id = customer_rows.where(all_not_null("customer_id"))
    known_customers.upsert(
        rows_with_id.select(
            "customer_id", F.to_date("ingestion_ts").alias("known_since")
        )
    )
    return known_customers.read()


def publish_or_park_loans(
    warehouse: Warehouse, pending_feeds: Feeds, full_refresh: bool = False, **notes
) -> None:
    """Publish the new and parked records whose customer is known, and park the rest.

    With `full_refresh`, previously published and parked loan records are discarded.
    """
    loan_table = warehouse.table(ADMITTED_LOANS)
    parked_table = warehouse.table(PARKED_RECORDS)
    customers = _update_known_customers(warehouse, pending_feeds.rows(CUSTOMERS))
    records = pending_feeds.loan_rows().where(all_not_null("loan_id"))
    if parked_table.version() and not full_refresh:
        records = records.unionByName(parked_table.read().select(records.columns))
    release_dates = customers.withColumnRenamed("known_since", "released_date")
    joined = materialize(lookup(records, release_dates, ["customer_id"]))

    matched = joined.where(all_not_null("released_date")).select(records.columns)
    if loan_table.version() and not full_refresh:
        upsert_newer_records(loan_table, matched, LOAN_KEY)
    else:
        loan_table.replace(latest_per_key(matched, LOAN_KEY))
    if orphan := anti_join(loan_table.read(), customers, ["customer_id"]).first():
        raise UnknownCustomerError(
            f"for example {orphan.customer_id} on {orphan.loan_id}"
        )

    # A record whose customer arrived later on the same day is treated as never having been parked.
    with_parked_date = joined.withColumn("parked_date", F.to_date("ingestion_ts"))
    was_parked = F.isnull("released_date") | (
        F.col("released_date") > F.col("parked_date")
    )
    parked_table.replace(with_parked_date.where(was_parked).distinct(), **notes)


def park_loans_awaiting_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish loan records once their customer is known, and return those that have been parked.

    A customer is known from the date on which a file containing its id first arrives.
    `released_date` is null while a record is still parked, and `is_current` indicates whether the
    record is in the loan table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    parked_table = warehouse.table(PARKED_RECORDS)
    backlog = get_backlog(parked_table, feeds, SOURCES)
    if backlog or not parked_table.version():
        publish_or_park_loans(
            warehouse, backlog.of(feeds), backlog.anew, **backlog.notes
        )

    current_keys = warehouse.read(ADMITTED_LOANS).select(
        *_RECORD_KEY, F.lit(True).alias("is_current")
    )
    output_columns = [
        *_RECORD_KEY,
        "loan_id",
        "customer_id",
        "parked_date",
        "released_date",
    ]
    return (
        parked_table.read()
        .select(output_columns)
        .join(current_keys, _RECORD_KEY, "left")
        .fillna(False, ["is_current"])
    )
