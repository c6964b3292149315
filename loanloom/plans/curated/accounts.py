"""The account master, which maps each account to its owner."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.latest import first_per_key
from loanloom.operators.loads import insert_new_keys, merge_into
from loanloom.plans.feeds import Feeds
from loanloom.plans.layout import CURATED, open_warehouse_with_prior_tables


def owner_priority_order() -> list[Column]:
    """Return the sort order in which an account's first row determines its owner.

    Rows from the same delivery are equally recent, so the smallest customer id breaks ties.
    """
    return [
        F.desc("batch_date"),
        F.desc("ingestion_ts"),
        F.asc_nulls_last("customer_id"),
    ]


def account_owners(loans: DataFrame, per_day: bool = False) -> DataFrame:
    """Return each account with the customer from its latest row, overall or per batch date.

    Rows with a null account id are treated as one group.
    """
    return first_per_key(
        loans.select("account_id", "customer_id", "batch_date", "ingestion_ts"),
        ["account_id", "batch_date"] if per_day else ["account_id"],
        owner_priority_order(),
    )


def merge_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each account's latest owner across both loan systems into the account master."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CURATED.account)
    owners = account_owners(feeds.current_loans())
    merge_into(table, owners, ["account_id"], check_keys=False)
    return table.read()


def insert_new_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new accounts into the account master, leaving existing rows unchanged."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    feeds = Feeds.open(spark, data_dir, warehouse)
    table = warehouse.table(CURATED.account)
    insert_new_keys(table, account_owners(feeds.current_loans()), ["account_id"])
    return table.read()
