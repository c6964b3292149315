"""The customer master: customers enriched with state and country names."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.deliveries import flag_delivery_rows, get_latest_delivery
from loanloom.operators.latest import latest_per_key
from loanloom.operators.loads import insert_new_keys, merge_into
from loanloom.operators.mapping import with_audit_columns
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.layout import (
    REFERENCE_TABLES,
    CURATED,
    open_warehouse_with_prior_tables,
)
from loanloom.plans.period import RUN_TIME
from loanloom.sources.warehouse import Warehouse

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_industry",
    "customer_state_cd",
    "customer_state_name",
    "customer_country_cd",
    "customer_country_name",
    "ingestion_ts",
)


def with_place_names(
    customers: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Add each customer's state and country names, or null where a code has no match.

    State codes are not unique across countries, so the state join key includes the country code.
    Spark broadcasts the reference tables automatically, based on their file size.
    """
    state_names = states.select(
        F.col("country_cd").alias("customer_country_cd"),
        F.col("state_cd").alias("customer_state_cd"),
        F.col("state_name").alias("customer_state_name"),
    )
    country_names = countries.select(
        F.col("country_cd").alias("customer_country_cd"),
        F.col("country_name").alias("customer_country_name"),
    )
    with_states = customers.join(
        state_names, ["customer_country_cd", "customer_state_cd"], "left"
    )
    return with_states.join(country_names, "customer_country_cd", "left")


def build_curated_customers(
    customers: DataFrame, countries: DataFrame, states: DataFrame, run_time: dt.datetime
) -> DataFrame:
    """Map structured customers to the customer master schema, timestamped with the run time."""
    return with_audit_columns(
        with_place_names(customers, countries, states), run_time
    ).select(*CUSTOMER_COLUMNS)


def merge_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the latest customer file, with place names, into the customer master.

    Rows are deduplicated by customer id, keeping the last. Rows with a null id are all inserted.
    """
    feeds = Feeds.open(spark, data_dir)
    latest_file = feeds.newest_file(CUSTOMERS)
    null_id_rows = latest_file.where(F.isnull("customer_id"))
    records = latest_per_key(latest_file, ["customer_id"]).unionByName(null_id_rows)
    source = build_curated_customers(
        records, *map(feeds.table, REFERENCE_TABLES), run_time
    )
    table = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir).table(
        CURATED.customer
    )
    merge_into(table, source, ["customer_id"], check_keys=False)
    return table.read()


def insert_new_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Insert the latest file's new customers into the master, leaving existing rows unchanged."""
    feeds = Feeds.open(spark, data_dir)
    latest_file = feeds.newest_file(CUSTOMERS)
    source = build_curated_customers(
        latest_file, *map(feeds.table, REFERENCE_TABLES), run_time
    )
    table = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir).table(
        CURATED.customer
    )
    insert_new_keys(table, source, ["customer_id"])
    return table.read()


def latest_customer_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer master from all retained files, using each customer's latest record.

    Customers absent from the latest file are kept, with `in_newest_file` set to false.
    """
    feeds = Feeds.open(spark, data_dir)
    latest_delivery = get_latest_delivery(feeds.raw(CUSTOMERS))
    records = flag_delivery_rows(
        feeds.current(CUSTOMERS), latest_delivery, "in_newest_file"
    )
    enriched = with_place_names(records, *map(feeds.table, REFERENCE_TABLES))
    table = Warehouse(spark, warehouse_dir).table(CURATED.customer)
    table.replace(enriched.select(*CUSTOMER_COLUMNS, "in_newest_file"))
    return table.read()
