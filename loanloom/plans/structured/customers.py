"""Tables that every run fully overwrites: customer demographics and reference code lists."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.plans.layout import REFERENCE_TABLES
from loanloom.sources.warehouse import Warehouse


def load_customer_demographics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trim: bool = True,
) -> DataFrame:
    """Overwrite the customer staging table from the latest file, using canonical column names.

    The latest file is chosen by business date, so a late-arriving older file is ignored. Duplicate
    and missing customer ids are kept for the data quality tests to detect. If `trim` is false,
    whitespace padding is kept too.
    """
    source = replace(CUSTOMERS, mapping=replace(CUSTOMERS.mapping, trim=trim))
    table = Warehouse(spark, warehouse_dir).table(source.table)
    table.replace(Feeds.open(spark, data_dir).newest_file(source))
    return table.read().drop("batch_date", "record_id")


def load_code_lists(warehouse: Warehouse, feeds: Feeds) -> None:
    """Overwrite the country and state reference tables."""
    warehouse.replace_all(
        {target: feeds.table(name) for name, target in REFERENCE_TABLES.items()}
    )


def load_reference_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the country and state code lists to the structured layer, and return their union."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_code_lists(warehouse, Feeds.open(spark, data_dir))
    countries, states = (
        warehouse.read(target).select(F.lit(name).alias("table_name"), "*")
        for name, target in REFERENCE_TABLES.items()
    )
    return countries.unionByName(states, allowMissingColumns=True)
