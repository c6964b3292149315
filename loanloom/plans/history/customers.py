"""Customer history, using the source system's column names."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.deliveries import (
    get_last_delivery_per_day,
    filter_to_deliveries,
)
from loanloom.operators.history import (
    require_consistent_history,
    diff_snapshots,
    build_scd2_history,
)
from loanloom.operators.joins import broadcast_if_small
from loanloom.operators.latest import latest_per_period
from loanloom.plans.feeds import CUSTOMERS, Feeds
from loanloom.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "history/customers"

_KEY = ("cust_code",)
_TRACKED_COLUMNS = ("company_name", "sector", "nation", "st")


def _read_trimmed_customers(feeds: Feeds) -> DataFrame:
    rows = feeds.rows(CUSTOMERS)
    return rows.toDF(*map(CUSTOMERS.mapping.source_name, rows.columns))


def scd2_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name, sector, country and state.

    Files are ordered by batch date, regardless of arrival time. The table is published only if its
    versions have no gaps or overlaps and each customer has one current version.
    """
    snapshots = latest_per_period(
        _read_trimmed_customers(Feeds.open(spark, data_dir)), _KEY
    )
    table = Warehouse(spark, warehouse_dir).table(CUSTOMER_HISTORY)
    table.replace(
        build_scd2_history(snapshots, _KEY, _TRACKED_COLUMNS),
        audit=lambda staged: require_consistent_history(staged, _KEY),
    )
    return table.read()


def customer_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive full customer snapshots into a CDC feed of inserts, updates and deletes."""
    rows = _read_trimmed_customers(Feeds.open(spark, data_dir))
    deliveries = broadcast_if_small(get_last_delivery_per_day(rows))
    snapshots = latest_per_period(filter_to_deliveries(rows, deliveries), _KEY)
    return diff_snapshots(snapshots, deliveries, _KEY, _TRACKED_COLUMNS)
