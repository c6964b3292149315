"""Shared warehouse table names, and helpers for opening and reading a warehouse."""

from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.feeds import SOURCES
from loanloom.sources.raw import has_table, read_table
from loanloom.sources.warehouse import Warehouse

T = TypeVar("T")


class CuratedTables(NamedTuple, Generic[T]):
    """One value, such as a name or a DataFrame, for each of the four curated tables."""

    loan: T
    account_loan: T
    account: T
    customer: T


REFERENCE_TABLES = {
    "country_ref": "structured/country_ref",
    "country_state_ref": "structured/country_state_ref",
}
CURATED = CuratedTables(
    "curated/loan", "curated/account_loan", "curated/account", "curated/customer"
)
SALES_VIEW = "monthly_loan_sales"
PUBLISHED_SALES = f"views/{SALES_VIEW}"
LAYERS = {
    "structured_layer": (
        *(source.table for source in SOURCES),
        *REFERENCE_TABLES.values(),
    ),
    "curated_layer": CURATED,
    "view_layer": (PUBLISHED_SALES,),
}

# Input tables that hold the snapshot of the curated layer at migration.
PRIOR_TABLES = CuratedTables(
    "prior_loan", "prior_account_loan", "prior_account", "prior_customer"
)


def results_table(subject: str) -> str:
    """Return the name of the test results table for a layer or table."""
    return f"test_results/{subject}"


def open_warehouse_with_prior_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open a warehouse whose unwritten curated tables default to the prior tables in `data_dir`."""
    prior_names = dict(zip(CURATED, PRIOR_TABLES, strict=True))

    def read_prior_table(name: str) -> DataFrame | None:
        if name in prior_names and has_table(spark, data_dir, prior_names[name]):
            return read_table(spark, data_dir, prior_names[name])
        return None

    return Warehouse(spark, warehouse_dir, read_prior_table)


def read_curated(warehouse: Warehouse) -> CuratedTables[DataFrame]:
    """Read the current version of the four curated tables."""
    return CuratedTables(*map(warehouse.read, CURATED))


def get_curated_display_names(warehouse: Warehouse) -> CuratedTables[str]:
    """Return each curated table's name for reports, or its prior table's if not yet written."""
    name_pairs = zip(CURATED, PRIOR_TABLES, strict=True)
    return CuratedTables(
        *(
            name if warehouse.table(name).version() else prior
            for name, prior in name_pairs
        )
    )


def register_tables(warehouse: Warehouse) -> None:
    """Register every written table as a SQL view, e.g. `curated/loan` as `curated_loan`."""
    for table in warehouse.tables():
        warehouse.publish_view(
            table.name.replace("/", "_"), f"SELECT * FROM {table.publish()}"
        )
