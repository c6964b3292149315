"""Standalone jobs that run the declared data quality tests for a single layer.

The jobs test the tables in `warehouse_dir`. If a structured table is missing, it is derived from
its feed as the load would build it. If a curated table is missing, the prior table is tested.

Each job stores and returns its results. If an error-level test fails, the results record a failed
quality gate and a warning is logged; with `blocking`, `GateBlocked` is raised.
"""

import datetime as dt
import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.operators.deliveries import (
    get_deliveries_past_watermark,
    filter_to_deliveries,
)
from loanloom.operators.joins import union_all
from loanloom.operators.merge import last_load_per_key
from loanloom.plans.feeds import CUSTOMERS, LOAN_SYSTEMS, Feeds, LoanSystem
from loanloom.plans.layout import (
    CURATED,
    SALES_VIEW,
    CuratedTables,
    open_warehouse_with_prior_tables,
    read_curated,
    get_curated_display_names,
    results_table,
)
from loanloom.plans.period import OPENING_DATE, RUN_DATE, get_scheduled_run_time
from loanloom.plans.sales.links import build_linked_sales
from loanloom.plans.suites import curated_suite, customer_rules, loan_rules, sales_rules
from loanloom.quality.evaluate import collect_failing_rows
from loanloom.quality.gate import enforce_gate, run_suite
from loanloom.quality.rules import Suite
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Table, Warehouse

_RULE_COLUMNS = ("test", "column_name", "severity")
_RESULT_COLUMNS = (*_RULE_COLUMNS, "failures", "status")

# The lookup key used to identify rows in each curated table.
_ROW_ID_COLUMNS = CuratedTables("loan_id", "loan_id", "account_id", "customer_id")


def _run_suite(
    tables: Mapping[str, DataFrame],
    suite: Suite,
    output_table: Table,
    run_date: dt.date,
    blocking: bool,
) -> DataFrame:
    enforce_gate(run_suite(tables, suite), output_table, run_date, blocking)
    return output_table.read().where(F.col("run_date") == run_date)


def dq_structured_loans(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    blocking: bool = False,
    exact_ids: bool = False,
) -> DataFrame:
    """Test the keys, formats and ranges of both systems' loans after watermark-based loading."""
    feeds = Feeds.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def read_or_build_loans(system: LoanSystem) -> DataFrame:
        if (existing := warehouse.table(system.table).read_if_exists()) is not None:
            return existing
        records = feeds.rows(system)
        accepted = filter_to_deliveries(records, get_deliveries_past_watermark(records))
        return materialize(last_load_per_key(accepted, [system.key]))

    suite = {
        system.code: loan_rules(system, run_date, exact_ids) for system in LOAN_SYSTEMS
    }
    loan_dfs = run_concurrently(
        spark, [partial(read_or_build_loans, system) for system in LOAN_SYSTEMS]
    )
    tables = dict(zip(suite, loan_dfs, strict=True))
    output_table = warehouse.table(results_table("structured_loans"))
    results = _run_suite(tables, suite, output_table, run_date, blocking)
    return results.select("model", *_RESULT_COLUMNS).drop("severity")


def dq_structured_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    blocking: bool = False,
) -> DataFrame:
    """Test the customer staging table. A missing industry or state is only a warning."""
    warehouse = Warehouse(spark, warehouse_dir)
    name = CUSTOMERS.table
    customers = warehouse.table(name).read_if_exists()
    if customers is None:
        customers = Feeds.open(spark, data_dir).newest_file(CUSTOMERS)
    output_table = warehouse.table(results_table("structured_customers"))
    results = _run_suite(
        {name: customers}, {name: customer_rules()}, output_table, run_date, blocking
    )
    return results.select(*_RESULT_COLUMNS, "gate_passed")


def dq_curated_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = OPENING_DATE,
    blocking: bool = False,
) -> DataFrame:
    """Test the four curated tables and their referential integrity."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    names = get_curated_display_names(warehouse)
    tables = dict(zip(names, read_curated(warehouse), strict=True))
    output_table = warehouse.table(results_table("curated_tables"))
    results = _run_suite(
        tables, curated_suite(run_date, names), output_table, run_date, blocking
    )
    return results.select("model", *_RESULT_COLUMNS)


def dq_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    blocking: bool = False,
) -> DataFrame:
    """Test the monthly view for orphaned loans and invalid totals before reports use it."""
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    view = build_linked_sales(read_curated(warehouse), get_scheduled_run_time(run_date))
    output_table = warehouse.table(results_table(SALES_VIEW))
    results = _run_suite(
        {SALES_VIEW: view},
        {SALES_VIEW: sales_rules()},
        output_table,
        run_date,
        blocking,
    )
    return results.select(*_RESULT_COLUMNS)


def dq_failing_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: dt.date = OPENING_DATE,
) -> DataFrame:
    """Store the full rows that fail each curated table test, for remediation.

    Returns the ids of each test's failing rows as `row_key`, with the row count per id.
    """
    warehouse = open_warehouse_with_prior_tables(spark, data_dir, warehouse_dir)
    tables = {name: warehouse.read(name) for name in CURATED}
    suite = curated_suite(run_date)
    output_names = {
        name: f"failing_rows/{posixpath.basename(name)}" for name in CURATED
    }
    warehouse.replace_all(
        {output_names[n]: collect_failing_rows(tables, n, suite[n]) for n in CURATED}
    )
    failing_keys = union_all(
        warehouse.read(output_names[name]).select(
            F.lit(name).alias("model"), *_RULE_COLUMNS, F.col(id_col).alias("row_key")
        )
        for name, id_col in zip(CURATED, _ROW_ID_COLUMNS, strict=True)
    )
    return failing_keys.groupBy(failing_keys.columns).agg(
        F.count("*").alias("row_count")
    )
