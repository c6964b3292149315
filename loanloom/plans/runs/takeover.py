"""Migrate the inherited curated tables so that they pass the quality gates.

No constraints were enforced on these tables, and a single invalid row would block every run. Each
row that would fail an error-level test is therefore quarantined with the reason, along with any
rows that depend on it.
"""

import datetime as dt
import posixpath
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup
from loanloom.plans.layout import CURATED, CuratedTables
from loanloom.plans.suites import curated_suite, reportable_customer_rules
from loanloom.quality.rules import Rule
from loanloom.quality.screening import (
    IS_VALID,
    mark_invalid,
    mark_duplicates,
    with_broken_rules,
)
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Warehouse

QUARANTINE_TABLES = CuratedTables(
    *(f"quarantine/inherited_{posixpath.basename(name)}" for name in CURATED)
)


def _mark_invalid_and_duplicate_rows(
    rows: DataFrame,
    rules: Sequence[Rule],
    key: str,
    post_transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Mark rule violations and duplicates, leaving only each key's last ingested valid row unmarked."""
    newest_first = [F.desc(name) for name in ("ingestion_ts", *rows.columns)]
    return mark_duplicates(
        with_broken_rules(rows, rules), [key], newest_first, post_transform
    )


def _select_valid_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.where(IS_VALID).select(key)


def _mark_orphans(
    rows: DataFrame, keys: DataFrame, problem: str, join: Callable = lookup
) -> DataFrame:
    """Mark valid rows as invalid if their join key is missing from `keys`, which must be unique."""
    (join_key,) = keys.columns
    joined_df = join(rows, keys.withColumn("_found", F.lit(True)), [join_key], "left")
    return mark_invalid(joined_df, F.isnull("_found"), f"{join_key}:{problem}").select(
        rows.columns
    )


def migrate_curated_tables(
    warehouse: Warehouse, tables: CuratedTables[DataFrame], as_of: dt.date
) -> None:
    """Write the tables' valid rows to the curated layer, and quarantine all other rows."""
    rules = CuratedTables(*curated_suite(as_of).values())
    materialize_zstd = partial(materialize, compression="zstd")
    customers = materialize_zstd(
        _mark_invalid_and_duplicate_rows(
            tables.customer, reportable_customer_rules(), "customer_id"
        )
    )
    accounts = _mark_invalid_and_duplicate_rows(
        tables.account, rules.account, "account_id"
    )
    accounts = materialize_zstd(
        _mark_orphans(accounts, _select_valid_keys(customers, "customer_id"), "unknown")
    )
    links = with_broken_rules(tables.account_loan, rules.account_loan)
    links = materialize_zstd(
        _mark_orphans(links, _select_valid_keys(accounts, "account_id"), "unknown")
    )

    # Deduplication partitions loans evenly by id, so a plain join won't skew and may reuse that shuffle.
    linked_loan_ids = _select_valid_keys(links, "loan_id").distinct()
    mark_unlinked = partial(
        _mark_orphans, keys=linked_loan_ids, problem="unlinked", join=DataFrame.join
    )
    loans = materialize_zstd(
        _mark_invalid_and_duplicate_rows(
            tables.loan, rules.loan, "loan_id", mark_unlinked
        )
    )
    links = materialize_zstd(
        _mark_orphans(links, _select_valid_keys(loans, "loan_id"), "unknown")
    )
    validated_tables = CuratedTables(loans, links, accounts, customers)

    output_tables = {}
    for table_name, quarantine_name, df in zip(
        CURATED, QUARANTINE_TABLES, validated_tables, strict=True
    ):
        output_tables[table_name] = df.where(IS_VALID).drop("broken_rules")
        output_tables[quarantine_name] = df.where(f"NOT {IS_VALID}")
    warehouse.replace_all(output_tables)
