"""Config-driven onboarding of an additional loan system."""

import json
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.latest import latest_per_key
from loanloom.operators.mapping import ColumnMapping, apply_mapping
from loanloom.sources.raw import read_table
from loanloom.sources.schemas import STRUCTURED_LOAN
from loanloom.sources.warehouse import Warehouse

LEASE_FEED = "lease_feed"
LEASES = "structured/leases"

_LEASE_MAPPING = "lease_mapping.json"


def read_mapping(mapping_file: str | None = None) -> ColumnMapping:
    """Read a JSON mapping to the canonical loan schema, defaulting to the bundled lease mapping."""
    path = (
        Path(mapping_file)
        if mapping_file
        else resources.files(__package__) / _LEASE_MAPPING
    )
    return ColumnMapping(STRUCTURED_LOAN, **json.loads(path.read_text()))


def map_latest_loans(feed: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Apply `mapping` and return the latest record for each loan, with a `failed_fields` count."""
    return latest_per_key(
        apply_mapping(feed, mapping, failures="failed_fields"), ["loan_id"]
    )


def onboard_lease_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mapping_file: str | None = None,
) -> DataFrame:
    """Load the string-typed lease feed into the canonical loan schema using a JSON mapping.

    `mapping_file` holds a `ColumnMapping` configuration and defaults to `lease_mapping.json`. A
    value that cannot be cast to its column's type becomes null and is counted in `failed_fields`.
    """
    table = Warehouse(spark, warehouse_dir).table(LEASES)
    table.replace(
        map_latest_loans(
            read_table(spark, data_dir, LEASE_FEED), read_mapping(mapping_file)
        )
    )
    return table.read().drop("record_id")
