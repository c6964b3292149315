"""Test helpers for building small input datasets and comparing results. All rows are synthetic."""

import datetime as dt
import io
import itertools
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.schemas import INPUT_TABLES
from loanloom.sources.warehouse import Warehouse

_record_ids = itertools.count(1)


def day(number: int) -> dt.date:
    """Return the date for a 1-based day of the year 2025."""
    return dt.date(2024, 12, 31) + dt.timedelta(days=number)


def evening(number: int, minute: int = 0) -> dt.datetime:
    """Return a timestamp before the feed deadline on the given day of 2025."""
    return dt.datetime.combine(day(number), dt.time(21, minute))


def _with_ingestion_metadata(on: int, row: dict) -> dict:
    metadata = {
        "record_id": next(_record_ids),
        "batch_date": day(on),
        "ingestion_ts": evening(on),
    }
    return metadata | row


def term_loan(number: int, on: int = 1, **changes) -> dict:
    """Build a valid term loan feed row with loan, account and customer IDs derived from `number`."""
    row = {
        "loan_id": f"L-A-{number:04d}",
        "account_id": f"ACC-{number:03d}",
        "customer_id": f"CUST-{number:03d}",
        "origination_date": dt.date(2024, 3, 15),
        "loan_product": "TERM_LOAN",
        "loan_amount": Decimal(1000),
        "interest_rate": Decimal("0.1"),
        "term_months": 24,
    }
    return _with_ingestion_metadata(on, row | changes)


def facility_row(number: int, on: int = 1, **changes) -> dict:
    """Build a valid facility feed row with facility, account and customer IDs derived from `number`."""
    row = {
        "facility_id": f"F-B-{number:04d}",
        "acct_id": f"ACC-{number:03d}",
        "customer_id": f"CUST-{number:03d}",
        "open_date": dt.date(2024, 3, 20),
        "product_type": "REVOLVER",
        "credit_limit": Decimal(500),
        "utilized_amount": Decimal(200),
    }
    return _with_ingestion_metadata(on, row | changes)


def customer(number: int, on: int = 1, **changes) -> dict:
    """Build a valid customer feed row."""
    row = {
        "cust_code": f"CUST-{number:03d}",
        "company_name": f"Company {number}",
        "sector": "Farming",
        "nation": "US",
        "st": "AA",
    }
    return _with_ingestion_metadata(on, row | changes)


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Sequence[dict]
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the rows using the input table's schema."""
    schema = INPUT_TABLES[table_name]
    return create_local_dataframe(
        spark, [list(map(row.get, schema.names)) for row in rows], schema
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current version (commit count) of each table."""
    return {table.name: table.version() for table in warehouse.tables()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After the DataFrame is collected, this is the final AQE plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding the row count to the accumulator on every evaluation."""

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query over the input tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result, comparing doubles with a tolerance."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.schema.names) - set(exact_columns):
        assert actual[name].is_null() == expected[name].is_null()
        np.testing.assert_allclose(
            actual[name].drop_null(), expected[name].drop_null(), rtol=1e-9
        )
