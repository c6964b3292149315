"""Helpers for building and checking small test corpora. All texts here are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.plain_sql import get_job_sql
from loanloom.sources.literal import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words ",
    "It's 3.14, isn't it?  \n\n'Tis\u00a0so.\u2003 \x85 End\x1c ",
    "ÄÖÜ straße 東京タワー \U0001f642\U0001f9ea e\u0301 ▁marker \x00nul",
    "before<|endoftext|> after <|endoftext|>.",
    "12345 67890 !!!",
    "a" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of pseudo-random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=5)) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with at most three partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns, each holding its own name, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode a binary value into its little-endian uint32 token ids."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_agrees_with_sql(
    spark: SparkSession, query: Callable, data_dir: str, table: str
) -> None:
    """Assert that the query's columns, types and rows match its reference SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        expected = pa.table(connection.sql(get_job_sql(query)))
    actual = query(spark, data_dir).toArrow()
    sort_keys = [(name, "ascending") for name in expected.schema.names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
