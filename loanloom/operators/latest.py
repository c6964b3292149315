"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.operators.skew import folded_by_key

# Sort columns that determine which of two records with the same key is newer.
RECORD_ORDER = ("batch_date", "ingestion_ts", "record_id")

# Columns that preserve a row's original audit values after a run overwrites them.
SOURCE_AUDIT_COLUMNS = {
    "batch_date": "source_batch_date",
    "ingestion_ts": "source_ingestion_ts",
}


def restore_source_timestamps(rows: DataFrame) -> DataFrame:
    """Restore each row's original `batch_date` and `ingestion_ts`, which determine its recency."""
    audit_columns = {
        name: source
        for name, source in SOURCE_AUDIT_COLUMNS.items()
        if source in rows.columns
    }
    return rows.withColumns(
        {name: F.coalesce(source, name) for name, source in audit_columns.items()}
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark applies the limit in every map task before the shuffle (`WindowGroupLimit`), so each task
    shuffles at most `n` rows per key, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key. Null keys are grouped like any other value."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Return the latest row for each key by the `order` columns, dropping rows with a null key."""
    return first_per_key(
        rows.where(all_not_null(*keys)), keys, [F.desc(name) for name in order]
    )


def latest_per_period(
    rows: DataFrame, keys: Sequence[str], period_cols: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Return the latest record per key and period, partitioned by key for downstream windows."""
    keyed = rows.where(all_not_null(*keys))
    return folded_by_key(
        keyed, keys, lambda df: latest_per_key(df, [*keys, *period_cols])
    )
