"""Skew-tolerant running totals and lags over groups of any size.

A window function sorts each group in one task, which fails when one account or id holds a third
of a table. This module splits large groups into consecutive slices. The window runs within each
slice, and a per-slice aggregate carries the totals and the last row across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import with_pushdown_barrier
from loanloom.operators.joins import broadcast_if_small
from loanloom.operators.skew import get_shuffle_partitions

MIN_SLICE_ROWS = 500

_SLICES_PER_TASK = 4


def _slice_large_groups(
    df: DataFrame, keys: list[str], order: Sequence[str], min_slice_rows: int
) -> DataFrame:
    """Add `_slice`, which increases with `order` in large groups and is null in small ones.

    Slice boundaries are sampled by row hash, so they follow the data distribution and are
    deterministic across task retries. Their number scales with the cluster's parallelism rather
    than with the table size.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    rows_per_slice = max(df.count() // num_slices, min_slice_rows)

    sort_key = F.struct(*order)
    slice_starts = df.where(
        F.pmod(F.xxhash64(*keys, *order), F.lit(rows_per_slice)) == 0
    )
    boundaries = slice_starts.groupBy(*keys).agg(
        F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    )
    sliced = df.join(
        broadcast_if_small(boundaries.where(F.size("_cuts") > 1)), keys, "left"
    )

    # Binary search for the number of boundaries at or before the row, one projection per bit.
    sliced = sliced.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range((2 * num_slices).bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        is_reached = F.get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(is_reached, candidate).otherwise(F.col("_slice"))
        )
    return sliced.withColumn("_slice", with_pushdown_barrier(F.col("_slice"))).drop(
        "_cuts"
    )


def with_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add running totals and lagged values within each group, in ascending `order`, nulls first.

    Each entry of `totals` adds the cumulative sum of a non-null expression, including the current
    row; summing 1 gives a row number. The struct `previous` holds the listed columns of the
    preceding row, and is null for a group's first row. Keys must not be null, and only exact
    duplicates may tie in `order`. The input is scanned several times, so materialize it first if
    it is expensive to compute.
    """
    keys, totals = list(keys), totals or {}
    sliced = _slice_large_groups(df, keys, order, min_slice_rows)
    lag_struct = F.struct(*(previous or order))

    slice_aggregates = (
        sliced.where(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            F.max_by(lag_struct, F.struct(*order)).alias("_last"),
            *(F.sum(amount).alias(name) for name, amount in totals.items()),
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = slice_aggregates.select(
        *keys,
        "_slice",
        F.lag("_last").over(slice_window).alias("previous"),
        *(F.sum(name).over(preceding_slices).alias(name) for name in totals),
    )

    row_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_slice = sliced.select(
        "*",
        F.lag(lag_struct).over(row_window).alias("_previous"),
        *(
            F.sum(amount).over(running_window).alias(f"_{name}")
            for name, amount in totals.items()
        ),
    )
    new_columns = [
        (F.col(f"_{name}") + F.coalesce(name, F.lit(0))).alias(name) for name in totals
    ]
    if previous:
        new_columns.append(F.coalesce("_previous", "previous").alias("previous"))
    joined = within_slice.join(broadcast_if_small(carryover), [*keys, "_slice"], "left")
    return joined.select(*df.columns, *new_columns)
