"""Timelines: temporal tables that hold a table's state for every day in a date range.

Each row is valid from `since` (inclusive) to `until` (exclusive), as in an SCD Type 2 table. An
unchanged row is stored once, so a timeline is the size of the table plus its changes.
"""

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup, lookup_where
from loanloom.operators.latest import first_per_key
from loanloom.operators.skew import folded_by_key
from loanloom.sources.scratch import materialize

# Sentinel dates for open-ended intervals, before and after any run date.
ALWAYS, FOREVER = dt.date(1900, 1, 1), dt.date.max


def _with_until_from_next_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_since = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return df.withColumn("until", F.coalesce(next_since, F.lit(FOREVER)))


def to_static_timeline(df: DataFrame) -> DataFrame:
    """Convert a static table to a timeline in which every row is always valid."""
    return df.withColumns({"since": F.lit(ALWAYS), "until": F.lit(FOREVER)})


def materialize_timeline(timeline: DataFrame) -> DataFrame:
    """Materialize a timeline with zstd, since a key's rows are similar and compress well."""
    return materialize(timeline, compression="zstd")


def with_end_dates(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Add `until`: the earliest `since` among rows of the same key that rank higher in `order`.

    A row is its key's top row from `since` to `until`, provided `until` is later. A row with a
    null `since` never supersedes another.
    """
    rank_window = Window.partitionBy(key).orderBy(*order, "since")
    superseded_on = F.min("since").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("until", F.coalesce(superseded_on, F.lit(FOREVER)))


def build_top_row_timeline(
    df: DataFrame, key: str, order: Sequence[Column]
) -> DataFrame:
    """Build a timeline of each key's top row by `order`, among the rows available on each day.

    `since` is a row's arrival date. The rows are shuffled once, and hot keys are first
    deduplicated to one row per day.
    """
    daily = folded_by_key(
        df, [key], lambda subset: first_per_key(subset, [key, "since"], order)
    )
    return with_end_dates(daily, key, order).where(F.col("since") < F.col("until"))


def overlay_timelines(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Union two timelines, ending a key's `earlier` rows when that key first appears in `later`.

    The earlier rows are materialized with their new end dates. The later rows are not copied.
    """
    cutover_dates = later.groupBy(key).agg(F.min("since").alias("_end"))
    truncated = lookup(earlier, cutover_dates, [key]).withColumn(
        "until", F.least("until", "_end")
    )
    valid = truncated.where(F.col("since") < F.col("until")).select(earlier.columns)
    return materialize_timeline(valid).unionByName(later, allowMissingColumns=True)


def merge_adjacent_intervals(timeline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a timeline to `columns`, merging adjacent intervals that have equal values.

    No shuffle is needed: a row is merged with the next row if that one ends on its start date. The
    result is correct for any row order, but the order from `with_end_dates` gives the fewest rows.
    """

    def merge_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            newer, older = batch[:-1], batch[1:]
            is_continuation = pc.equal(newer["since"], older["until"])
            for name in columns:
                both_null = pc.and_(newer[name].is_null(), older[name].is_null())
                is_equal = pc.coalesce(pc.equal(newer[name], older[name]), both_null)
                is_continuation = pc.and_(is_continuation, is_equal)
            is_boundary = ~is_continuation.to_numpy(zero_copy_only=False)
            oldest = batch.filter(np.append(is_boundary, True))
            until = batch["until"].filter(np.append(True, is_boundary))
            yield pa.record_batch([*oldest.columns[:-1], until], schema=batch.schema)

    projected = timeline.select(*columns, "since", "until")
    return projected.mapInArrow(merge_intervals, projected.schema)


def narrowed(timeline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a timeline to distinct rows of `columns`, ignoring changes in other columns."""
    counts = running_totals(
        merge_adjacent_intervals(timeline, columns), columns, {"copies": F.lit(1)}
    )
    return counts.where(F.col("copies") > 0).drop("copies")


def running_totals(
    timeline: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Return a timeline of each group's sums of non-null amounts, starting at its first row."""
    deltas = (
        F.sum(amount * F.col("sign")).alias(name) for name, amount in amounts.items()
    )
    daily = (
        to_changelog(timeline).groupBy(*keys, F.col("day").alias("since")).agg(*deltas)
    )
    changed = daily.where(" OR ".join(f"{name} != 0" for name in amounts))
    running_window = Window.partitionBy(*keys).orderBy("since")
    return _with_until_from_next_row(
        changed.withColumns({n: F.sum(n).over(running_window) for n in amounts}), keys
    )


def left_join(facts: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Left join two timelines. Once a key appears in `index`, it must remain present."""
    index = index.withColumnsRenamed({"since": "_since", "until": "_until"})
    # Pad each key with a row of nulls covering the days before its first row.
    padding = (
        index.groupBy(key)
        .agg(F.min("_since").alias("_until"))
        .where(F.col("_until") > ALWAYS)
    )
    start = F.greatest("since", "_since")
    end = F.least("until", "_until")
    joined = lookup_where(facts, index.unionByName(padding, True), key, start < end)
    return joined.withColumns({"since": start, "until": end}).drop("_since", "_until")


def to_changelog(timeline: DataFrame) -> DataFrame:
    """Emit each row with `sign` 1 on the `day` it becomes valid and -1 on the day it expires."""
    events = [
        F.struct(F.col(name).alias("day"), F.lit(sign).alias("sign"))
        for name, sign in (("since", 1), ("until", -1))
    ]
    changes = timeline.select("*", F.inline(F.array(*events))).drop("since", "until")
    return changes.where(F.col("day") < FOREVER)


def as_of(timeline: DataFrame, day: dt.date) -> DataFrame:
    """Return a snapshot of the rows that are valid on the given day."""
    return timeline.where((F.col("since") <= day) & (F.col("until") > day)).drop(
        "since", "until"
    )
