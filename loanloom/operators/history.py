"""Derive SCD Type 2 histories and change records from daily snapshots.

All inputs have at most one row per key and `batch_date`. Each key's window partition is therefore
bounded by the number of calendar days, regardless of how often the key was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.operators.joins import broadcast_if_small


class InconsistentHistory(ValueError):
    """An SCD Type 2 history has gaps or overlaps, or not exactly one current version per key."""


def daily_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by ascending `batch_date`."""
    return Window.partitionBy(*keys).orderBy("batch_date")


def build_scd2_history(
    snapshots: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's `tracked_cols` did not change.

    `version` starts at 1. `valid_to` is the next version's `valid_from`, or null if `is_current`.
    Comparisons are null-safe, and a day with no row for the key does not close its version.
    """
    values = F.struct(*tracked_cols)
    is_unchanged = values.eqNullSafe(F.lag(values).over(daily_window(*keys)))
    version_starts = snapshots.withColumn("_unchanged", is_unchanged).where(
        ~F.col("_unchanged")
    )
    valid_to = F.lead("batch_date").over(daily_window(*keys))
    return version_starts.select(
        *keys,
        F.row_number().over(daily_window(*keys)).alias("version"),
        *tracked_cols,
        F.col("batch_date").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def find_inconsistent_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the SCD Type 2 versions that have a `problem`: gap, overlap or current_flag."""
    next_start = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    problem = (
        F.when(next_start.isNotNull() & (end.isNull() | (end > next_start)), "overlap")
        .when(start == next_start, "overlap")
        .when(~end.eqNullSafe(next_start), "gap")
        .when(~F.col("is_current").eqNullSafe(next_start.isNull()), "current_flag")
    )
    return history.withColumn("problem", problem).where(F.col("problem").isNotNull())


def require_consistent_history(history: DataFrame, keys: Sequence[str]) -> None:
    """Raise `InconsistentHistory` if any version in an SCD Type 2 history is inconsistent."""
    example = find_inconsistent_versions(history, keys).first()
    if example is not None:
        raise InconsistentHistory(
            f"the history is broken, for example at {example.asDict()}"
        )


def diff_snapshots(
    snapshots: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes between the full snapshots of successive `days`.

    `days` has one row per snapshot, including empty snapshots. Deletes carry the previous values,
    and updates list their `changed_columns`.
    """
    calendar = days.select(
        "batch_date",
        F.lag("batch_date").over(daily_window()).alias("_day_before"),
        F.lead("batch_date").over(daily_window()).alias("_day_after"),
    )
    windowed_df = snapshots.select(
        "*",
        F.lag(F.struct("batch_date", *tracked_cols))
        .over(daily_window(*keys))
        .alias("_old"),
        F.lead("batch_date").over(daily_window(*keys)).alias("_next_listed"),
    ).join(broadcast_if_small(calendar), "batch_date")

    def build_change(
        date_col: str, change_type: str, columns: Column | None = None
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("batch_date"),
            F.lit(change_type).alias("change_type"),
            F.lit(columns).cast("string").alias("changed_columns"),
        )

    previous = F.col("_old")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(previous[name]), name)
            for name in tracked_cols
        ),
    )
    is_insert = previous.isNull() | (previous["batch_date"] != F.col("_day_before"))
    upsert_event = F.when(is_insert, build_change("batch_date", "insert")).when(
        changed_columns != "", build_change("batch_date", "update", changed_columns)
    )
    is_deleted_next = ~F.col("_day_after").eqNullSafe(F.col("_next_listed"))
    delete_event = F.when(is_deleted_next, build_change("_day_after", "delete"))
    changes = windowed_df.select(
        *keys, *tracked_cols, F.inline(F.array(upsert_event, delete_event))
    )
    return changes.where(F.col("change_type").isNotNull()).select(
        "batch_date", *keys, "change_type", *tracked_cols, "changed_columns"
    )
