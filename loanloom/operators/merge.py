"""Merge and upsert strategies, implemented as DataFrame transformations.

`target` is the table's current contents, or None before its first load. Null keys never match.
Full outer joins are avoided because Spark cannot split their skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import all_not_null
from loanloom.operators.joins import lookup, semi_join, anti_join
from loanloom.operators.latest import RECORD_ORDER, latest_per_key
from loanloom.operators.skew import has_hot_key


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which makes the result nondeterministic."""


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if a non-null key appears in more than one row."""
    counts = (
        source.where(all_not_null(*keys)).groupBy(*keys).agg(F.count("*").alias("rows"))
    )
    duplicate = counts.where(F.col("rows") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"the source repeats keys, for example {duplicate.asDict()}"
        )


def has_null_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any row has a null in a key column."""
    return not rows.where(~all_not_null(*keys)).isEmpty()


def last_load_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from each key's most recent load, by `ingestion_ts`.

    All rows tied for a key's latest `ingestion_ts` are kept, as are all rows with a null key.
    """
    keyed = rows.where(all_not_null(*keys))
    if has_hot_key(keyed, keys):
        # Any number of rows can tie for first rank, and a window would send them all to one task.
        last_loads = keyed.groupBy(*keys).agg(
            F.max("ingestion_ts").alias("ingestion_ts")
        )
        latest = lookup(keyed, last_loads, [*keys, "ingestion_ts"], "left_semi")
    else:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("ingestion_ts")))
        latest = (
            keyed.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
        )
    return rows.where(~all_not_null(*keys)).unionByName(latest)


def replace_keys(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete target rows whose key is in the source, then insert all source rows."""
    if target is None:
        return source
    return anti_join(target, source, keys).unionByName(source, allowMissingColumns=True)


def get_rows_with_new_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows with a non-null key that is not in the target."""
    return anti_join(source.where(all_not_null(*keys)), target, keys)


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Update `columns` in matched target rows and insert unmatched source rows.

    Source nulls overwrite target values. Unlisted columns keep their value in matched rows and are
    null in inserted rows. Source keys must be unique; see `require_unique_keys`. The source should
    be materialized so that both joins reuse one shuffle of it.
    """
    if target is None:
        return source
    projected = source.select(*keys, *columns)
    updates = projected.where(all_not_null(*keys)).select(
        *keys, F.struct(*columns).alias("_update")
    )
    update = F.col("_update")
    updated = target.join(updates, list(keys), "left").withColumns(
        {
            name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
            for name in columns
        }
    )
    unmatched = updates.join(target.select(*keys).distinct(), list(keys), "left_anti")
    inserted = unmatched.select(*keys, "_update.*").unionByName(
        projected.where(~all_not_null(*keys))
    )
    return updated.select(target.columns).unionByName(
        inserted, allowMissingColumns=True
    )


def merge_latest(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key across the target and the source."""
    if target is None:
        return latest_per_key(source, keys)
    return latest_per_key(target.unionByName(source, allowMissingColumns=True), keys)


def get_newer_records(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest source record for each key, if it is newer than the target's latest.

    The struct column `replaced` holds the target's latest record, and is null for a new key. The
    target is first filtered to the source's keys, so a small materialized source avoids shuffling
    the whole target.
    """
    target_latest = latest_per_key(semi_join(target, source, keys), keys)
    existing = target_latest.select(*keys, F.struct(*target.columns).alias("replaced"))
    replaced = F.col("replaced")
    existing_version = F.struct(*(replaced[name].alias(name) for name in RECORD_ORDER))
    candidates = latest_per_key(source, keys).join(existing, list(keys), "left")
    return candidates.where(
        replaced.isNull() | (F.struct(*RECORD_ORDER) > existing_version)
    )
