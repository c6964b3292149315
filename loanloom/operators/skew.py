"""Hot key detection, so that the cost of skew mitigation is paid only for skewed data."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task can sort or group this many rows in a few hundred MB without spilling.
ROWS_PER_TASK = 500_000

_BUCKETS_PER_TASK = 4
_SKEW_BUCKETS = 4096
_MIN_HOT_ROWS = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, num_rows: int) -> int:
    """Return a partition count that uses the available cores and bounds the rows per task.

    By default, Spark never exceeds the session's shuffle partition count, and coalesces partitions
    by compressed size, which is a small fraction of the memory needed to sort them.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, get_shuffle_partitions(rows)), math.ceil(num_rows / ROWS_PER_TASK)
    )


class KeyDistribution(NamedTuple):
    """The task count for a shuffle by key, and a predicate covering all hot keys, if any."""

    tasks: int
    is_hot: Column | None


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash the key into one of a fixed number of buckets, used to detect hot keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(_SKEW_BUCKETS))


def measure_key_distribution(rows: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Estimate the key distribution by counting the rows in each hash bucket."""
    bucket = key_bucket(keys)
    return key_distribution_from_counts(
        rows, bucket, dict(rows.groupBy(bucket).count().collect())
    )


def key_distribution_from_counts(
    rows: DataFrame, bucket: Column, bucket_counts: Mapping[int, int]
) -> KeyDistribution:
    """Derive the distribution from bucket counts. A bucket is hot if it adds 25% to a task's load."""
    num_rows = sum(bucket_counts.values())
    num_partitions = estimate_partitions(rows, num_rows)
    hot_threshold = num_rows / _SKEW_BUCKETS + max(
        num_rows / num_partitions / 4, _MIN_HOT_ROWS
    )
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > hot_threshold
    ]
    return KeyDistribution(
        num_partitions, bucket.isin(hot_buckets) if hot_buckets else None
    )


def folded_by_key(
    rows: DataFrame, keys: Sequence[str], fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce the rows by key in one shuffle, which downstream steps on the same keys can reuse.

    `fold` must be idempotent and reduce each key to a few rows. It is also applied to hot keys
    before the shuffle to keep partitions balanced. The input is scanned several
    times.
    """
    num_partitions, is_hot = measure_key_distribution(rows, keys)
    if is_hot is not None:
        rows = rows.where(~is_hot).unionByName(fold(rows.where(is_hot)))
    return fold(rows.repartition(num_partitions, *keys))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key may have more rows than an average shuffle partition.

    Rows are counted in a few hash buckets per partition, so this scans the key columns but
    shuffles very little. False positives are possible, but false negatives are not.
    """
    num_partitions = get_shuffle_partitions(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * num_partitions))
    is_hot = F.max("count") * num_partitions > F.sum("count")
    return bool(rows.groupBy(bucket).count().agg(is_hot).first()[0])
