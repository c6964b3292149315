"""Skew-tolerant join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union the DataFrames by column name. If `pad` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if an aggregate is actually small; otherwise return it unchanged.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other
    side of the join before learning the real size. A small aggregate is computed only once.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def lookup(
    facts: DataFrame, index: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `facts` to the lookup table `index`, which has few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides are shuffled
    for the join itself. A lookup table that was just grouped by the key is not reshuffled, so the
    hot key would stay in one task. Adding one bit of the key's hash to the join keys forces those
    shuffles with negligible extra data. Spark still broadcasts the lookup table when it is small.
    """
    # Equal values of different types hash differently, so only hash keys whose types match.
    same_type_keys = [
        name
        for name, _ in sorted(set(facts.dtypes) & set(index.dtypes))
        if name in keys
    ]
    key_bit = {"_key_bit": F.hash(F.lit(0), *same_type_keys) > 0}
    joined = facts.withColumns(key_bit).join(
        index.withColumns(key_bit), [*keys, *key_bit], how
    )
    return joined.drop(*key_bit)


def lookup_where(
    facts: DataFrame, index: DataFrame, key: str, condition: Column, how: str = "left"
) -> DataFrame:
    """Join like `lookup`, with an additional join condition that may reference both sides."""
    keys_match = (F.col(key) == F.col("_key")) & (
        (F.hash(key) > 0) == (F.hash("_key") > 0)
    )
    return facts.join(
        index.withColumnRenamed(key, "_key"), keys_match & condition, how
    ).drop("_key")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key appears at least once in `other`. Null keys never match."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not appear in `other`, including all rows with a null key."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_anti").select(
        df.columns
    )
