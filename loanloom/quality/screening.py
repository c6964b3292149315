"""Apply data quality rules to quarantine individual rows or whole deliveries before loading."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.conditions import any_of, all_not_null
from loanloom.operators.deliveries import DELIVERY_KEY
from loanloom.operators.joins import broadcast_if_small, lookup, union_all
from loanloom.operators.latest import first_per_key
from loanloom.operators.skew import measure_key_distribution
from loanloom.quality.rules import Rule, blocking_row_rules
from loanloom.sources.scratch import materialize

# SQL predicate that matches rows with an empty `broken_rules` array.
IS_VALID = "size(broken_rules) = 0"


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates any error-level row rule. The result is never null."""
    return any_of(rule.is_broken() for rule in blocking_row_rules(rules)).eqNullSafe(
        True
    )


def with_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `broken_rules` array listing the error-level row rules that each row violates.

    Entries have the form `<column>:missing` or `<column>:invalid`.
    """
    labels = (
        F.when(rule.is_broken(), f"{rule.column}:{rule.problem}")
        for rule in blocking_row_rules(rules)
    )
    return df.withColumn("broken_rules", F.array_compact(F.array(*labels)))


def split_by_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    before_split: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Split rows by the error-level row rules into valid rows and invalid rows with `broken_rules`.

    Each output scans and validates the full input unless `before_split` materializes what they
    need. The hook receives the rows with a `_fails` flag and may drop rows or flag more of them.
    Rows flagged only by the hook get an empty `broken_rules`.
    """
    flagged_df = before_split(df.withColumn("_fails", violates_any_rule(rules)))
    valid_df, invalid_df = (
        flagged_df.where(cond).drop("_fails") for cond in ("NOT _fails", "_fails")
    )
    return valid_df, with_broken_rules(invalid_df, rules)


def mark_invalid(df: DataFrame, condition: Column, label: str) -> DataFrame:
    """Set `broken_rules` to `[label]` on rows that are still valid and match the condition."""
    labels = F.when(F.expr(IS_VALID) & condition, F.lit([label])).otherwise(
        F.col("broken_rules")
    )
    return df.withColumn("broken_rules", labels)


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Mark each key's valid rows after the first in `order_by` as `<last key column>:repeated`.

    Rows are shuffled once, by the last key column, and `then` can reuse that partitioning to add
    columns. Invalid and duplicate rows of hot keys bypass the shuffle and get nulls in those
    columns.
    """
    (num_partitions, is_hot), bypassed_dfs = measure_key_distribution(df, keys[-1:]), []
    if is_hot is not None:
        hot_df = _mark_skewed_duplicates(df.where(is_hot), keys, order_by)
        df = df.where(~is_hot).unionByName(hot_df.where(IS_VALID))
        bypassed_dfs.append(hot_df.where(f"NOT {IS_VALID}"))

    window = Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    valid_rank = F.count_if(F.expr(IS_VALID)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = df.repartition(num_partitions, keys[-1]).withColumn(
        "_place", valid_rank
    )
    marked_df = mark_invalid(
        ranked_df, all_not_null(*keys) & (F.col("_place") > 1), f"{keys[-1]}:repeated"
    )
    return union_all([then(marked_df.drop("_place")), *bypassed_dfs], pad=True)


def _mark_skewed_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Mark duplicates without shuffling all rows of a key into one partition.

    Rows are materialized with a unique ID to distinguish exact duplicates. Only duplicated keys
    are ranked, so each task shuffles at most one row per hot key.
    """
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    valid_df = indexed_df.where(IS_VALID)
    duplicate_keys_df = valid_df.groupBy(*keys).count().where(F.col("count") > 1)
    candidates_df = lookup(
        valid_df, broadcast_if_small(duplicate_keys_df), keys, "left_semi"
    )
    first_ids_df = first_per_key(candidates_df, keys, order_by).select(
        *keys, F.col("_row").alias("_first")
    )
    joined_df = lookup(indexed_df, broadcast_if_small(first_ids_df), keys)
    marked_df = mark_invalid(
        joined_df, F.col("_row") != F.col("_first"), f"{keys[-1]}:repeated"
    )
    return marked_df.select(df.columns)


def summarize_deliveries(
    feed_df: DataFrame,
    rules: Sequence[Rule],
    key: str,
    mean_exprs: Mapping[str, Column] | None = None,
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per delivery with its `row_count`, `bad_rows` and `repeated_ids`.

    `mean_exprs` and `max_exprs` map extra column names to expressions to aggregate by mean and max.
    Rows are aggregated by key first and then by delivery, so a large delivery is distributed
    across all tasks.
    """
    mean_exprs, max_exprs = mean_exprs or {}, max_exprs or {}
    per_key_df = feed_df.groupBy(*DELIVERY_KEY, key).agg(
        F.count("*").alias("rows"),
        F.count_if(violates_any_rule(rules)).alias("bad"),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in mean_exprs.items()),
        *(F.count(expr).alias(f"{name}_count") for name, expr in mean_exprs.items()),
        *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
    )
    return per_key_df.groupBy(*DELIVERY_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("bad").alias("bad_rows"),
        F.count_if(all_not_null(key) & (F.col("rows") > 1)).alias("repeated_ids"),
        *(
            F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_count")).alias(n)
            for n in mean_exprs
        ),
        *(F.max(name).alias(name) for name in max_exprs),
    )
