"""Subtotals over a hierarchy, with exact distinct counts at every depth.

`rollup` duplicates each row once per depth and again per distinct count, and shuffles most of the
copies. Instead, each pair of counted value and group is tagged with the minimum depth at which it
is the value's first occurrence. These tags are additive, so only a small pre-aggregated table
needs to be rolled up.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _get_first_occurrences(
    df: DataFrame, hierarchy: Sequence[str], distinct_col: str
) -> DataFrame:
    """Return one row per distinct value and leaf group, to be counted from `_from_depth` down."""
    groups = (
        df.where(F.col(distinct_col).isNotNull())
        .select(distinct_col, *hierarchy)
        .distinct()
    )
    previous = F.lag(F.struct(*hierarchy)).over(
        Window.partitionBy(distinct_col).orderBy(*hierarchy)
    )
    from_depth = F.when(F.isnull("_previous"), 0)
    for depth, name in enumerate(hierarchy, start=1):
        from_depth = from_depth.when(
            ~F.col(name).eqNullSafe(F.col("_previous")[name]), depth
        )
    return groups.withColumn("_previous", previous).select(
        *hierarchy, from_depth.alias("_from_depth")
    )


def compute_subtotals(
    df: DataFrame,
    hierarchy: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate by the first `depth` columns of the hierarchy, for every depth.

    `sums` and `distinct` map output columns to the input columns to sum or count distinct values
    of. Depth 0 is the grand total, which is present even for empty input. The input is scanned
    once per distinct count and once for the sums.
    """
    sum_columns = (F.col(column).alias(name) for name, column in sums.items())
    measures = df.select(*hierarchy, F.lit(0).alias("_from_depth"), *sum_columns)
    for name, distinct_col in distinct.items():
        first_occurrences = _get_first_occurrences(
            df, hierarchy, distinct_col
        ).withColumn(name, F.lit(1))
        measures = measures.unionByName(first_occurrences, allowMissingColumns=True)

    aggregations = [F.sum(name).alias(name) for name in (*sums, *distinct)]
    depths = F.sequence("_from_depth", F.lit(len(hierarchy)))
    grand_total = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("depth")
    )
    grouping_columns = (
        F.when(F.col("depth") > n, F.col(name)).alias(name)
        for n, name in enumerate(hierarchy)
    )
    return (
        measures.groupBy(*hierarchy, "_from_depth")
        .agg(*aggregations)
        .withColumn("depth", F.explode(depths))
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("depth", *grouping_columns)
        .agg(*aggregations)
        .fillna(0, list(distinct))
    )
