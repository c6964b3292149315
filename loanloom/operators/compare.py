"""Compare tables by key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import union_all


def compare_by_key(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return one row per key present on any side, using null-safe key matching.

    For each side, `<side>_rows` is the row count for the key, and `<side>_<column>` is the result
    of the column's aggregate function in `measures`. A union and an aggregation replace a full
    outer join, so there is only one shuffle and duplicate keys are partially aggregated before it.
    """
    measures = measures or {}
    combined = union_all(
        df.select(*keys, *measures, F.lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    )
    side_filters = {side: F.col("_side") == index for index, side in enumerate(sides)}
    return combined.groupBy(*keys).agg(
        *(F.count_if(side_filters[side]).alias(f"{side}_rows") for side in sides),
        *(
            aggregate(F.when(side_filters[side], F.col(name))).alias(f"{side}_{name}")
            for name, aggregate in measures.items()
            for side in sides
        ),
    )
