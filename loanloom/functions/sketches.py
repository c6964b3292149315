"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take about 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Merge sketches with `hll_union_agg` and get the distinct count with `hll_sketch_estimate`.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )
