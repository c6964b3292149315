"""A deterministic train/test split that stays stable as the tables grow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def split_by_id(id_col: str) -> Column:
    """Return `test` for ids ending in 0 or 5 (about 20% of them), and `train` otherwise."""
    return F.when(F.right(id_col, F.lit(1)).isin("0", "5"), TEST).otherwise(TRAIN)
