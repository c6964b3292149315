"""Exact matching of strings within edit distance 1, without pairwise comparison.

Two strings are within edit distance 1 if and only if they can be written as `prefix + x + suffix`
and `prefix + y + suffix`, where x and y are each one character or empty. All strings that share a
prefix and suffix match each other, so linking each to one representative is enough.

A string has about two such patterns per character. To avoid enumerating them all, the edit
position is narrowed down from coarse windows, and a window is refined only if another string
shares its context (the text around it). Contexts are identified by a 128-bit digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.components import build_group_edges
from loanloom.operators.joins import lookup
from loanloom.sources.scratch import materialize

_COARSE_WINDOWS = 3


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*(part.cast("binary") for part in parts))))


def _split_windows(windows: DataFrame, step: Column) -> DataFrame:
    """Split each window into subwindows of `step` characters.

    A window spans `width` characters of the longer of two strings. `inside` holds its content,
    which is one character shorter for the shorter string; `outside` is the digest of its context.
    """
    start = F.col("_start")
    width = F.col("width")
    inside = F.col("inside")
    exploded = windows.withColumn("_step", step.cast("int")).withColumn(
        "_start", F.explode(F.sequence(F.lit(0), width - 1, "_step"))
    )
    new_width = F.least("_step", width - start)
    inside_length = new_width - (width - F.length(inside))
    prefix = F.substring(inside, 1, start)
    suffix = F.substr(inside, start + inside_length + 1)
    return exploded.select(
        "node",
        _digest(F.col("outside"), F.concat_ws(":", start, prefix), suffix).alias(
            "outside"
        ),
        new_width.alias("width"),
        F.substring(inside, start + 1, inside_length).alias("inside"),
    )


def build_one_edit_edges(
    df: DataFrame, node_col: str, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Build edges (`left`, `right`) that connect all nodes with strings within edit distance 1.

    An edit inserts, deletes or replaces one code point. Strings match only if their blocking
    columns (`block`) are equal under null-safe comparison. Strings must not be null or empty.
    """
    length = F.length(text_col)
    full_windows = df.withColumn(
        "width", F.explode(F.array(length, length + 1))
    ).select(
        F.col(node_col).alias("node"),
        _digest(F.to_json(F.struct(*block, "width"))).alias("outside"),
        "width",
        F.col(text_col).alias("inside"),
    )
    coarse_windows = _split_windows(
        full_windows, F.ceil(F.col("width") / _COARSE_WINDOWS)
    )
    context_counts = coarse_windows.groupBy("outside").agg(F.count("*").alias("texts"))
    candidates = lookup(
        coarse_windows,
        context_counts.where(F.col("texts") > 1),
        ["outside"],
        "left_semi",
    )

    # Split by sqrt(width) first to keep the hashing cost of very long strings well below quadratic.
    patterns = _split_windows(
        _split_windows(candidates, F.ceil(F.sqrt("width"))), F.lit(1)
    )
    return build_group_edges(
        materialize(patterns.select("node", "outside")), ["outside"], "node"
    )
