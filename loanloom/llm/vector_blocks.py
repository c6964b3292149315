"""Top-k vector search using a block nested loop join.

Neither side has to fit in memory. Both are hash-partitioned into blocks by id, which also spreads
out duplicate vectors, and each pair of query block and vector block is searched in a task of
bounded size. The top candidates from all pairs are then ranked together.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Components per block (vectors times dimensions); 32 MB in double precision.
BLOCK_COMPONENTS = 4 * 1024 * 1024

_MIN_BLOCKS = 8


class BlockIndex(Protocol):
    """Search index over the rows of one matrix."""

    def search(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows outside `excluded` and their scores; ties favor the earlier row."""


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are non-null and all components are finite."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def top_k_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k highest-scoring rows and their scores; ties favor the earlier row."""
    order = np.lexsort((-rows, scores))[::-1][:k]
    return rows[order], scores[order]


def _block_to_matrix(block: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors, zero-padded to `dimensions`."""
    block = block.sort_by("vec_id")
    vectors = block["embedding"].combine_chunks()
    matrix = np.zeros((len(block), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return block["vec_id"].to_numpy(), matrix


def _assign_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    blocked_df = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    return blocked_df.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def search_in_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], BlockIndex],
    score_type: str,
    block_components: int,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's top k, except its own id."""
    if k < 1:
        raise ValueError("k must be at least 1")
    combined = queries.withColumn("asks", F.lit(True)).unionByName(
        vectors, allowMissingColumns=True
    )
    n_queries, n_rows, max_dimensions = combined.agg(
        F.count("asks"), F.count("*"), F.max(F.size("embedding"))
    ).first()
    dimensions = max_dimensions or 1
    rows_per_block = max(block_components // dimensions, 1)
    n_query_blocks = n_queries // rows_per_block + 1
    n_blocks = max((n_rows - n_queries) // rows_per_block + 1, _MIN_BLOCKS)
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(vector_block):
            return arrow_schema.empty_table()
        ids, matrix = _block_to_matrix(vector_block, dimensions)
        index, results = build_index(matrix), []
        for query_id, query in zip(*_block_to_matrix(query_block, dimensions)):
            self_matches = slice(
                ids.searchsorted(query_id), ids.searchsorted(query_id, "right")
            )
            rows, scores = index.search(query, k, self_matches)
            results.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=arrow_schema
        )

    pair_keys = ["query_block", "block"]
    # Block pairs are compute-heavy for their size, so Spark must not coalesce partitions by size.
    n_tasks = 2 * n_query_blocks * n_blocks
    query_side = _assign_block_pairs(
        queries, "query_block", n_query_blocks, "block", n_blocks
    )
    vector_side = _assign_block_pairs(
        vectors, "block", n_blocks, "query_block", n_query_blocks
    )
    query_side, vector_side = (
        df.repartition(n_tasks, *pair_keys).groupBy(*pair_keys)
        for df in (query_side, vector_side)
    )
    candidates = query_side.cogroup(vector_side).applyInArrow(search_block_pair, schema)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
