"""Exact top-k search by integer inner product, using branch and bound over columns.

Vectors are stored in columnar layout, and scores accumulate one block of dimensions at a time. The
contribution of the remaining dimensions is bounded by the residual norms of the query and the
vector. Candidates that cannot reach the k-th best score are pruned, and later blocks are read only
for those that remain (de Vries et al., "Efficient k-NN search on vertically decomposed data",
2002).
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from loanloom.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    top_k_rows,
    filter_finite_vectors,
    search_in_blocks,
)

_LONG = np.iinfo(np.int64)

# Bounds are widened by this fraction of the maximum possible score to cover rounding error.
_ROUNDING_TOLERANCE = 1e-11


class ColumnarIndex:
    """Index over one block of vectors, quantized to integers and stored in columnar layout."""

    def __init__(self, matrix: np.ndarray, scale: int, block_dimensions: int) -> None:
        self._scale, self._width = scale, block_dimensions
        columns = self._quantize(matrix).T
        # Sort dimensions by descending sum of squares so that the bounds tighten early.
        self._order = np.argsort(-(columns * columns).sum(axis=1), kind="stable")
        self._columns = np.ascontiguousarray(columns[self._order])
        self._remaining = self._remaining_mass(self._columns)

    def _quantize(self, values: np.ndarray) -> np.ndarray:
        limit = _LONG.max / self._scale
        return np.floor(self._scale * values.clip(-limit, limit))

    def _remaining_mass(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual L2 norm from each block of dimensions onward, plus a final zero."""
        squares = np.add.reduceat(
            columns * columns, range(0, len(columns), self._width)
        )
        squares = np.concatenate([squares, np.zeros_like(squares[:1])])
        return np.sqrt(squares[::-1].cumsum(axis=0)[::-1])

    def candidates(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> list[np.ndarray]:
        """Return the top-k candidate rows before pruning and after each block of dimensions."""
        query = self._quantize(query)[self._order]
        query_norms = self._remaining_mass(query)
        active = np.delete(np.arange(self._columns.shape[1]), excluded)
        scores, threshold = np.zeros(len(active)), -np.inf
        slack = _ROUNDING_TOLERANCE * query_norms[0] * self._remaining[0, active]
        candidates_by_block = [active]

        for block, start in enumerate(range(0, len(query), self._width), start=1):
            if len(active) <= k:
                break
            end = start + self._width
            scores += query[start:end] @ self._columns[start:end].take(active, axis=1)
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_k = scores.argpartition(-k)[-k:]
            remainder = query[end:] @ self._columns[end:].take(active[top_k], axis=1)
            threshold = max(threshold, (scores[top_k] + remainder - slack[top_k]).min())

            upper_bounds = (
                scores
                + query_norms[block] * self._remaining[block].take(active)
                + slack
            )
            keep_idx = np.flatnonzero(upper_bounds >= threshold)
            if len(keep_idx) < len(active):
                active = active[keep_idx]
                scores = scores[keep_idx]
                slack = slack[keep_idx]
            candidates_by_block.append(active)
        return candidates_by_block

    def search(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = self.candidates(query, k, excluded)[-1]
        query = self._quantize(query)[self._order]
        columns = self._columns[:, rows]
        if (np.abs(query) @ np.abs(columns) < 2**53).all():
            return top_k_rows(rows, (query @ columns).astype(np.int64), k)
        # Doubles lose precision at this magnitude, so use arbitrary-precision Python integers.
        to_int = np.vectorize(int, otypes=[object])
        scores = (to_int(query) @ to_int(columns)).clip(_LONG.min, _LONG.max)
        return top_k_rows(rows, scores.astype(np.int64), k)


def top_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    scale: int,
    block_dimensions: int = 16,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the exact top k matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(scale * x), and the score is the inner product; both are clamped to the range
    of a long. Each query excludes rows with its own id and returns all other rows if there are at
    most k. Ties are broken by the lower id.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Short vectors
    are zero-padded. Duplicate rows are counted separately, and queries with the same id share one
    ranking. The result is empty if either input is empty.
    """
    index_factory = partial(
        ColumnarIndex, scale=scale, block_dimensions=block_dimensions
    )
    queries = filter_finite_vectors(queries)
    vectors = filter_finite_vectors(vectors)
    return search_in_blocks(
        queries, vectors, k, index_factory, "long", block_components
    )
