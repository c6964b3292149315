"""Approximate nearest neighbour search by cosine similarity, using random projections.

For Gaussian (2-stable) projections to m dimensions, the ratio of the squared projected distance to
the true squared distance follows a chi-square distribution with m degrees of freedom. Candidates
are read from a kd-tree in order of projected distance and verified against their full vectors. The
search terminates early once a point as close as the current k-th best would have been visited with
the requested probability (Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index", 2014).
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.kd_tree import KdTree
from loanloom.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    top_k_rows,
    filter_finite_vectors,
    search_in_blocks,
)

# Exceeds any rounding error in a cosine, so all duplicates of a vector reach exact scoring.
_ROUNDING_TOLERANCE = 1e-12

_VERIFY_BATCH_SIZE = 1024


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for the given probability by bisection."""

    def cdf(value: float) -> float:
        # Series expansion of the regularized incomplete gamma function.
        exponents = (degrees_of_freedom / 2 + n for n in range(int(value) + 100))
        log_terms = (
            a * math.log(value / 2) - value / 2 - math.lgamma(a + 1) for a in exponents
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rescale vectors by powers of two to avoid overflow, and return them with their L2 norms."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


class ProjectedIndex:
    """A kd-tree over the random projections of one block's L2-normalized vectors."""

    def __init__(
        self, matrix: np.ndarray, projections: int, quantile: float, seed: int
    ) -> None:
        self._vectors, self._norms = _rescale_with_norms(matrix)
        self._directions = np.random.default_rng(seed).normal(
            size=(matrix.shape[1], projections)
        )
        self._tree = KdTree(self._vectors @ self._directions / self._norms[:, None])
        self._quantile = quantile

    def _verify(self, unit_query: np.ndarray, k: int, excluded: slice) -> np.ndarray:
        """Return the top k rows, including ties, among those visited before early termination."""
        top_rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        max_distance = np.inf
        for batch, distances in self._tree.nearest_first(unit_query @ self._directions):
            for start in range(0, len(batch), _VERIFY_BATCH_SIZE):
                if distances[start] > max_distance:
                    return top_rows
                end = min(
                    start + _VERIFY_BATCH_SIZE,
                    distances.searchsorted(max_distance, "right"),
                )
                rows = batch[start:end]
                rows = rows[(rows < excluded.start) | (rows >= excluded.stop)]
                batch_cosines = (
                    self._vectors.take(rows, axis=0) @ unit_query / self._norms[rows]
                )
                top_rows = np.concatenate([top_rows, rows])
                cosines = np.concatenate([cosines, batch_cosines])
                if len(top_rows) >= k:
                    cutoff = np.partition(cosines, -k)[-k] - _ROUNDING_TOLERANCE
                    top_rows = top_rows[cosines >= cutoff]
                    cosines = cosines[cosines >= cutoff]
                    # The squared distance between unit vectors with cosine c is 2 - 2c.
                    max_distance = self._quantile * (2 - 2 * cutoff)
            if distances[-1] > max_distance:
                break
        return top_rows

    def search(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        query, norm = _rescale_with_norms(query)
        rows = self._verify(query / norm, k, excluded)
        # Sum row by row so that identical vectors get identical scores regardless of their block.
        cosines = (self._vectors[rows] * query).sum(axis=1) / (self._norms[rows] * norm)
        return top_k_rows(rows, cosines, k)


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    confidence: float = 0.95,
    projections: int = 8,
    seed: int = 0,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query by cosine similarity.

    Returns `query_id`, `rank`, `vec_id` and the exact `score`. Both inputs need `vec_id` and
    `embedding`; other columns are ignored. Every vector is indexed, and each true neighbour is found
    with probability at least `confidence`. A query excludes rows with its own id and returns all
    other rows if there are at most k. Ties are broken by the lower id.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. Short vectors are zero-padded. Duplicate rows are counted separately, and
    queries with the same id share one ranking. If either input is empty, the result is empty.
    """
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    quantile = chi_square_quantile(confidence, projections)
    index_factory = partial(
        ProjectedIndex, projections=projections, quantile=quantile, seed=seed
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    queries, vectors = (
        filter_finite_vectors(df).where(is_nonzero) for df in (queries, vectors)
    )
    return search_in_blocks(
        queries, vectors, k, index_factory, "double", block_components
    )
