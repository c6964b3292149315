"""A k-d tree for incremental nearest neighbor search, yielding points lazily by distance."""

import heapq
from collections.abc import Iterator

import numpy as np

from loanloom.llm.arrays import concat_ranges

LEAF_POINTS = 128


class KdTree:
    """Splits points at the median of their widest dimension. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_POINTS) -> None:
        self._order = np.arange(len(points))
        self._splits: dict[int, tuple[int, float]] = {}
        self._leaves: dict[int, tuple[int, int]] = {}
        stack = [(1, 0, len(points))]
        while stack:
            node, start, count = stack.pop()
            if count <= leaf_size:
                self._leaves[node] = start, count
                continue
            indices = self._order[start : start + count]
            mid = count // 2
            dimension = int(np.ptp(points[indices], axis=0).argmax())
            indices[:] = indices[points[indices, dimension].argpartition(mid)]
            self._splits[node] = dimension, float(points[indices[mid], dimension])
            stack += [(2 * node, start, mid), (2 * node + 1, start + mid, count - mid)]
        self._points = points[self._order]

    def _nearest_leaf(self, heap: list, query: list[float]) -> tuple[int, int]:
        """Pop the nearest node and descend to a leaf, pushing each far child onto the heap."""
        distance, node, sq_offsets = heapq.heappop(heap)
        while node in self._splits:
            dimension, split_value = self._splits[node]
            offset = query[dimension] - split_value
            node = 2 * node + (offset >= 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[dimension] = offset * offset
            heapq.heappush(
                heap,
                (
                    distance - sq_offsets[dimension] + offset * offset,
                    node ^ 1,
                    far_sq_offsets,
                ),
            )
        return self._leaves[node]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances, in ascending order of distance.

        Leaves are visited best-first, twice as many per iteration. A point is yielded once no
        unvisited node is closer (Hjaltason and Samet, "Distance browsing in spatial databases").
        """
        heap = [(0.0, 1, [0.0] * len(query))]
        coordinates = query.tolist()
        candidates, distances, n_leaves = np.empty(0, np.int64), np.empty(0), 4
        while heap:
            leaves = [
                self._nearest_leaf(heap, coordinates) for _ in range(n_leaves) if heap
            ]
            new_candidates = concat_ranges(*np.array(leaves).T)
            offsets = self._points.take(new_candidates, axis=0) - query
            candidates = np.concatenate([candidates, new_candidates])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )

            is_ready = distances <= (heap[0][0] if heap else np.inf)
            ready = np.flatnonzero(is_ready)
            if len(ready):
                ready = ready[distances[ready].argsort()]
                yield self._order[candidates[ready]], distances[ready]
            candidates, distances, n_leaves = (
                candidates[~is_ready],
                distances[~is_ready],
                2 * n_leaves,
            )
