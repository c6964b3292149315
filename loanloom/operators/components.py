"""Connected components by randomized contraction.

Each iteration assigns every node a parent from the nodes it is connected to, then rewrites the
edges to connect the parents. Components contracted to a single node drop out, and the rest lose at
least a quarter of their nodes on average, so the iteration count is logarithmic in the graph size
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Every iteration
is materialized to shared storage, which truncates the lineage and tolerates executor loss.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup
from loanloom.sources.scratch import materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers in memory.
_BATCHES_AT_ONCE = 100

_PROPOSAL_SCHEMA = "node string, parent string, rank long"


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random rank that any task can reach from it."""
    max_batches = _BATCHES_AT_ONCE

    # Nested so that it is pickled by value and executors do not need this package.
    def propose_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, max_batches)):
            table = pa.Table.from_batches(buffered)
            encoded = pa.concat_arrays(
                table["left"].chunks + table["right"].chunks
            ).dictionary_encode()
            endpoints = encoded.indices.to_numpy()
            nodes = encoded.dictionary
            ranks = np.empty(len(nodes), np.int64)
            ranks[endpoints] = np.concatenate([table["left_rank"], table["right_rank"]])

            # Union-find on nodes numbered by rank: link each edge's larger root to its smaller one
            # and compress paths, until both endpoints of every edge have the same root.
            rank_order = np.argsort(ranks)
            left, right = np.split(np.argsort(rank_order)[endpoints], 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                edge_roots = np.stack([root[left], root[right]])
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            parent = rank_order[root]
            yield pa.record_batch(
                {
                    "node": nodes.take(rank_order),
                    "parent": nodes.take(parent),
                    "rank": ranks[parent],
                }
            )

    rank_cols = {
        f"{side}_rank": F.xxhash64(side, F.lit(seed)) for side in ("left", "right")
    }
    proposals = edges.withColumns(rank_cols).mapInArrow(
        propose_parents, _PROPOSAL_SCHEMA
    )
    return proposals.groupBy("node").agg(F.min_by("parent", "rank").alias("parent"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("left") != F.col("right"))
    return non_loop_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _replace_with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = lookup(rows, parents.toDF(column, "_next"), [column])
    return joined.withColumn(column, F.coalesce("_next", column)).select(rows.columns)


def build_group_edges(
    members: DataFrame, group_cols: list[str], node: str
) -> DataFrame:
    """Connect each group's nodes as a star, with one edge per member rather than one per pair."""
    hubs = members.groupBy(*group_cols).agg(
        F.min(node).alias("left"), F.max(node).alias("_last")
    )
    multi_node_hubs = hubs.where(F.col("left") != F.col("_last"))
    return lookup(members, multi_node_hubs, group_cols, "inner").select(
        "left", F.col(node).alias("right")
    )


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that identifies the connected component of each row's node.

    `edges` has the string columns `left` and `right`. A component's id is any one of its nodes.
    """
    parent_mappings = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        parents = materialize(_choose_parents(edges, seed))
        parent_mappings.append(parents)
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "left", parents), "right", parents
        )
        edges = materialize(_normalize_edges(contracted))

    labelled = rows.withColumn("component", F.col(node))
    if not parent_mappings:
        return labelled
    roots = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        roots = _replace_with_parent(parents, "parent", roots)
    return _replace_with_parent(labelled, "component", roots)
