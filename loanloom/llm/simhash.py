"""Near-duplicate document detection with SimHash (Charikar, 2002).

Two fingerprints within Hamming distance r agree on at least b - r of any b bit blocks, so they
share a bucket in one of the hash tables keyed by such a combination of blocks (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007). Within each bucket, distances are
computed on bit planes (see `bit_slices`). No matching pair is missed, but the full edge list is
never materialized: each task emits only a spanning forest of its matches.
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.bit_slices import from_bits, find_near_pairs, to_bits
from loanloom.llm.columns import (
    document_key,
    unused_column_name,
    text_bytes,
    with_arrow_columns,
)
from loanloom.operators.components import with_component
from loanloom.operators.joins import broadcast_if_small, lookup
from loanloom.operators.skew import get_shuffle_partitions
from loanloom.sources.scratch import materialize

SEED = 42

# Larger buckets are split into slices of about this many fingerprints, which are compared pairwise.
SLICE_ROWS = 4096

_ROWS_PER_GROUP = 250_000
_SHINGLE_BATCH_SIZE = 65_536
_MAX_KEY_BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        votes += 2 * to_bits(batch).sum(axis=0, dtype=np.int32) - len(batch)
    return int(from_bits(votes > 0))


def table_masks(n_fingerprints: int, radius: int, slice_rows: int) -> list[int]:
    """Return each table's key mask, using the fewest tables that fit a typical bucket in a slice."""
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = radius + key_blocks
        if n_fingerprints <= slice_rows * 2 ** (64 * key_blocks // n_blocks):
            break
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = [sum(combination) for combination in combinations(block_masks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(distinct_df: DataFrame, radius: int, slice_rows: int) -> DataFrame:
    """Replicate fingerprints into tiles of bounded size so that every near pair shares a tile.

    Most tiles are tiny, so they are batched into a `group` that is processed in a single call.
    """
    n_fingerprints = distinct_df.count()
    masks = table_masks(n_fingerprints, radius, slice_rows)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("bits").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "bits", F.explode(F.array(bucket_keys)).alias("bucket")
    )

    skewed_buckets = (
        bucketed_df.groupBy("bucket").count().where(F.col("count") > slice_rows)
    )
    slice_counts = skewed_buckets.select(
        "bucket", F.ceil(F.col("count") / slice_rows).alias("n_slices")
    )
    bucketed_df = lookup(
        bucketed_df, broadcast_if_small(slice_counts), ["bucket"]
    ).fillna({"n_slices": 1})
    slice_id = F.pmod(F.xxhash64("bits"), F.col("n_slices"))
    replicated_df = bucketed_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    )

    n_copies = n_fingerprints * len(masks)
    n_copies += slice_rows * int(
        slice_counts.agg(F.sum(F.pow("n_slices", 2))).first()[0] or 0
    )
    n_groups = max(n_copies // _ROWS_PER_GROUP, 4 * get_shuffle_partitions(distinct_df))
    return replicated_df.select(
        "bits", tile.alias("tile"), F.pmod(tile, F.lit(n_groups)).alias("group")
    )


def _find_component_roots(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using union-find."""
    root = np.arange(n_nodes)
    for left, right in edges:
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
    return root


def _build_spanning_edges(
    distinct_df: DataFrame, radius: int, slice_rows: int
) -> DataFrame:
    """Build `left`, `right` edges with the same connected components as the set of all near pairs."""

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        group = group.sort_by("tile")
        tiles = group["tile"].to_numpy()
        bits = group["bits"].to_numpy()
        pairs = find_near_pairs(
            bits.view(np.uint64), np.searchsorted(tiles, tiles, "right"), radius
        )
        roots = bits[_find_component_roots(len(bits), pairs)]
        return pa.table({"left": roots[roots != bits], "right": bits[roots != bits]})

    groups = _assign_tiles(distinct_df, radius, slice_rows).groupBy("group")
    return groups.applyInArrow(build_spanning_forest, "left long, right long")


def _to_hex(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def _row_identity_columns() -> dict[str, Column]:
    """Return the columns that identify a row up to duplicates, in sort key order."""
    return dict(
        zip(["unnamed", "id", "text_hash"], [F.isnull("doc_id"), *document_key()])
    )


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, radius: int, slice_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cluster documents into connected components of near-duplicate fingerprints.

    Returns each `member` with its fingerprint `bits`, each fingerprint's `component`, and each
    component's representative (`first`) member.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError(
            "shingles need a word, and the radius must be from 0 to 31 bits"
        )

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return [np.array(values, np.uint64).view(np.int64)]

    hashed_df = with_arrow_columns(
        documents, compute_fingerprints, [text_bytes("text")], "bits long"
    )
    member = F.struct(
        *(column.alias(name) for name, column in _row_identity_columns().items())
    )
    members = materialize(hashed_df.select(member.alias("member"), "bits"))
    distinct_df = materialize(
        members.groupBy("bits").agg(F.min("member").alias("first"))
    )

    edges = _build_spanning_edges(distinct_df, radius, slice_rows)
    hex_edges = edges.select(
        _to_hex("left").alias("left"), _to_hex("right").alias("right")
    )
    hex_nodes = distinct_df.withColumn("fingerprint", _to_hex("bits"))
    nodes = with_component(hex_nodes, "fingerprint", hex_edges)
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    return members, nodes.drop("first"), representatives


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's lowest id).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `radius`. Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    `shingle_words` forms a single shingle. A null or blank text has fingerprint zero, which is
    matched like any other. Duplicate rows are preserved. A row with a null `doc_id` is grouped but
    never supplies the `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    members, nodes, representatives = _cluster_by_fingerprint(
        documents, shingle_words, radius, slice_rows
    )
    labelled_df = lookup(
        members,
        lookup(nodes, representatives, ["component"], "inner"),
        ["bits"],
        "inner",
    )
    return labelled_df.select(
        F.when(~F.col("member.unnamed"), F.col("member.id")).alias("doc_id"),
        "fingerprint",
        F.when(~F.col("first.unnamed"), F.col("first.id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Deduplicate to one row, with all its columns, per group from `find_near_duplicate_groups`.

    Keeps the row with the lowest `doc_id`, ordering nulls last. Ties are broken by text hash, and
    any remaining ties are broken arbitrarily.
    """
    *_, representatives = _cluster_by_fingerprint(
        documents, shingle_words, radius, slice_rows
    )
    join_keys = {
        unused_column_name(documents, name): column
        for name, column in _row_identity_columns().items()
    }
    representative_keys = representatives.select("first.*").toDF(*join_keys)
    return (
        documents.withColumns(join_keys)
        .dropDuplicates([*join_keys])
        .join(representative_keys, [*join_keys])
        .drop(*join_keys)
    )
