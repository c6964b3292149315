"""Fixity audit of WARC collection replicas using Merkle trees.

One tree is built per file and replica, with the hashes of the stored records as leaves. Each node
on the lowest level hashes, in order, the records that start in one offset range, and each higher
node covers a fixed number of ranges. The tree shape therefore depends only on offsets, and in-place
corruption of a record changes only its ancestors.

Replicas are compared from the roots down, descending only into mismatching nodes. Deleted or
inserted bytes shift all later records, so the leaves that are reached are first matched by hash.
"""

from collections.abc import Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.task_files import list_files, open_file
from loanloom.llm.warc import Segment, scan_segments
from loanloom.operators.joins import union_all
from loanloom.sources.scratch import materialize

RANGE_BYTES = 256 * 1024
FANOUT = 16

_LEAVES_PER_BATCH = 10_000
_LEAF_SCHEMA = (
    "replica string, file string, offset long, length long, digest binary, readable boolean,"
    " record_id string, url string"
)


def _build_leaf(file_info: dict, segment: Segment) -> dict:
    fields = segment.fields or {}
    identifiers = {
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }
    return (
        file_info
        | segment._asdict()
        | identifiers
        | {"readable": segment.fields is not None}
    )


def hash_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Stream all `.warc` and `.warc.gz` files in the replica directories and return their leaves."""
    schema = to_arrow_schema(StructType.fromDDL(_LEAF_SCHEMA))

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file_info["path"]) as file:
                segments = scan_segments(
                    file, compressed=file_info["file"].endswith(".gz")
                )
                while leaves := [
                    _build_leaf(file_info, seg)
                    for seg in islice(segments, _LEAVES_PER_BATCH)
                ]:
                    yield pa.RecordBatch.from_pylist(leaves, schema)

    files = union_all(
        list_files(spark, directory, "*.{warc,warc.gz}").withColumn(
            "replica", F.lit(name)
        )
        for name, directory in replicas.items()
    )
    return files.mapInArrow(scan_files, _LEAF_SCHEMA)


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


def _build_parent_nodes(children: DataFrame, width: int) -> DataFrame:
    """Aggregate child nodes by start offset into one parent per range of `width` bytes."""
    entries = F.collect_list(F.format_string("%016x%s", "offset", F.hex("digest")))
    # Include the width for domain separation, so that nodes on different levels cannot collide.
    content = F.concat_ws(" ", F.lit(str(width)), F.sort_array(entries))
    return children.groupBy("replica", "file", _range_start(width).alias("offset")).agg(
        F.sum("length").alias("length"), F.unhex(F.sha2(content, 256)).alias("digest")
    )


def build_merkle_trees(
    leaves: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT
) -> dict[int, DataFrame]:
    """Return the materialized levels of all trees, keyed by node width in bytes (1 for leaves).

    The first level holds the leaves and the last the roots. Each level has `replica`, `file`,
    `offset`, `length` and `digest` columns.
    """
    if range_bytes < 2 or fanout < 2:
        raise ValueError("a range needs at least two bytes, and a node two children")
    levels = {1: (nodes := materialize(leaves))}
    max_offset = nodes.agg(F.max("offset")).first()[0] or 0
    widths = [range_bytes]
    while widths[-1] <= max_offset:
        widths.append(widths[-1] * fanout)
    for width in widths:
        levels[width] = nodes = materialize(_build_parent_nodes(nodes, width))
    return levels


def _compare_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    all_match = (F.count("*") == n_replicas) & (F.size(F.collect_set("digest")) == 1)
    return nodes.groupBy("file", "offset").agg(all_match.alias("agree"))


def find_mismatching_branches(
    levels: Mapping[int, DataFrame], n_replicas: int
) -> list[DataFrame]:
    """Return the nodes to compare per level: the roots, then the children of mismatching nodes."""
    widths = sorted(levels, reverse=True)
    visited = [levels[widths[0]]]
    for width, child_width in zip(widths, widths[1:]):
        mismatched = _compare_nodes(visited[-1], n_replicas).where(~F.col("agree"))
        parents = mismatched.select("file", F.col("offset").alias("parent"))
        children = levels[child_width].withColumn("parent", _range_start(width))
        visited.append(
            children.join(parents, ["file", "parent"], "left_semi").drop("parent")
        )
    return visited


def _with_offset_shift(leaves: DataFrame, n_replicas: int) -> DataFrame:
    """Add `shift`, a record's offset minus its most common offset, if all replicas hold it intact.

    Duplicate records are matched in offset order. Each window is limited to the replicas of one file.
    """
    row_num = F.row_number().over(
        Window.partitionBy("file", "digest", "replica").orderBy("offset")
    )
    record_key = ["file", "digest", "nth"]
    votes = F.count("*").over(Window.partitionBy(*record_key, "offset"))
    with_votes = (
        leaves.repartition("file", "digest")
        .withColumn("nth", row_num)
        .withColumn("votes", votes)
    )

    record_window = Window.partitionBy(*record_key)
    is_intact = F.col("readable") & (F.count("*").over(record_window) == n_replicas)
    shift = F.col("offset") - F.first("offset").over(
        record_window.orderBy(F.desc("votes"), "replica")
    )
    return with_votes.withColumn("shift", F.when(is_intact, shift)).drop("nth", "votes")


def _summarize_shifted_records(leaves: DataFrame) -> DataFrame:
    """Aggregate shifted records into one finding per file, replica and shift."""
    grouped = leaves.where(F.col("shift") != 0).groupBy("file", "replica", "shift")
    spans = grouped.agg(
        F.min("offset").alias("offset"), F.sum("length").alias("length")
    )
    return spans.withColumn("status", F.lit("shifted"))


def _find_replica_mismatches(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    """Determine the expected record at each offset by vote and return the replicas that differ."""
    location_key = ["file", "offset"]
    replica_grid = (
        leaves.select(location_key)
        .distinct()
        .withColumn("replica", F.explode(F.lit(replicas)))
    )
    versions = replica_grid.join(leaves, [*location_key, "replica"], "left")

    # Unreadable records have zero weight, and a present record wins a tie against a missing one.
    votes = F.count("*").over(Window.partitionBy(*location_key, "digest"))
    readable = F.col("readable")
    weight = (
        F.when(readable, 2 * votes + 1).when(readable.isNull(), 2 * votes).otherwise(0)
    )
    rank_window = Window.partitionBy(*location_key).orderBy(F.desc("weight"), "replica")
    version = F.struct(
        "replica", "weight", "digest", "readable", "length", "record_id", "url"
    )
    weighted = versions.withColumn("weight", weight)
    ranked = weighted.withColumn("best", F.first(version).over(rank_window))

    is_mismatch = ~F.col("digest").eqNullSafe(F.col("best.digest"))
    has_top_weight = readable & (F.col("weight") == F.col("best.weight"))
    is_tie = F.max(has_top_weight & is_mismatch).over(Window.partitionBy(*location_key))
    status = (
        F.when(~readable, "unreadable")
        .when(has_top_weight & is_tie, "disputed")
        .when(is_mismatch & readable.isNull(), "missing")
        .when(is_mismatch & F.col("best.digest").isNull(), "unexpected")
        .when(is_mismatch, "altered")
    )
    findings = ranked.select(
        *location_key,
        F.coalesce("length", "best.length").alias("length"),
        status.alias("status"),
        "replica",
        F.when(F.col("best.readable") & ~is_tie, F.col("best.replica")).alias(
            "repair_from"
        ),
        F.coalesce("best.record_id", "record_id").alias("record_id"),
        F.coalesce("best.url", "url").alias("url"),
        "digest",
    )
    return findings.where(F.col("status").isNotNull())


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Find differences between WARC collection replicas, given a mapping of name to directory.

    Returns `file`, `offset`, `length`, `status`, `replica`, `repair_from` (a replica with the
    correct record), `record_id`, `url`, the observed SHA-256 `digest`, and `shift`. A file whose
    roots match has one `identical` row with the root digest. Other files have one row per fault:

    - `unreadable`: the bytes are not a complete record, or fail their gzip checksum
    - `altered`, `missing`, `unexpected`: the record differs from most replicas at that offset
    - `disputed`: the vote is tied between different well-formed records
    - `shifted`: intact records totalling `length` bytes start `shift` bytes later than in most
      replicas, with ties broken by the replica name that sorts first

    All records of an absent or empty file are reported as missing, and empty directories produce no
    rows. Duplicate records are counted separately. A record that is missing or altered in any
    replica is compared by offset only.
    """
    if len(replicas) < 2:
        raise ValueError("an audit compares at least two replicas")
    levels = build_merkle_trees(hash_records(spark, replicas), range_bytes, fanout)
    roots, *_, candidates = find_mismatching_branches(levels, len(replicas))

    matching_roots = _compare_nodes(roots, len(replicas)).where("agree")
    identical = (
        roots.join(matching_roots, "file", "left_semi").drop("replica").distinct()
    )
    candidates = materialize(candidates)
    mismatched = _compare_nodes(candidates, len(replicas)).where(~F.col("agree"))
    leaves = _with_offset_shift(
        candidates.join(mismatched, ["file", "offset"], "left_semi"), len(replicas)
    )
    faults = _find_replica_mismatches(leaves.where(F.isnull("shift")), list(replicas))
    parts = [
        faults,
        _summarize_shifted_records(leaves),
        identical.withColumn("status", F.lit("identical")),
    ]
    return union_all(parts, pad=True).withColumn("digest", F.lower(F.hex("digest")))
