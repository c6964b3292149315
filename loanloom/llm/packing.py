"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, as are sequences with equal free space. The plan
therefore only tracks counts, and its size depends on the capacity rather than the corpus size
(Krell et al., "Efficient sequence packing without cross-contamination", 2021). Each piece is then
assigned a slot by its rank among pieces of the same length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.arrays import to_binary_array, concat_ranges
from loanloom.llm.columns import map_arrow_batches, sanitize_utf8
from loanloom.llm.sharing import share
from loanloom.llm.vocabulary import Vocabulary
from loanloom.operators.skew import get_shuffle_partitions
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.scratch import materialize

_SLICES_PER_TASK = 4
_SLOTS_SCHEMA = (
    "length long, first_rank long, n_pieces long, first_sequence long, per_sequence long,"
    " first_offset long"
)


class Slots(NamedTuple):
    """Slots for `n_pieces` equal-length pieces, `per_sequence` in each consecutive sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute a best-fit decreasing packing plan from the number of pieces of each length.

    Identically packed sequences form one range of ids and are updated in a single step. Each length
    splits at most two ranges, so there are at most three ranges per length.
    """
    plan, n_sequences = [], 0
    ranges_by_free_space: dict[int, list[range]] = defaultdict(list)
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            free_space = min(
                (space for space in ranges_by_free_space if space >= length),
                default=capacity,
            )
            # The best-fit sequence remains the best fit until it has no room for this length.
            per_sequence = min(free_space // length, n_remaining)
            n_needed = n_remaining // per_sequence
            if free_space == capacity:
                sequence_ids = range(n_sequences, n_sequences + n_needed)
                n_sequences += n_needed
            else:
                *other_ranges, last_range = ranges_by_free_space.pop(free_space)
                sequence_ids = last_range[:n_needed]
                if unused_ranges := [
                    ids for ids in (*other_ranges, last_range[n_needed:]) if ids
                ]:
                    ranges_by_free_space[free_space] = unused_ranges
            n_pieces = len(sequence_ids) * per_sequence
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_pieces,
                    sequence_ids.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            ranges_by_free_space[free_space - per_sequence * length].append(
                sequence_ids
            )
            n_placed += n_pieces
    return plan


def tokenize_and_split(
    documents_df: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split documents longer than `capacity`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only a document's first piece can be
    shorter than the capacity. Null text is treated as empty and produces one single-token piece.
    Null and duplicate `doc_id` values pass through, and other columns are ignored.
    """
    broadcast_vocabulary = share(documents_df.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = broadcast_vocabulary.value.encode(
                batch["text"], eos_id
            )
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            starts = np.maximum(
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - piece_indices) * capacity,
                0,
            )
            piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    texts_df = documents_df.select(
        sanitize_utf8("text").alias("text"), F.col("doc_id").cast("long")
    )
    return map_arrow_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _with_rank(items_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` among items of the same length.

    To avoid skew, frequent lengths are hash-partitioned into slices, which are ranked in separate
    tasks and then offset by the row count of the preceding slices. The total number of slices is at
    most one per length plus a few per task.
    """
    rows_per_slice = (
        sum(histogram.values()) // (_SLICES_PER_TASK * get_shuffle_partitions(items_df))
        + 1
    )
    slice_counts = [
        (length, -(-count // rows_per_slice)) for length, count in histogram.items()
    ]
    slice_counts = create_local_dataframe(
        items_df.sparkSession, slice_counts, "length long, n_slices long"
    )
    sliced_df = items_df.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", F.pmod(F.xxhash64("key"), F.col("n_slices"))
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_sizes_df = sliced_df.groupBy("length", "slice").count()
    offsets_df = slice_sizes_df.select("length", "slice", slice_offset.alias("before"))
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("key")) - 1
    )
    numbered_df = sliced_df.withColumn("place", local_rank).join(
        F.broadcast(offsets_df), ["length", "slice"]
    )
    return numbered_df.withColumn("rank", F.col("before") + F.col("place"))


def pack_best_fit(
    pieces_df: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each row's `sequence_id` and `offset` in that sequence, replacing any existing columns.

    Rows whose `length` is null or not between 1 and `capacity` are not packed and get nulls.
    Sequences are numbered from 0 and filled contiguously from offset 0. Ties in length are broken
    by `key_cols`, which may contain nulls, and duplicate rows each get their own slot. The input is
    computed once, materialized and shuffled once. Empty input returns an empty DataFrame.
    """
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    items_df = materialized_df.select(
        valid_length.alias("length"),
        F.struct(*key_cols).alias("key"),
        F.struct("*").alias("row"),
    )
    histogram = dict(items_df.groupBy("length").count().collect())
    n_invalid = histogram.pop(None, 0)

    plan_df = create_local_dataframe(
        pieces_df.sparkSession, plan_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    ranked_df = _with_rank(items_df, histogram)
    slot_index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (ranked_df["length"] == plan_df["length"])
        & (slot_index >= 0)
        & (slot_index < F.col("n_pieces"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = (
        F.col("first_offset") + slot_index % F.col("per_sequence") * plan_df["length"]
    )
    packed_df = ranked_df.join(F.broadcast(plan_df), join_condition).select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
    invalid_df = materialized_df.where(valid_length.isNull())
    return (
        packed_df.unionByName(invalid_df, allowMissingColumns=True)
        if n_invalid
        else packed_df
    )
