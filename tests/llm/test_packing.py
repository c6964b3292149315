"""Tests for sequence packing, checked against a naive best-fit decreasing implementation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.packing import tokenize_and_split, pack_best_fit, plan_slots
from loanloom.llm.queries import packed_pieces
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    unpack_token_ids,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import row_multiset, get_physical_plan


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    """Pack pieces one at a time and return each sequence's fill level, in ascending order."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + length)
    return sorted(fills)


def get_contiguous_fills(placements) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous and return sorted fill levels."""
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


def assert_packed_by_best_fit(rows, capacity: int) -> None:
    fills = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == best_fit_decreasing([row.length for row in rows], capacity)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for sequence, slot_index in (
            divmod(n, slots.per_sequence) for n in range(slots.n_pieces)
        )
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_fills(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9, 10**10) for length in range(1, 1025)}
    plan = plan_slots(histogram, 1024)
    assert sum(slots.n_pieces for slots in plan) == sum(histogram.values())
    assert len(plan) < 10_000


def test_splits_and_packs_sample_documents(spark, small_dir, library_ids):
    expected = []
    for document in read_sample_rows(small_dir, "documents"):
        ids = np.array([*library_ids(document["text"]), 2], "<u4")
        starts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids), 1024)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (document["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    rows = packed_pieces(spark, small_dir).collect()
    assert row_multiset(row[:5] for row in rows) == row_multiset(expected)
    assert_packed_by_best_fit(rows, 1024)


def test_edge_case_rows_preserve_all_token_ids(spark, vocabulary, library_ids):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_text(1, 20_000)),
        (21, " a" * 15),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, [*texts, (30, "x"), (30, "x")]), "length", "piece"
    )
    pieces = with_extra_columns(
        tokenize_and_split(documents, vocabulary, 16, 2), "rank", "row", "offset"
    )
    rows = pack_best_fit(pieces, 16).collect()

    assert_packed_by_best_fit(rows, 16)
    assert {(row["rank"], row["row"], row["odd.name"]) for row in rows} == {
        ("rank", "row", "odd.name")
    }
    assert [row.piece for row in rows if row.doc_id in (21, 30)] == [0, 0, 0]
    for doc_id, text in texts:
        doc_pieces = sorted(
            (row.piece, row.ids) for row in rows if row.doc_id == doc_id
        )
        assert unpack_token_ids(b"".join(ids for _, ids in doc_pieces)) == [
            *library_ids(text),
            2,
        ]


def test_ranks_skewed_lengths_across_partitions_and_keeps_invalid_lengths(spark):
    lengths = [7] * 1000 + list(range(1, 21)) * 5 + [None, 0, 21]
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces = create_local_dataframe(spark, rows, "doc_id long, piece int, length int")
    packed = pack_best_fit(pieces, 20)
    rows = packed.collect()

    assert_packed_by_best_fit([row for row in rows if row.offset is not None], 20)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 21}
    assert "SinglePartition" not in get_physical_plan(packed)
    assert row_multiset(pack_best_fit(pieces.repartition(5), 20)) == row_multiset(rows)


def test_empty_input_produces_no_pieces(spark, vocabulary):
    pieces = tokenize_and_split(make_documents_df(spark, []), vocabulary, 16, 2)
    assert pack_best_fit(pieces, 16).collect() == []
