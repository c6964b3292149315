"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loanloom.llm.bit_slices import find_near_pairs
from loanloom.llm.queries import simhash_groups
from loanloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    table_masks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import row_multiset


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4])
        for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fp: {fp} for _, fp in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 4:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (n for n, doc_fp in fingerprints if doc_fp in groups[fp] and n is not None),
            default=None,
        )

    return [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints]


def generate_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts that each differ from the previous by one word, so the first and last are dissimilar."""
    rng = random.Random(0)
    words = generate_text(1, 400).split()
    texts = []
    for n in range(count):
        words[rng.randrange(len(words))] = f"edit{n}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_find_near_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    centroids = [rng.getrandbits(64) for _ in range(5)]
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(700))
    values = [
        rng.choice(centroids) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    bucket_ends = np.repeat([1, 64, 70, 700], [1, 63, 6, 630])
    batches = find_near_pairs(np.array(values, np.uint64), bucket_ends, radius)
    expected = [
        (i, j)
        for i in range(700)
        for j in range(i + 1, bucket_ends[i])
        if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize("count, n_tables", [(10**3, 5), (10**9, 15), (10**11, 35)])
def test_near_fingerprints_share_a_bucket_at_any_corpus_size(count, n_tables):
    masks = table_masks(count, 4, 4096)
    rng = random.Random(0)
    assert len(masks) == n_tables
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(diff_bits & mask == 0 for mask in masks)


def test_sample_document_groups_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    assert row_multiset(simhash_groups(spark, small_dir)) == row_multiset(
        brute_force(rows)
    )


def test_groups_match_brute_force_with_edge_cases_and_sliced_buckets(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE"),
        (21, "ÄÖÜ"),
        (22, "äöü"),
        (23, generate_text(2, 70_000)),
    ]
    rows += [(None, "alone"), (None, "one"), (24, "twice"), (24, "twice")]
    rows += [
        *enumerate(generate_near_duplicate_chain(80), 100),
        *((200 + n, generate_text(3, 50)) for n in range(50)),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "bits", "fingerprint", "component_id"
    )
    assert row_multiset(
        find_near_duplicate_groups(documents_df, 4, 4, slice_rows=3)
    ) == row_multiset(brute_force(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(4, 2000)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text.upper()),
        (None, "alone"),
        (8, None),
    ]
    rows += [(9, " "), (7, "twice"), (7, "twice"), (7, "the same id for another text")]
    rows += [(None, "zero is an id"), (0, "zero is an id")]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "id", "text_hash", "first"
    )
    deduplicated_df = drop_near_duplicates(documents_df, 4, 4)
    assert deduplicated_df.columns == documents_df.columns
    expected = [rows[n] for n in (1, 3, 4, 6, 8, 10)]
    assert row_multiset(deduplicated_df) == row_multiset(
        (*row, "id", "text_hash", "first", "odd.name") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(make_documents_df(spark, []), 4, 4).collect() == []
    )
