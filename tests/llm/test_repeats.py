"""Tests for repeated passage removal, checked against a brute-force count of every window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import recompression
from loanloom.llm.queries import repeated_passage_removal
from loanloom.llm.recompression import find_window_anchors
from loanloom.llm.repeats import drop_repeated_passages, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import row_multiset

TOKEN_HASHES = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
PERIODIC_PATTERNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 12))
)


def brute_force(rows, window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for _, w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for (doc_id, words), doc_ngrams in zip(tokenized, ngrams):
        removed_indices = {
            i + n
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def summary(cleaned) -> list[tuple]:
    return [
        (row.doc_id, *row.repeats[:2], tuple((row.text or "").encode().split()))
        for row in cleaned
    ]


@given(PERIODIC_PATTERNS, st.integers(1, 40), st.integers(0, 1000))
def test_anchor_depends_only_on_its_window(patterns, window, token_offset):
    hashes = TOKEN_HASHES[
        [token_offset + word for pattern, count in patterns for word in pattern * count]
    ]
    anchor_ids, positions = find_window_anchors(hashes, window)
    for start in range(0, len(anchor_ids), 7):
        single_window = find_window_anchors(hashes[start : start + window], window)
        assert (anchor_ids[start], positions[start] - start) == (
            single_window[0][0],
            single_window[1][0],
        )


def test_anchors_are_sparse_and_independent_of_chunk_size(monkeypatch):
    anchor_ids, positions = find_window_anchors(TOKEN_HASHES, 35)
    assert np.count_nonzero(np.diff(anchor_ids)) < len(TOKEN_HASHES) / 7
    monkeypatch.setattr(recompression, "_WINDOWS_AT_ONCE", 1000)
    np.testing.assert_equal(
        find_window_anchors(TOKEN_HASHES, 35), (anchor_ids, positions)
    )


def test_sample_documents_match_reference_sql(spark, small_dir):
    assert_agrees_with_sql(spark, repeated_passage_removal, small_dir, "documents")


@pytest.mark.parametrize("window, alphabet", [(1, 400), (6, 4), (12, 2)])
def test_small_vocabulary_texts_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    words = [f"w{n}" for n in range(alphabet)]
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(60)))) for n in range(60)]
    cleaned = remove_repeats(make_documents_df(spark, rows), window).collect()
    assert row_multiset(summary(cleaned)) == row_multiset(brute_force(rows, window))


def test_edge_case_rows_and_hot_passage_match_brute_force(spark):
    hot_passage = generate_text(1, 60)
    below_threshold = generate_text(2, 34)
    at_threshold = generate_text(3, 35)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "la " * 35),
        (21, "lo " * 36),
        (22, "a b c " * 40),
    ]
    rows += [
        (30, generate_text(30, 50)),
        (30, generate_text(30, 50)),
        (31, generate_text(31, 50)),
        (31, hot_passage),
    ]
    rows += [
        (None, generate_text(32, 40)),
        (None, f"start {hot_passage}"),
        (33, generate_text(33, 150_000) + " " + hot_passage),
    ]
    rows += [
        (40 + n, f"x{n} {below_threshold} y{n} {at_threshold} z{n}") for n in range(2)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, n)}\n{hot_passage}\t{generate_text(300 + n, 9)}",
        )
        for n in range(100)
    ]
    documents = with_extra_columns(
        make_documents_df(spark, rows), "id", "ALL", "once", "_key_bit", "repeats"
    )
    cleaned = remove_repeats(documents, 35)
    assert cleaned.columns == documents.columns

    cleaned = cleaned.collect()
    assert row_multiset(summary(cleaned)) == row_multiset(brute_force(rows, 35))
    assert {(row.id, row.ALL, row.once) for row in cleaned} == {("id", "ALL", "once")}
    assert all(
        (row.doc_id, row.text) in rows for row in cleaned if not row.repeats.n_removed
    )


def test_preserves_whitespace_and_drops_fully_removed_documents(spark):
    rows = [
        (1, " one\n\ntwo  a b\tc three\n"),
        (2, "four \n a  b c\n"),
        (3, "a b c"),
        (4, None),
    ]
    documents = make_documents_df(spark, rows)
    spans = {
        row.doc_id: row.repeats.spans for row in remove_repeats(documents, 3).collect()
    }
    assert spans == {1: [(2, 5)], 2: [(1, 4)], 3: [(0, 3)], 4: []}
    cleaned = drop_repeated_passages(documents, 3)
    assert row_multiset(cleaned) == row_multiset(
        [(1, " one\n\ntwo  three\n"), (2, "four"), (4, None)]
    )


def test_empty_input_produces_empty_output(spark):
    assert remove_repeats(make_documents_df(spark, []), 35).collect() == []
