"""Tests for unigram encoding against a reference Viterbi search, and decoding against SentencePiece."""

import math
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanloom.llm.double_array import DoubleArrayTrie
from loanloom.llm.queries import sentencepiece_round_trip
from loanloom.llm.unigram import (
    SPACE_MARKER,
    UnigramModel,
    with_decoded_text,
    with_round_trip,
)
from loanloom.llm.vocabulary import with_token_ids
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import row_multiset


@pytest.fixture(scope="module")
def model_path(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return UnigramModel.from_file(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def encode_texts(model, texts) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_viterbi(
    text: str, pieces: dict[str, tuple[int, float]], first_byte_id: int
) -> list[int]:
    text, fallback_score = (
        text and " " + text,
        min(score for _, score in pieces.values()) - 10,
    )
    best_paths = [(0.0, [])] + [(-math.inf, [])] * len(text)
    for start in range(len(text)):
        for end in range(start + 1, min(start + 16, len(text)) + 1):
            if text[start:end] in pieces:
                *ids, score = pieces[text[start:end]]
            elif end == start + 1:
                ids, score = [
                    first_byte_id + byte for byte in text[start].encode()
                ], fallback_score
            else:
                continue
            if best_paths[start][0] + score > best_paths[end][0]:
                best_paths[end] = (
                    best_paths[start][0] + score,
                    best_paths[start][1] + ids,
                )
    return best_paths[-1][1]


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.binary(max_size=5))
def test_trie_finds_all_key_occurrences(keys, separator):
    entries = {key: n for n, key in enumerate(keys)}
    text = separator.join(keys)
    starts = np.arange(len(text))
    matches = DoubleArrayTrie(entries).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    expected = [
        (n, n + len(k), entries[k])
        for n in starts
        for k in keys
        if text.startswith(k, n)
    ]
    assert sorted(zip(*matches)) == sorted(expected)


@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abc é", max_size=30), max_size=4),
)
def test_small_vocabularies_with_ties_match_reference_viterbi(scores, texts):
    pieces = {
        piece: (256 + n, float(score))
        for n, (piece, score) in enumerate(scores.items())
    }
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in pieces
    ]
    model = UnigramModel(token_bytes, dict(pieces.values()), range(256))
    assert encode_texts(model, texts) == [
        reference_viterbi(text, pieces, 0) for text in texts
    ]


def test_sample_texts_match_reference_viterbi_and_decode_with_sentencepiece(
    model, library, small_dir
):
    pieces = {
        library.id_to_piece(piece_id).replace(SPACE_MARKER, " "): (piece_id, score)
        for piece_id, score in model.log_scores.items()
    }
    texts = [
        row["text"] for row in read_sample_rows(small_dir, "documents")[:30]
    ] + EDGE_CASE_TEXTS[1:]
    all_ids = encode_texts(model, texts)
    assert all_ids == [
        reference_viterbi(text, pieces, library["<0x00>"]) for text in texts
    ]
    assert [library.decode(ids) for ids in all_ids] == texts


def test_sample_documents_round_trip(spark, library, small_dir, tokenizer_dir):
    rows = sentencepiece_round_trip(spark, small_dir, tokenizer_dir).collect()
    expected = row_multiset(
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    )
    assert row_multiset((row.doc_id, row.decoded) for row in rows) == expected
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.restored and row.n_tokens == len(ids) > 0
        assert library.decode(ids) == row.decoded


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (20, generate_text(1, 400_000)),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "ids", "n_tokens", "computed"
    )
    decoded_df = with_decoded_text(with_token_ids(documents_df, model, end_id=2), model)
    expected = [(doc_id, text or "", "computed") for doc_id, text in rows]
    assert row_multiset(
        decoded_df.select("doc_id", "text", "computed")
    ) == row_multiset(expected)
    round_trip_df = with_round_trip(documents_df, model)
    assert row_multiset(
        round_trip_df.select("doc_id", "decoded", "computed")
    ) == row_multiset(expected)


def test_decodes_special_and_malformed_id_sequences(spark, model, library):
    sequences = [
        [1, library[f"{SPACE_MARKER}the"], 2],
        [library["a"], 0, 99_999],
        [library["<0xE2>"]],
    ]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in sequences] + [
        (None,),
        (b"\1\2",),
    ]
    decoded_df = with_decoded_text(
        create_local_dataframe(spark, rows, "ids binary").coalesce(1), model
    )
    assert [row.text for row in decoded_df.collect()] == [
        "the",
        "a ⁇  ⁇ ",
        "\ufffd",
        None,
        "",
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        with_decoded_text(
            with_token_ids(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
