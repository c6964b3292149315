"""Round-trip tests for tokenization, Simple-8b encoding and token files."""

import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from loanloom.llm import simple8b
from loanloom.llm.byte_bpe import ByteLevelBpe
from loanloom.llm.queries import token_file_index
from loanloom.llm.token_files import Shard, read_token_files, write_token_files
from loanloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    unpack_token_ids,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)

SPACES = " \n\t\r\x1f\x85\xa0\N{LINE SEPARATOR}"
FRAGMENTS = [*SPACES, *".,!?\")'stdÄé7東", "  ", "'ll", "the", "<|endoftext|>"]
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_chunking_and_caching_preserve_token_ids(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_rejects_tokenizer_with_normalizer(tokenizer_dir):
    with pytest.raises(ValueError):
        ByteLevelBpe(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


@given(RUNS)
def test_simple8b_blocks_decode_independently(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate(
        [*parts, np.array([2**60 - 2, 2**60 - 1, 2**64 - 1], np.uint64)]
    )
    words, block_starts = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    for block, (start, end) in enumerate(pairwise([*block_starts, len(words)])):
        expected = values[block * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES]
        assert simple8b.decode(words[start:end]).tolist() == expected.tolist()


def test_simple8b_packs_max_values_per_word():
    values = [0] * 240 + [1] * 60 + [1, 2, 3, 2**15 - 1] + [2**15, 5, 6] + [2**32 - 1]
    words, _ = simple8b.encode(np.array(values, np.uint32))
    assert (words >> 60).tolist() == [0, 2, 12, 13, 15]
    assert words[2] == 12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1


def test_sample_documents_round_trip_in_doc_id_order(spark, small_dir, library_ids):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    )
    token_ids = [np.array([*library_ids(text), 2], "<u4") for _, text in documents]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(documents, starts, token_ids)
    ]
    assert sorted(map(tuple, token_file_index(spark, small_dir).collect())) == expected


def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, configure, vocabulary, library_ids
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (40, "same"),
        (40, "same"),
    ]
    rows += [(41, generate_text(1, 60_000)), (2**63 - 1, "greatest")]
    output_dir = str(tmp_path / "token files 100%")
    documents_df = with_extra_columns(
        make_documents_df(spark, rows[::-1]), "ids", "start", "file"
    )
    shards = write_token_files(documents_df, output_dir, vocabulary, end_id=2).collect()
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    assert len(shards) > 2 and sum(shard.n_documents for shard in shards) == len(rows)
    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows[:-1]] == [
        row.start for row in stored_rows[1:]
    ]

    largest_shard = max(shards, key=lambda shard: shard.n_tokens)
    assert largest_shard.n_bytes < 2.2 * largest_shard.n_tokens
    with open(os.path.join(output_dir, largest_shard.file), "rb") as file:
        shard = Shard(file)
        assert (
            shard.ids(5000, 7000).tolist()
            == shard.ids(0, shard.n_tokens)[5000:7000].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, vocabulary)


def test_empty_input_writes_no_files(spark, tmp_path, vocabulary):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), vocabulary
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_failed_task_attempt_leaves_no_partial_output(spark, tmp_path):
    class FailOnceVocabulary(Vocabulary):
        def _may_cut(self, data):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this failure is part of the test")
            return np.ones(len(data) - 1, bool)

        def _encode_chunks(self, chunks):
            return np.array([ord(chunk.as_py()) for chunk in chunks]), np.arange(
                len(chunks) + 1
            )

    write_token_files(
        make_documents_df(spark, [(1, "ab"), (2, "c")]),
        str(tmp_path),
        FailOnceVocabulary(),
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == [
        (1, [97, 98]),
        (2, [99]),
    ]


def test_rejects_truncated_shard_file(tmp_path):
    (path := tmp_path / "cut.s8b").write_bytes(bytes(100))
    with path.open("rb") as file, pytest.raises(ValueError):
        Shard(file)
