"""Store a tokenized corpus as Simple-8b files, sorted by ascending `doc_id`.

Each task writes one shard, and the shards sorted by file name form a single token stream. A shard
consists of little-endian 64-bit words:

    ids        the Simple-8b encoded token ids of all documents in the shard
    blocks     the word offset of each block of ids, followed by the word count of the ids section
    steps      Simple-8b: delta-encoded doc_id values, modulo 2**64
    lengths    Simple-8b: the token count of each document
    trailer    the fields of `_Trailer`
"""

import os
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.llm import simple8b
from loanloom.llm.arrays import to_binary_array, lengths_to_offsets, slices_by_size
from loanloom.llm.columns import map_arrow_batches, sanitize_utf8
from loanloom.llm.sharing import share
from loanloom.llm.simple8b import BLOCK_VALUES
from loanloom.llm.task_files import create_file, create_folder, list_files, open_file
from loanloom.llm.vocabulary import ID_TYPE, Vocabulary
from loanloom.sources.scratch import shuffle_file_cleanup, materialize

_WORD = np.dtype("<u8")
_MAGIC = int.from_bytes(b"S8BTOK01", "little")
_IDS_PER_READ = 1024 * BLOCK_VALUES


class _Trailer(NamedTuple):
    blocks_at: int
    steps_at: int
    lengths_at: int
    trailer_at: int
    n_tokens: int
    n_null_ids: int
    magic: int = _MAGIC


class _ShardWriter:
    """Streaming shard writer that buffers token ids only until they fill a block."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._position = stream, 0
        self._pending = np.empty(0, ID_TYPE)
        self._block_starts = []
        self._doc_ids = []
        self._lengths = []

    def _write(self, words) -> int:
        start = self._position
        self._stream.write(np.asarray(words).astype(_WORD).tobytes())
        self._position += len(words)
        return start

    def _write_ids(self, ids: np.ndarray) -> None:
        words, block_starts = simple8b.encode(ids)
        self._block_starts.append(block_starts + self._write(words))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        # Copy the array, because a slice of a batch would keep the batch's texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        self._write_ids(full_blocks)

    def finish(self) -> dict:
        self._write_ids(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        lengths = np.concatenate(self._lengths)
        deltas = np.diff(doc_ids.drop_null().to_numpy(), prepend=0)
        trailer = _Trailer(
            blocks_at=self._write(
                np.concatenate([*self._block_starts, [self._position]])
            ),
            steps_at=self._write(simple8b.encode(deltas.view(np.uint64))[0]),
            lengths_at=self._write(simple8b.encode(lengths.view(np.uint64))[0]),
            trailer_at=self._position,
            n_tokens=int(lengths.sum()),
            n_null_ids=doc_ids.null_count,
        )
        self._write(trailer)
        n_bytes = self._position * _WORD.itemsize
        return {
            "n_documents": len(lengths),
            "n_tokens": trailer.n_tokens,
            "n_bytes": n_bytes,
        }


class Shard:
    """Random-access reader for the token ids in one shard file."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        n_words = file.seek(0, os.SEEK_END) // _WORD.itemsize
        fields = self._words(max(n_words - len(_Trailer._fields), 0), n_words).tolist()
        if len(fields) < len(_Trailer._fields) or fields[-1] != _MAGIC:
            raise ValueError("not a whole token shard")
        self._trailer = _Trailer(*fields)
        self.n_tokens = self._trailer.n_tokens

    def _words(self, start: int, end: int) -> np.ndarray:
        self._file.seek(start * _WORD.itemsize)
        return np.frombuffer(self._file.read((end - start) * _WORD.itemsize), _WORD)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return each document's `doc_id` and the documents' token offsets within the shard."""
        trailer = self._trailer
        deltas = simple8b.decode(self._words(trailer.steps_at, trailer.lengths_at))
        lengths = simple8b.decode(
            self._words(trailer.lengths_at, trailer.trailer_at), np.int64
        )
        non_null_ids = pa.array(deltas.cumsum().view(np.int64))
        doc_ids = pa.concat_arrays(
            [pa.nulls(trailer.n_null_ids, pa.int64()), non_null_ids]
        )
        return doc_ids, lengths_to_offsets(lengths)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"{start}:{end} is not within the shard's {self.n_tokens} ids"
            )
        start_block = start // BLOCK_VALUES
        end_block = -(-end // BLOCK_VALUES)
        index_offset = self._trailer.blocks_at
        block_starts = self._words(
            index_offset + start_block, index_offset + end_block + 1
        ).tolist()
        ids = simple8b.decode(self._words(block_starts[0], block_starts[-1]), ID_TYPE)
        return ids[
            start - start_block * BLOCK_VALUES : end - start_block * BLOCK_VALUES
        ]


def write_token_files(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Tokenize the `text` column into shards in a new folder and return one row per shard.

    Returns `file`, `n_documents`, `n_tokens` and `n_bytes`. Null text is treated as empty, and null
    `doc_id` values sort first. Rows with a duplicate `doc_id` are all written, ordered by a hash of
    their text. Other columns are ignored. Empty input produces an empty folder.
    """
    spark = documents.sparkSession
    shared_vocab = share(spark, vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"tokens-{TaskContext.get().partitionId():08d}.s8b"
        with create_file(folder, filename) as stream:
            writer = _ShardWriter(stream)
            for batch in chain([first_batch], batches):
                writer.add(
                    batch["doc_id"], *shared_vocab.value.encode(batch["text"], end_id)
                )
            summary = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": filename, **summary}])

    # Sort before tokenizing: texts are smaller than their token ids, and the sampling pass of range
    # partitioning would otherwise tokenize everything a second time.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("text").cast("string"), F.col("doc_id").cast("long"))
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "file string, n_documents long, n_tokens long, n_bytes long"
    shards = map_arrow_batches(
        sorted_df.withColumn("text", sanitize_utf8("text")), write_shard, schema
    )
    create_folder(folder)
    with shuffle_file_cleanup(spark):
        return materialize(shards)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            yield pa.record_batch({"path": [path], "n_tokens": [Shard(file).n_tokens]})


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as file:
            shard = Shard(file)
            doc_ids, offsets = shard.documents()
            for doc_slice in slices_by_size(np.diff(offsets), _IDS_PER_READ):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                columns = [
                    doc_ids[doc_slice],
                    row["start"] + bounds[:-1],
                    np.diff(bounds),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`."""
    paths = list_files(spark, folder, "*.s8b").select("path")
    token_counts = paths.mapInArrow(_count_tokens, "path string, n_tokens long")
    # This unpartitioned window only processes one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("path")) - F.col("n_tokens")
    shards = token_counts.select("path", start_offset.alias("start"))
    return shards.repartition(max(len(paths.inputFiles()), 1)).mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
