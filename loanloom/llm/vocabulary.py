"""Tokenize texts, caching token ids so that each distinct word is encoded only once.

The ids of each text are packed into one binary value as little-endian unsigned 32-bit integers,
the format that `numpy.frombuffer` and training data loaders read.
"""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.arrays import to_binary_array, get_bytes_and_offsets
from loanloom.llm.columns import sanitize_utf8, with_arrow_columns
from loanloom.llm.sharing import share

ID_TYPE = np.dtype("<u4")

# Together these limit the cache to about 100 MB per Python worker.
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32


class Vocabulary(ABC):
    """Base class for tokenizers that can split a text into chunks without changing its token ids.

    Most chunks in a corpus are repeated words, so their ids are served from a cache. A worker
    keeps the cache across tasks if the vocabulary is distributed with `share`.
    """

    def __init__(self) -> None:
        self._remembered: dict[bytes, bytes] = {}

    @abstractmethod
    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return whether a chunk may start at each byte after the first."""

    @abstractmethod
    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty UTF-8 chunks independently and return their token ids and offsets."""

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        keys = chunks.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._remembered.get, keys))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        if cache_misses:
            if len(self._remembered) + len(cache_misses) > _MAX_CACHED_CHUNKS:
                self._remembered.clear()
            ids, offsets = self._encode_chunks(chunks.take(cache_misses))
            encoded = to_binary_array(ids.astype(ID_TYPE), offsets).to_numpy(
                zero_copy_only=False
            )
            for i, chunk_ids in zip(cache_misses, encoded):
                results[i] = chunk_ids
                if len(keys[i]) <= _MAX_CACHED_CHUNK_BYTES:
                    self._remembered[keys[i]] = chunk_ids
        return pa.array(results, pa.large_binary())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending `end_id` to each text. Null counts as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, chunk_offsets = get_bytes_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int | None = None
) -> DataFrame:
    """Tokenize `text` without truncation, adding or replacing the `ids` and `n_tokens` columns.

    Null text is treated as empty and yields only `end_id`, if set. Rows are encoded independently.
    """
    shared_vocab = share(documents.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> list:
        ids, offsets = shared_vocab.value.encode(texts, end_id)
        return [to_binary_array(ids, offsets), np.diff(offsets)]

    return with_arrow_columns(
        documents, encode, [sanitize_utf8("text")], "ids binary, n_tokens long"
    )
