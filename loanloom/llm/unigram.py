"""SentencePiece unigram encoding and decoding (Kudo, "Subword regularization", 2018).

A double-array trie finds all matching pieces in a text, and the Viterbi algorithm selects the
sequence with the highest total log score. Out-of-vocabulary characters can fall back to byte
pieces. U+2581 marks a space within a piece, and every text is prefixed with an extra space.

Texts are not normalized, and a literal U+2581 is encoded as bytes, so the round trip is lossless.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
)
from loanloom.llm.columns import sanitize_utf8, with_arrow_columns
from loanloom.llm.double_array import DoubleArrayTrie
from loanloom.llm.sharing import share
from loanloom.llm.vocabulary import ID_TYPE, Vocabulary

SPACE_MARKER = "▁"

_SPACE = ord(" ")
_UNKNOWN_TEXT = " ⁇ ".encode()
_BYTE_FALLBACK_ID = -1
# Byte fallback for a character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 256 * 1024


def _to_log_scores(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log scores using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum()).astype(np.float32).astype(np.float64)


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the ordered edges of the best path from 0 to `size`. Ties favor the longer last edge.

    Positions that no edge crosses split the lattice into independent segments. The computation is
    vectorized across segments: step n solves the nth position of each.
    """
    n_opened, n_closed = (
        np.bincount(pos, minlength=size + 1) for pos in (starts + 1, ends)
    )
    is_boundary = (n_opened - n_closed).cumsum() == 0
    segment_start = np.maximum.accumulate(np.where(is_boundary, np.arange(size + 1), 0))
    steps = ends - segment_start[starts]
    order = np.lexsort((-starts, steps))

    best_scores = np.full(size + 1, -np.inf)
    last_edge = np.zeros(size + 1, np.int64)
    for start, end in pairwise(
        np.flatnonzero(np.diff(steps[order], prepend=0, append=0))
    ):
        edges = order[start:end]
        sources, targets = starts[edges], ends[edges]
        path_scores = (
            np.where(is_boundary[sources], 0, best_scores[sources]) + scores[edges]
        )
        np.maximum.at(best_scores, targets, path_scores)
        is_best = path_scores == best_scores[targets]
        last_edge[targets[is_best]] = edges[is_best]

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[last_edge[positions]]
        positions = positions[~is_boundary[positions]]
    return last_edge[on_path]


class UnigramModel(Vocabulary):
    """Tokenizer built from the pieces and log scores of a byte-fallback SentencePiece model."""

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        log_scores: dict[int, float],
        byte_ids: Sequence[int],
    ) -> None:
        """Initialize from each id's decoded bytes, normal piece scores and each byte's token id."""
        super().__init__()
        self.log_scores = log_scores
        self._texts = pa.array([*piece_bytes, _UNKNOWN_TEXT], pa.large_binary())
        self._trie = DoubleArrayTrie(
            {piece_bytes[piece_id]: piece_id for piece_id in log_scores}
        )
        self._byte_ids = np.array(byte_ids)
        # `_BYTE_FALLBACK_ID` indexes the extra last score.
        self._scores = np.full(
            len(piece_bytes) + 1, min(log_scores.values()) - _FALLBACK_PENALTY
        )
        self._scores[list(log_scores)] = list(log_scores.values())
        # Splitting between two characters is safe if no piece contains the byte pair spanning them.
        bigrams = [
            a << 8 | b
            for piece_id in log_scores
            for a, b in pairwise(piece_bytes[piece_id])
        ]
        self._is_seam = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_seam[bigrams] = False

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load a `.model` file. The library is used only to list the pieces, not to encode."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")

        piece_ids = range(model.get_piece_size())
        special_pieces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_pieces |= {
            i: b"" for i in piece_ids if model.is_control(i) or model.is_unused(i)
        }
        special_pieces[model.unk_id()] = _UNKNOWN_TEXT
        pieces = (
            model.id_to_piece(i).replace(SPACE_MARKER, " ").encode() for i in piece_ids
        )
        piece_bytes = [special_pieces.get(i, piece) for i, piece in enumerate(pieces)]
        normal_ids = [i for i in piece_ids if i not in special_pieces]
        scores = _to_log_scores(np.array([model.get_score(i) for i in normal_ids]))
        return cls(piece_bytes, dict(zip(normal_ids, scores.tolist())), byte_ids)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._is_seam[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _viterbi(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' token ids and the token count of each chunk."""
        data, offsets = get_bytes_and_offsets(chunks)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        chunk_ends = offsets[np.searchsorted(offsets, char_starts, "right")]
        starts, ends, piece_ids = self._trie.matches(data, char_starts, chunk_ends)

        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts[1:], len(data))
        oov_starts = np.setdiff1d(char_starts, starts[ends == char_ends[starts]], True)
        starts = np.append(starts, oov_starts)
        ends = np.append(ends, char_ends[oov_starts])
        piece_ids = np.append(piece_ids, np.full(len(oov_starts), _BYTE_FALLBACK_ID))

        path = _viterbi_path(starts, ends, self._scores[piece_ids], len(data))
        starts = starts[path]
        ends = ends[path]
        piece_ids = piece_ids[path]
        counts = np.where(piece_ids == _BYTE_FALLBACK_ID, ends - starts, 1)
        positions = concat_ranges(starts, counts)
        ids = np.repeat(piece_ids, counts)
        ids = np.where(ids == _BYTE_FALLBACK_ID, self._byte_ids[data[positions]], ids)
        return ids, np.diff(np.searchsorted(positions, offsets))

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_slices = slices_by_size(
            pc.binary_length(chunks).to_numpy(), _LATTICE_BYTES
        )
        ids, counts = zip(
            *(self._viterbi(chunks[batch_slice]) for batch_slice in batch_slices)
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        has_text = np.diff(offsets) > 0
        prefixed = np.insert(data, offsets[:-1][has_text], _SPACE)
        return super().encode(
            to_binary_array(prefixed, offsets + lengths_to_offsets(has_text)), end_id
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, stripping the leading space added by `encode`."""
        data, piece_offsets = get_bytes_and_offsets(
            self._texts.take(np.minimum(ids, len(self._texts) - 1))
        )
        offsets = piece_offsets[offsets]
        has_prefix = (np.diff(offsets) > 0) & (
            np.append(data, 0)[offsets[:-1]] == _SPACE
        )
        return to_binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )


def with_decoded_text(
    df: DataFrame, model: UnigramModel, output_col: str = "text"
) -> DataFrame:
    """Decode the `ids` column from `with_token_ids` into `output_col`, replacing it if it exists.

    Null `ids` decode to null and empty `ids` to an empty string. Control ids are dropped, the
    unknown id and out-of-vocabulary ids decode to " ⁇ ", and byte pieces that form invalid
    UTF-8 decode to U+FFFD. Trailing bytes that do not form a complete id are ignored.
    """
    shared_model = share(df.sparkSession, model)

    def decode(sequences: pa.Array) -> list[pa.Array]:
        data, offsets = get_bytes_and_offsets(sequences)
        texts = shared_model.value.decode(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )
        return [pc.if_else(sequences.is_valid(), texts, None)]

    complete_ids = F.substring(
        "ids", 1, F.length("ids") - F.length("ids") % ID_TYPE.itemsize
    )
    decoded = with_arrow_columns(df, decode, [complete_ids], f"`{output_col}` binary")
    return decoded.withColumn(
        output_col, F.make_valid_utf8(F.col(output_col).cast("string"))
    )


def with_round_trip(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode `text` and decode it again for verification, adding `ids`, `n_tokens` and `decoded`.

    Equivalent to `with_token_ids` followed by `with_decoded_text`, but needs one Python worker per
    task instead of two. Existing columns with these names are replaced, and null text decodes to
    an empty string.
    """
    shared_model = share(documents.sparkSession, model)

    def encode_and_decode(texts: pa.Array) -> list:
        ids, offsets = shared_model.value.encode(texts)
        decoded = shared_model.value.decode(ids, offsets).cast(pa.string())
        return [to_binary_array(ids, offsets), np.diff(offsets), decoded]

    schema = "ids binary, n_tokens long, decoded string"
    return with_arrow_columns(
        documents, encode_and_decode, [sanitize_utf8("text")], schema
    )
