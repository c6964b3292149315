"""Byte-level BPE tokenization backed by the `tokenizers` library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from loanloom.llm.vocabulary import Vocabulary

# The library slows down on long inputs because the working set no longer fits in the CPU cache.
_CHUNKS_PER_INPUT = 128


def _byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class ByteLevelBpe(Vocabulary):
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Before applying merges, the pre-tokenizer splits text into runs of letters, digits, punctuation
    or whitespace. Two kinds of boundary always end a run, regardless of context: the start of
    whitespace, and punctuation after an ASCII letter. Texts are split only at these boundaries.
    """

    def __init__(self, path: str) -> None:
        """Load a `tokenizer.json` file, which only needs to exist on the driver."""
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = self._token_bytes = None

        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves text unchanged"
            )

        # Never split inside an added token such as <|endoftext|>.
        reserved = {byte for token in added for byte in token["content"].encode()}
        spaces = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
        not_space_end = ~_byte_mask(space[-1] for space in spaces)
        is_letter = _byte_mask(byte for byte in range(128) if chr(byte).isalpha())
        is_space = _byte_mask(set(b" \t\r\n") - reserved)
        is_punctuation = _byte_mask(set(b'.,;:!?")') - reserved)
        # Lookup tables with one bit per boundary kind, set for bytes that may precede or follow it.
        self._before = (not_space_end + 2 * is_letter).astype(np.uint8).tobytes()
        self._after = (is_space + 2 * is_punctuation).astype(np.uint8).tobytes()

    def __getstate__(self) -> dict:
        return self.__dict__ | {
            "_tokenizer": None,
            "_token_bytes": None,
            "_remembered": {},
        }

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        before = np.frombuffer(text.translate(self._before), np.uint8)
        after = np.frombuffer(text.translate(self._after), np.uint8)
        return (before[:-1] & after[1:]) != 0

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._load()
        # Chunks that meet at a safe split point can be concatenated without changing their tokens.
        data, offsets = get_bytes_and_offsets(chunks)
        split_mask = np.ones(len(offsets), bool)
        split_mask[1:-1] = ~self._may_cut(data)[offsets[1:-1] - 1]
        split_mask[::_CHUNKS_PER_INPUT] = True
        inputs = (
            to_binary_array(data, offsets[split_mask]).cast(pa.string()).to_pylist()
        )
        token_ids = []
        for text in inputs:
            token_ids += self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        # Each byte belongs to exactly one token, so token lengths recover the chunk boundaries.
        ids = np.array(token_ids, np.int64)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
