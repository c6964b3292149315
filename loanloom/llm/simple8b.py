"""Simple-8b word-aligned coding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word are a selector that gives the number of values packed into the
other 60 bits. Words never cross a block of `BLOCK_VALUES` values, so block offsets allow random
access and encoding can be vectorized across blocks. A value too large for 60 bits is escaped: an
all-ones marker word is followed by the value's two halves, one per word.
"""

import numpy as np

from loanloom.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SINGLE_VALUE_SELECTOR = len(WIDTHS) - 1
_ESCAPE = 2**64 - 1
_MIN_ESCAPED_VALUE = 2**60 - 1


def _choose_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    selectors = np.full(blocks.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    rolling_max = blocks
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:, :-n_extra], rolling_max[:, n_extra:])
        fits = rolling_max < 2 ** WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK_VALUES != 0) & (positions < n_values)]
    return np.flatnonzero(is_start)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 or uint64 values, returning the packed words and each block's word offset."""
    # Pad the last block with a value too large to share a word with any other.
    padding = np.full(
        -len(values) % BLOCK_VALUES, np.iinfo(values.dtype).max, values.dtype
    )
    selectors = _choose_selectors(
        np.concatenate([values, padding]).reshape(-1, BLOCK_VALUES)
    )
    starts = _find_word_starts(selectors, len(values))
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        packed = words[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector] if width else 0):
            packed |= values[slot:][offsets].astype(np.uint64) << slot * width
        words[word_idx] = packed

    escape_idx = np.searchsorted(starts, np.flatnonzero(values >= _MIN_ESCAPED_VALUE))
    escaped_values = values[starts[escape_idx]].astype(np.uint64)
    halves = (
        np.column_stack([escaped_values >> 32, escaped_values & 0xFFFFFFFF]).ravel()
        | _SINGLE_VALUE_SELECTOR << 60
    )
    words[escape_idx] = _ESCAPE
    words = np.insert(words, np.repeat(escape_idx + 1, 2), halves)

    block_starts = np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES))
    return words, block_starts + 2 * np.searchsorted(escape_idx, block_starts)


def decode(words: np.ndarray, dtype=np.uint64) -> np.ndarray:
    """Decode any number of complete blocks, unpacking words with the same selector together."""
    selectors = (words >> 60).astype(np.uint8)
    escape_idx = np.flatnonzero(words == _ESCAPE)
    counts = COUNTS[selectors]
    counts[escape_idx + 1] = counts[escape_idx + 2] = 0
    starts = lengths_to_offsets(counts)

    values = np.zeros(starts[-1], dtype)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero((selectors == selector) & (counts > 0))
        offsets = starts[word_idx]
        packed = words[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector] if width else 0):
            values[slot:][offsets] = packed >> slot * width & 2**width - 1
    values[starts[escape_idx]] = (
        words[escape_idx + 1] << 32 | words[escape_idx + 2] & 0xFFFFFFFF
    )
    return values
