"""Select an anchor symbol for each sliding window of words, based only on the window's content.

Recompression (Jeż, "Faster fully compressed pattern matching by recompression", 2012) alternates
two steps: it replaces each run of one symbol with a new symbol, then does the same for each pair of
a "left" and a "right" symbol. Here a symbol's `name` is a hash of its children, and one bit of the
hash determines its side, so all tasks derive the same symbols without a shared dictionary.

Identical passages are parsed identically except near their boundaries. To bound that effect, each
symbol tracks its context (`reach_start` to `reach_end`): the words inspected to form it. A symbol
is interior to a window that contains its context, and then appears in every occurrence of that
window. A window's anchor is its longest interior symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Each level uses a different bit of the hash to classify symbols as left or right.
_LEVELS = 64
_WINDOWS_AT_ONCE = 1 << 17

# An anchor's priority packs, from high bits to low: length, start (leftmost ranks first) and step.
_START_BITS, _STEP_BITS = 28, 8
_LAST_START = (1 << _START_BITS) - 1


class _Symbols(NamedTuple):
    """The symbol sequence at one level. A symbol spans the words from `start` to the next start."""

    name: np.ndarray
    start: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of integers using the SplitMix64 constants."""
    mixed = first * 0x9E3779B97F4A7C15 + second
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def _compress_runs(symbols: _Symbols, words: np.ndarray) -> tuple[_Symbols, np.ndarray]:
    """Collapse each run of equal symbols into one. Also return the indices of the new symbols."""
    is_boundary = np.ones(len(symbols.name) + 1, bool)
    is_boundary[1:-1] = symbols.name[1:] != symbols.name[:-1]
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    start = symbols.start[boundaries]

    # One word of context on each side proves a run is maximal if it differs from the word that
    # another repetition would put there. Otherwise the neighbour's full context is needed.
    reach_start = np.minimum(symbols.reach_start[first], start[:-1] - 1)
    reach_end = np.maximum(symbols.reach_end[last], start[1:] + 1)
    first_words = words[start[:-1]]
    last_words = words[start[1:] - 1]
    ambiguous = np.flatnonzero(last_words[:-1] == last_words[1:])
    reach_start[ambiguous + 1] = symbols.reach_start[last[ambiguous]]
    ambiguous = np.flatnonzero(first_words[:-1] == first_words[1:])
    reach_end[ambiguous] = symbols.reach_end[first[ambiguous + 1]]

    hashes = symbols.name[first]
    new_idx = np.flatnonzero(last > first)
    hashes[new_idx] = _hash_pair(
        hashes[new_idx], (last[new_idx] - first[new_idx]).astype(np.uint64)
    )
    return _Symbols(hashes, start, reach_start, reach_end), new_idx


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, np.ndarray]:
    """Merge each adjacent left-right symbol pair. Also return the indices of the new symbols."""
    is_left = symbols.name & 1 << level != 0
    is_merged = np.zeros(len(is_left) + 1, bool)
    is_merged[1:-1] = is_left[:-1] & ~is_left[1:]
    boundaries = np.flatnonzero(~is_merged)
    first = boundaries[:-1]

    # Merged or not, a left symbol depends on its successor and a right symbol on its predecessor.
    rightmost = first + is_left[first]
    reach_start = symbols.reach_start.take(rightmost - 1, mode="clip")
    reach_end = symbols.reach_end.take(rightmost, mode="clip")

    hashes = symbols.name[first]
    new_idx = np.flatnonzero(is_merged[1:][first])
    hashes[new_idx] = _hash_pair(hashes[new_idx], symbols.name[first[new_idx] + 1])
    return _Symbols(hashes, symbols.start[boundaries], reach_start, reach_end), new_idx


def _parse(words: np.ndarray, window: int) -> Iterator[tuple[_Symbols, np.ndarray]]:
    """Yield the symbols after each step, and the indices of new ones whose context fits a window."""
    positions = np.arange(len(words) + 1)
    symbols = _Symbols(words, positions, positions[:-1], positions[1:])
    for step in range(2 * _LEVELS):
        symbols, new_idx = (
            _compress_pairs(symbols, step // 2)
            if step % 2
            else _compress_runs(symbols, words)
        )
        fits = symbols.reach_end - symbols.reach_start <= window
        fits &= (symbols.reach_start >= 0) & (symbols.reach_end <= len(words))
        if not fits.any():
            return
        yield symbols, new_idx[fits[new_idx]]


def _compute_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    n_windows = len(words) - window + 1
    # Row r holds the highest candidate priority for the 2**r windows starting at each position.
    # Each window's initial candidate is its own first word.
    sparse_table = np.zeros((window.bit_length(), n_windows), np.int64)
    sparse_table[0] = (
        1 << _START_BITS | _LAST_START - np.arange(n_windows)
    ) << _STEP_BITS
    symbol_hashes = [words]
    symbol_keys = [np.arange(len(words))]

    for step, (symbols, new_idx) in enumerate(_parse(words, window), start=1):
        start = symbols.start[new_idx]
        length = symbols.start[new_idx + 1] - start
        priority = (length << _START_BITS | _LAST_START - start) << _STEP_BITS | step
        symbol_hashes.append(symbols.name[new_idx])
        symbol_keys.append(step << _START_BITS | start)

        first = np.maximum(symbols.reach_end[new_idx] - window, 0)
        end = np.minimum(symbols.reach_start[new_idx] + 1, n_windows)
        row = np.frexp(end - first)[1] - 1
        np.maximum.at(sparse_table.ravel(), row * n_windows + first, priority)
        np.maximum.at(
            sparse_table.ravel(), row * n_windows + end - (1 << row), priority
        )

    for row in reversed(range(len(sparse_table) - 1)):
        half, parent_row = 1 << row, sparse_table[row + 1]
        np.maximum(sparse_table[row], parent_row, out=sparse_table[row])
        np.maximum(
            sparse_table[row, half:], parent_row[:-half], out=sparse_table[row, half:]
        )

    max_priority = sparse_table[0]
    run_starts = np.flatnonzero(np.diff(max_priority, prepend=-1))
    start = _LAST_START - (max_priority >> _STEP_BITS & _LAST_START)
    anchor_keys = (
        max_priority[run_starts] & (1 << _STEP_BITS) - 1
    ) << _START_BITS | start[run_starts]
    anchors = np.concatenate(symbol_hashes)[
        np.searchsorted(np.concatenate(symbol_keys), anchor_keys)
    ]
    return np.repeat(anchors, np.diff(run_starts, append=n_windows)), start


def find_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor, given 64-bit word hashes.

    Words outside a window do not affect its anchor, so texts can be concatenated, and long inputs
    are parsed in overlapping chunks.
    """
    n_windows = max(len(words) - window + 1, 0)
    anchors = np.empty(n_windows, np.uint64)
    positions = np.empty(n_windows, np.int64)
    for offset in range(0, n_windows, _WINDOWS_AT_ONCE):
        chunk = slice(offset, offset + _WINDOWS_AT_ONCE)
        anchors[chunk], positions[chunk] = _compute_anchors(
            words[offset : chunk.stop + window - 1], window
        )
        positions[chunk] += offset
    return anchors, positions
