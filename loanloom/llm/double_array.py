"""Double-array trie for byte strings (Aoe, "An efficient digital search algorithm", 1989)."""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np


class DoubleArrayTrie:
    """Trie where byte b transitions from state s to t = base[s] + b if check[t] == s. Root is 0."""

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        """Build the trie from non-empty keys with non-negative values."""
        bases, checks, values = {}, {}, {}
        # Child slots start at 256 so that no base is negative.
        occupied, search_from = bytearray(b"\1" * 256), 0
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue

            # A single child takes the first free slot. Multiple children go near the array's end.
            occupied.extend(bytes(occupied.rindex(1) + 258 - len(occupied)))
            search_from = occupied.index(0, search_from)
            slot = (
                search_from
                if len(children) == 1
                else max(search_from, len(occupied) - 512)
            )
            min_byte = min(children)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)

            bases[state] = slot - min_byte
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], checks[child] = 1, state
                stack.append((child, depth + 1, group))

        self.base = np.zeros(len(occupied) + 256, np.int32)
        self.check, self.value = np.full((2, len(self.base)), -1, np.int32)
        for array, by_state in (
            (self.base, bases),
            (self.check, checks),
            (self.value, values),
        ):
            array[list(by_state)] = list(by_state.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of each key matching at a start and within its limit.

        The traversal is vectorized over all start positions and advances one byte per step.
        """
        results = [np.empty((3, 0), np.int64)]
        states = np.zeros(len(starts), np.int64)
        positions = starts
        while len(states):
            next_states = self.base[states] + data.take(positions, mode="clip")
            active = np.flatnonzero(
                (self.check[next_states] == states) & (positions < limits)
            )
            states = next_states[active]
            positions = positions[active] + 1
            starts, limits = starts[active], limits[active]
            matched = np.flatnonzero(self.value[states] >= 0)
            results.append(
                np.stack(
                    [starts[matched], positions[matched], self.value[states[matched]]]
                )
            )
        return tuple(np.concatenate(results, axis=1))
