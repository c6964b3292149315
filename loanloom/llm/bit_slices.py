"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Fingerprints are stored as bit planes: in a block of 64 fingerprints, word b holds bit b of each,
one per lane. The distances from a probe to a block accumulate in bit-sliced counters, where word n
holds bit n of all 64 counts.
"""

from collections.abc import Iterator

import numpy as np

from loanloom.llm.arrays import slices_by_size, concat_ranges

LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 16_384


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of 64 bits into a word, least significant bit first."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that row b holds bit b of all of them, one word per block."""
    bits = to_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return from_bits(bits.T.reshape(64, -1, LANES))


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by `lane_masks`.

    Returns the indices of the comparisons with any lane within the radius, and masks of those lanes.
    """
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    n_bits = max(radius.bit_length(), 1)
    bias = 2**n_bits - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> n & 1)) for n in range(n_bits)
    ]
    indices = np.arange(len(probes))

    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes and propagates a single carry.
        parity = diff_a ^ diff_b
        carry = diff_a & diff_b | parity & counters[0]
        counters[0] ^= parity
        for n in range(1, n_bits):
            counters[n], carry = counters[n] ^ carry, counters[n] & carry
        lane_masks = lane_masks & ~carry

        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks, *counters = (
                values[active]
                for values in (indices, probes, blocks, lane_masks, *counters)
            )
    return indices, lane_masks


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ends[i] within Hamming distance `radius`."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
    first_blocks = (probes + 1) // LANES
    n_blocks = (ends[probes] - 1) // LANES - first_blocks + 1

    for batch in slices_by_size(n_blocks, _COMPARISON_BATCH_SIZE):
        probe = np.repeat(probes[batch], n_blocks[batch])
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        skip_low = np.maximum(probe + 1 - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - ends[probe], 0).astype(np.uint64)
        masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)

        matches, masks = _find_lanes_within_radius(
            planes, fingerprints[probe], block, masks, radius
        )
        match_idx, lane = np.nonzero(to_bits(masks))
        yield probe[matches[match_idx]], block[matches[match_idx]] * LANES + lane
