"""SimHash arithmetic on 64-bit words."""

import numpy as np

from basketry.kernels.arrays import concat_ranges
from basketry.llm.kernels.batches import lengths_to_offsets

_ONE = np.uint64(1)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
_ALL_BITS_MASK = _LOW_BIT_MASKS[64]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of hashes. Ties resolve to 0."""
    is_nonempty = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][is_nonempty]
    thresholds = (lengths[is_nonempty] // 2).astype(np.uint64)
    majority = np.zeros(len(lengths), np.uint64)
    scratch = np.empty_like(hashes)
    for bit in np.arange(32, dtype=np.uint64):
        # Count two bit positions per sum, one in each 32-bit half of the word.
        np.bitwise_and(
            np.right_shift(hashes, bit, out=scratch),
            np.uint64(1 << 32 | 1),
            out=scratch,
        )
        counts = np.add.reduceat(scratch, starts)
        low = (counts & _LOW_BIT_MASKS[32]) > thresholds
        high = (counts >> 32) > thresholds
        majority[is_nonempty] |= (
            low.astype(np.uint64) | high.astype(np.uint64) << 32
        ) << bit
    return majority


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < ends[i]`` whose fingerprints have Hamming distance at most ``radius``.

    Each bit-plane word holds one bit from a block of 64 fingerprints, so one operation updates 64 distances. Distances
    accumulate in bit-sliced counters, initialized to overflow when they exceed the radius. A block is pruned as soon
    as all its counters have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    n_blocks = (ends[rows] - 1) // 64 - (rows + 1) // 64 + 1
    row, block = np.repeat(rows, n_blocks), concat_ranges((rows + 1) // 64, n_blocks)
    excluded_mask = (
        _LOW_BIT_MASKS[np.clip(row + 1 - 64 * block, 0, 64)]
        | ~_LOW_BIT_MASKS[np.clip(ends[row] - 64 * block, 0, 64)]
    )
    counters = [
        np.full(len(row), _LOW_BIT_MASKS[0 if radius >> digit & 1 else 64])
        for digit in _counter_bit_range(radius)
    ]

    for bit in range(0, 64, 2):
        query_bits = fingerprints[row] >> bit
        low_diff = planes[bit, block] ^ -(query_bits & _ONE)
        high_diff = planes[bit + 1, block] ^ -(query_bits >> _ONE & _ONE)
        counters[0], carry = _carry_save_add(counters[0], low_diff, high_diff)
        for digit in range(1, len(counters)):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        excluded_mask |= carry
        if not (has_candidates := excluded_mask != _ALL_BITS_MASK).all():
            row, block, excluded_mask, *counters = (
                column[has_candidates]
                for column in (row, block, excluded_mask, *counters)
            )

    match_indices, lane = np.nonzero(_bits(~excluded_mask))
    return row[match_indices], 64 * block[match_indices] + lane


def _counter_bit_range(radius: int) -> range:
    return range(max(1, radius.bit_length()))


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: row ``b`` holds bit ``b`` of every fingerprint, packed 64 per word."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )
