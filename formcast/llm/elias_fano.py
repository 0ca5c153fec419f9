"""Elias-Fano encoding of sorted integers, using about 2 + log2(mean gap) bits per value.

The low bits of all values are bit-packed. The high bits select a bucket, and bucket sizes are
unary-coded: a zero starts each bucket, followed by a one for each value in it (Elias, 1974;
Fano, 1971). Both parts are searched in place, without decoding.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
)
_HEADER_WORDS = 3


def encode(ascending: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of non-negative integers."""
    values = np.ascontiguousarray(ascending, "<i8")
    num_low_bits = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
    num_buckets = (int(values[-1]) >> num_low_bits) + 1
    # Two extra zeros delimit an empty sentinel bucket for searches past the last value.
    high = np.zeros(-(-(len(values) + num_buckets + 2) // 64) * 64, bool)
    high[(values >> num_low_bits) + np.arange(1, len(values) + 1)] = True
    low_bytes = values.view(np.uint8).reshape(-1, 8)[:, : -(-num_low_bits // 8)]
    low = np.unpackbits(low_bytes, axis=1, count=num_low_bits, bitorder="little")
    header = np.array([num_low_bits, num_buckets, len(high) // 64], "<i8")
    packed = (np.packbits(bits, bitorder="little") for bits in (high, low))
    return b"".join([header.tobytes(), *(bits.tobytes() for bits in packed), bytes(8)])


class EliasFano:
    """A view over the output of ``encode``. All methods take and return arrays."""

    def __init__(self, stored: np.ndarray):
        self._low_bits, self._buckets, num_words = (
            stored[: 8 * _HEADER_WORDS].view("<i8").tolist()
        )
        high, low = np.split(stored[8 * _HEADER_WORDS :], [8 * num_words])
        self._high = high.view("<u8")
        # Use overlapping words with a one-byte stride so that any value's low bits take one read.
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        buckets = self._select(places, ones=True) - places - 1
        return buckets << self._low_bits | self._low_part(places)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self._low_bits, self._buckets)
        indices, ends = (
            self._select(rank, ones=False) - rank for rank in (buckets, buckets + 1)
        )
        target_low = values & (1 << self._low_bits) - 1
        is_equal = np.zeros(len(values), bool)
        active = np.flatnonzero(indices < ends)
        while len(active):
            start, end = indices[active], ends[active]
            mid = start + end >> 1
            diff = self._low_part(mid) - target_low[active]
            is_equal[active[diff == 0]] = True
            start = np.where(diff < 0, mid + 1, start)
            end = np.where(diff < 0, end, mid)
            indices[active], ends[active] = start, end
            active = active[start < end]
        return indices, is_equal

    def _low_part(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._low_bits
        return (
            self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._low_bits) - 1
        )

    @cached_property
    def _bits_before(self) -> dict[bool, np.ndarray]:
        """Rank index holding the number of ones and zeros before each word of the high bits."""
        ones = np.append(
            0, np.cumsum(np.bitwise_count(self._high[:-1]), dtype=np.int64)
        )
        return {True: ones, False: 64 * np.arange(len(ones)) - ones}

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bits of the ones (or zeros) with the given ranks."""
        word_ranks = self._bits_before[ones]
        word_indices = np.searchsorted(word_ranks, ranks, "right") - 1
        bits = self._high[word_indices] if ones else ~self._high[word_indices]
        remaining = (ranks - word_ranks[word_indices]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (lower_popcount <= remaining).view(np.uint8)
            shift = in_upper_half * np.iinfo(half_dtype).bits
            remaining -= lower_popcount * in_upper_half
            offset += shift
            bits >>= shift
        return (
            64 * word_indices
            + offset
            + _SET_BIT_POSITIONS[bits.astype(np.uint8), remaining]
        )
